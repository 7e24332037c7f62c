"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import os
import re
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _write_and_close(stream, content: str | bytes) -> None:
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(
        statuses[index].getPath().toString() for index in range(len(statuses))
    )


def create(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _write_and_close(file_system.create(hadoop_path, False), content)


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file by renaming a temporary file, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.getScheme() == "file":
        # Bypass the local checksum sidecar, which cannot be renamed atomically with the data file.
        file_system = file_system.getRawFileSystem()
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    _write_and_close(file_system.create(temp_path, False), text)
    if not file_system.rename(temp_path, hadoop_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, hadoop_path, rename_options)


def first_line(spark: SparkSession, path: str, max_bytes: int = 1 << 16) -> str:
    """Return a file's first line, including its line ending, decompressing based on the file extension."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = (
        codec.createInputStream(file_system.open(hadoop_path))
        if codec
        else file_system.open(hadoop_path)
    )
    try:
        line, line_feed, _ = bytes(stream.readNBytes(max_bytes)).partition(b"\n")
    finally:
        stream.close()
    return (line + line_feed).decode("utf-8-sig", errors="replace")
