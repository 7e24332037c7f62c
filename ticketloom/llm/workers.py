"""Python worker utilities: distributing this library, batching text by size, and accessing shared storage."""

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ticketloom.llm.arrays import slices_by_weight
from ticketloom.scratch import new_scratch_path
from ticketloom.sources import files

# Texts are processed in slices of about this size. A larger text gets its own slice.
SLICE_BYTES = 2 << 20

# Keep Arrow batches small: several copies of each are held off-heap while it is sent to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

_shipped_app_ids: set[str] = set()
_worker_cache: dict[Hashable, object] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers, and cap the Arrow batch size unless already configured."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers once per application, so it does not have to be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = new_scratch_path(spark, package_dir.name) + ".zip"
    files.create(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def get_or_create_cached[T](key: Hashable, factory: Callable[[], T]) -> T:
    """Get or create an object reused across tasks, such as a tokenizer. Each worker caches only the latest one."""
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) pairs of about ``SLICE_BYTES`` without splitting a text. Nulls become empty strings."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in slices_by_weight(lengths, SLICE_BYTES):
        yield row_slice, texts[row_slice].fill_null("")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, with one result per text. Other columns stay in the JVM."""
    prepare_workers(SparkSession.active())

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield func(texts)
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_to_slices, return_type)(text)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow`` after making this library available to the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on a local or mounted file system are memory-mapped."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    Readers never see partial output from a failed task, and a retried task produces a single file.
    """
    file_system, resolved_path = _resolve_filesystem(path)
    folder, file_name = resolved_path.rsplit("/", 1)
    temp_path = f"{folder}/_{file_name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)
