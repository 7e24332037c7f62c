"""Write WARC archives with revisit records, and read them in parallel using boundary-chain verification.

A task that starts mid-file cannot distinguish a record from a payload that looks like one. Each task therefore
reports every candidate record offset in its split, along with the offset of its successor. The actual records
are those reachable from the start of the file. Pointer jumping finds them, first within each split and then
across splits, using a number of joins that is logarithmic in the size of the largest file.
"""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, length, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.llm.rows import fingerprint, freeing_shuffles
from ticketloom.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    format_record,
    parse_record,
    read_record,
    successor,
)
from ticketloom.llm.workers import map_batches, new_file, open_file
from ticketloom.operators.joins import salted_join
from ticketloom.scratch import materialize, materialize_with_metrics
from ticketloom.session import get_shuffle_partitions
from ticketloom.sources import files

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to_record string, page_id long,"
    " url string, payload binary, payload_bytes long, payload_digest string"
)
_RECORDS_PER_BATCH = 512


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compress: bool,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    records = (format_record(page, date, compress) for page in pages)
    for file_index, first_record in zip(count(), records):
        file_name = f"part-{TaskContext.get().partitionId():08}-{file_index:04}.warc{'.gz' if compress else ''}"
        record_count = bytes_written = 0
        with new_file(f"{folder}/{file_name}") as sink:
            for record in chain([first_record], records):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + sink.write(record),
                )
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "records": [record_count], "bytes": [bytes_written]}
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder, listing the files in ``manifest``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id is the response and the rest are revisits, with null ids sorting
    lowest. Duplicate rows are all written, with the same record id. A null id or URL is omitted from the header,
    and spaces and control characters in URLs are percent-encoded. Other columns are ignored.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    html = coalesce("html", lit(""))
    payload = html.cast("binary").alias("payload")
    key = fingerprint(html).alias("key")
    keyed = pages.select(col("page_id").cast("long"), "url", payload, key)
    by_payload = keyed.where(length("payload") >= min_revisit_bytes).groupBy("key")
    duplicates = by_payload.agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("pages")
    ).where("pages > 1")
    is_revisit = col("original_id").isNotNull() & ~col("original_id").eqNullSafe(
        col("page_id")
    )
    folder = files.qualify_path(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(
        _write_archives,
        folder=folder,
        date=date,
        compress=compress,
        file_bytes=file_bytes,
    )
    with freeing_shuffles(spark):
        joined = salted_join(
            keyed, materialize(duplicates.drop("pages")), "key", "page_id", "left"
        )
        # Sort deterministically so that a retried task writes identical files.
        ordered = joined.sortWithinPartitions("page_id", "key", "url").withColumn(
            "is_revisit", is_revisit
        )
        manifest = map_batches(
            ordered.drop("key"), write_fn, "file string, records long, bytes long"
        )
        manifest.write.parquet(f"{folder}/manifest")


def _open_buffered(path: str) -> io.BufferedReader:
    return io.BufferedReader(open_file(path), 1 << 20)


def _scan_candidate_records(
    splits: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record's offset, its successor, and the offset where its chain ends or exits the split."""
    for split in (split for batch in splits for split in batch.to_pylist()):
        path, start, compressed = (
            split["path"],
            split["start"],
            split["path"].endswith(".gz"),
        )
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with _open_buffered(path) as source:
            source.seek(start)
            content = source.read(split_bytes + len(magic) - 1)
            magic_offsets = [
                start + match.start()
                for match in re.finditer(re.escape(magic), content)
            ]
            edges = [
                (offset, successor(source, offset, split["length"], compressed))
                for offset in magic_offsets
            ]
        offsets, successors = (
            np.array([edge for edge in edges if edge[1]], np.int64).reshape(-1, 2).T
        )
        pointers = np.where(
            np.isin(successors, offsets),
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        while not np.array_equal(next_pointers := pointers[pointers], pointers):
            pointers = next_pointers
        columns = {
            "offset": offsets,
            "successor": successors,
            "exit": successors[pointers],
        }
        yield pa.record_batch({"path": pa.repeat(path, len(offsets)), **columns})


def _find_reachable_ranges(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the byte ranges, from ``offset`` to ``exit``, that are reachable from the start of each file."""
    entry_points = candidates.select(
        "path", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    edges = candidates.drop("successor").join(
        entry_points, ["path", "offset"], "left_semi"
    )
    edges = materialize(
        edges.withColumns({"jump": col("exit"), "reached": col("offset") == 0})
    )
    for _ in range((max_splits - 1).bit_length()):
        reached_targets = edges.where("reached").select(
            "path", col("jump").alias("offset"), lit(True).alias("arrived")
        )
        next_jumps = edges.select(
            "path", col("offset").alias("jump"), col("jump").alias("further")
        )
        joined = edges.join(reached_targets, ["path", "offset"], "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        is_reached = col("reached") | col("arrived").isNotNull()
        edges = materialize(
            joined.withColumns({"jump": col("further"), "reached": is_reached}).select(
                edges.columns
            )
        )
    return edges.where("reached").select("path", "offset", "exit")


def _read_records(
    stretches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for byte_range in (
        byte_range for batch in stretches for byte_range in batch.to_pylist()
    ):
        path = byte_range["path"]
        offset = byte_range["offset"]
        range_end = byte_range["exit"]
        records = []
        with _open_buffered(path) as source:
            while offset < range_end:
                record, record_end = read_record(
                    source, offset, range_end, path.endswith(".gz")
                )
                records.append({"path": path, "offset": offset, **parse_record(record)})
                offset = record_end
                if len(records) == _RECORDS_PER_BATCH or offset >= range_end:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records = []


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read the folder's ``.warc`` and ``.warc.gz`` files, returning one ``RECORD_SCHEMA`` row per record.

    Records embedded in a payload are not returned. An empty file or folder yields no records. Raises
    ``ValueError`` if a file is corrupt, meaning its record chain does not reach the end of the file.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    non_empty_files = listing.select("path", "length").where("length > 0")
    archives, metrics = materialize_with_metrics(
        non_empty_files, length=F.max("length")
    )
    split_offsets = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = archives.withColumn("start", split_offsets).repartition(
        get_shuffle_partitions(spark)
    )
    scan_fn = partial(_scan_candidate_records, split_bytes=split_bytes)
    candidates = materialize(
        map_batches(
            splits, scan_fn, "path string, offset long, successor long, exit long"
        )
    )
    byte_ranges = _find_reachable_ranges(
        candidates, -(-(metrics["length"] or 1) // split_bytes)
    )

    chain_ends = archives.join(
        byte_ranges.groupBy("path").agg(F.max("exit").alias("exit")), "path", "left"
    ).fillna(0)
    if corrupt_file := chain_ends.where("exit != length").first():
        raise ValueError(
            f"{corrupt_file.path} has no whole record at byte {corrupt_file.exit}"
        )
    read_fn = partial(
        _read_records, schema=to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    )
    return map_batches(
        byte_ranges.repartition(get_shuffle_partitions(spark)), read_fn, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop the payloads and add ``refers_to``, the ``page_id`` of the response that each revisit references."""
    records = materialize(records.drop("payload"))
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_record")
    )
    originals = responses.agg(F.max("page_id").alias("refers_to"))
    has_reference = col("refers_to_record").isNotNull()
    revisits = salted_join(
        records.where(has_reference), originals, "refers_to_record", "offset", "left"
    )
    return records.where(~has_reference).unionByName(revisits, allowMissingColumns=True)
