"""Incremental, exactly-once file ingestion, including files added to a previously read directory."""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ticketloom.operators.keyed import find_new_rows
from ticketloom.scratch import create_literal_table
from ticketloom.sources import files
from ticketloom.sources.tables import Table
from ticketloom.sources.warehouse import Warehouse


def read_new_batches(
    warehouse: Warehouse, path: str, layout: Table
) -> Iterator[tuple[DataFrame, str]]:
    """Yield a DataFrame and an idempotency token for each batch of unprocessed Parquet files at ``path``.

    Each batch is first recorded in a manifest table, and is marked complete when the caller requests the next one.
    An interrupted batch is therefore replayed with the same files and token before any newer files are read.
    Files are identified by path and must not change after they arrive.
    """
    spark = warehouse.spark
    manifest = Table(f"{layout.name}_files", "path string", key=("path",))
    manifest_log = warehouse.folder("tables", manifest.name)
    checkpoint = warehouse.folder("tables", f"{manifest.name}_done")

    def read_pending_batch() -> Iterator[tuple[DataFrame, str]]:
        if (
            (last_commit := manifest_log.last())
            and last_commit.span == 1
            and checkpoint.read_json() != {"delivery": last_commit.number}
        ):
            paths = sorted(
                files.escape_glob(row.path)
                for row in warehouse.last_written(manifest).collect()
            )
            yield spark.read.schema(layout.ddl).parquet(
                *paths
            ), f"{manifest.name}/{last_commit.number}"
            checkpoint.write_json({"delivery": last_commit.number})

    yield from read_pending_batch()
    input_files = [
        (unquote(file),)
        for file in spark.read.schema(layout.ddl).parquet(path).inputFiles()
    ]
    new_files_df = find_new_rows(
        create_literal_table(spark, input_files, manifest.schema),
        warehouse[manifest],
        manifest.key,
    )
    if not new_files_df.isEmpty():
        warehouse.append(manifest, new_files_df)
        yield from read_pending_batch()
