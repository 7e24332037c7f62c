"""Helpers for reading file streams and writing micro-batches to the warehouse with ``foreachBatch``."""

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketloom.sources import files
from ticketloom.sources.commits import CommitFolder
from ticketloom.sources.tables import Table
from ticketloom.sources.warehouse import Warehouse

# Takes a micro-batch and an idempotency token that is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], object]


class CheckpointMismatch(RuntimeError):
    """A stream's tables were written under a different checkpoint, so it cannot tell which rows they contain."""


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the table's schema."""
    reader = spark.readStream.schema(table.ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def get_checkpoint_record(warehouse: Warehouse, name: str) -> CommitFolder:
    """Return the folder that records which checkpoint a stream's tables were written with.

    It is stored alongside the tables so that it is restored with them.
    """
    return warehouse.folder("tables", f"{name}_stream")


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handle: BatchHandler,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``handle`` on each micro-batch of ``stream``, resuming from the warehouse's checkpoint for ``name``.

    ``every`` is the trigger interval. With a value such as ``"1 minute"``, the query runs until stopped. With
    None, it processes all available data and stops. Spark reads every column of ``stream``, without pruning
    those that ``handle`` does not use.

    If the tables were written with a different checkpoint, the query fails before writing.
    """
    checkpoint = os.path.join(warehouse.root, "streams", name)
    record = get_checkpoint_record(warehouse, name)

    def validate_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        current = {
            "id": json.loads(
                files.first_line(warehouse.spark, os.path.join(checkpoint, "metadata"))
            )["id"]
        }
        if not (stored := record.read_json()):
            record.write_json(current)
        elif stored != current:
            raise CheckpointMismatch(
                f"{checkpoint} is new to these tables. Restore it, or run the job reset_stream."
            )
        handle(batch_df, f"{name}/{current['id']}/{batch_id}")

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(validate_and_handle)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def cached(handle: BatchHandler) -> BatchHandler:
    """Wrap ``handle`` to cache and fully materialize each micro-batch first, skipping empty batches.

    Full materialization also makes Spark commit the query's state when a replayed batch writes nothing.
    """

    def handle_cached(batch_df: DataFrame, token: str) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                handle(batch_df, token)
        finally:
            batch_df.unpersist()

    return handle_cached
