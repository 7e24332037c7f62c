"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import os
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return os.path.join(
        checkpoint_dir,
        f"ticketloom-{sc.applicationId}",
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (named ``rows``) and ``metrics`` during the next action."""
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_exprs), observation


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using Zstandard, which compresses IDs and text much better than Spark's default codec."""
    return rows.write.format("parquet").option("compression", "zstd")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage once and return a DataFrame that scans the written files.

    This truncates the lineage and gives the optimizer accurate size statistics, so downstream
    joins broadcast the result only when it is small.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return the metrics collected by :func:`observe_metrics` in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of constants, such as rule names, whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
