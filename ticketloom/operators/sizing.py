"""Size-based join and partitioning decisions that use optimizer statistics instead of scanning the data."""

from pyspark.sql import DataFrame

from ticketloom.session import get_shuffle_partitions

_MIN_BYTES_PER_TASK = 64 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. It is based on file sizes and overestimates after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's advisory shuffle partition size."""
    conf_entry = (
        df.sparkSession._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    return estimate_size_bytes(df) <= _get_sql_conf(df).getConf(conf_entry)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to spread across all cores, ahead of expensive text processing.

    Larger inputs are returned unchanged, so this never adds a large shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1
        and size_bytes < cores * _get_sql_conf(df).filesOpenCostInBytes()
        else df
    )


def repartition_before_expansion(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ahead of an operation that multiplies the row count.

    Otherwise Spark would coalesce partitions based on the input size rather than the output size.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(
        min(num_partitions, get_shuffle_partitions(df.sparkSession)), *partition_cols
    )
