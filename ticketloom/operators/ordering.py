"""Ranking, row numbering and sampling without moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from ticketloom.scratch import create_literal_table, materialize
from ticketloom.session import get_shuffle_partitions

Order = Sequence[Column | str]

# Spark numbers its output files with five digits; with more files, filename order no longer matches row order.
_MAX_ORDERED_FILES = 100_000


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group under the total ordering ``order_by``, ranked from 1 in ``rank_col``.

    Spark's window group limit keeps at most ``k`` rows per group in each task before the shuffle. If ``k``
    is too large for that optimization, groups are first salted with a row hash and limited per salt.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            *group_by,
            pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark))),
        )
    return rank_and_limit(df, *group_by)


def top_rows(df: DataFrame, order_by: Order, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows under a total ordering, ranked from 1. Only those rows go to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def seeded_random_order(key: str, seed: int) -> list[Column]:
    """Return a seeded random sort order for unique keys, independent of input order and partitioning."""
    return [xxhash64(lit(seed), key), col(key)]


def number_rows_by_run(df: DataFrame, run_col: str, output_col: str) -> DataFrame:
    """Number rows consecutively from 1. Each ``run_col`` value must be one contiguous run within a partition.

    Runs are ordered by ``run_col``, which is dropped. The rows are materialized with their local
    positions, so that a task retry cannot change them, and are then shifted by an offset per run.
    Only those offsets, one per partition or file, are collected to the driver.
    """
    indexed = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    run_stats = sorted(
        indexed.groupBy(run_col).agg(F.min(output_col), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in run_stats), initial=1)
    offsets = create_literal_table(
        df.sparkSession,
        [
            (run_id, start - min_id)
            for (run_id, min_id, _), start in zip(run_stats, starts)
        ],
        StructType([df.schema[run_col], StructField("run_offset", LongType())]),
    )
    return indexed.join(offsets, run_col).select(
        (col(output_col) + col("run_offset")).alias(output_col),
        *[column for column in df.columns if column != run_col],
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Number rows consecutively from 1 under the total ordering ``order_by``, using a range-partitioned sort."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_rows_by_run(
        sorted_df.withColumn("sorted_range", spark_partition_id()),
        "sorted_range",
        output_col,
    )


def rank_by_percentage(df: DataFrame, pct_col: str, rank_col: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a higher ``pct_col``, or null if ``pct_col`` is null.

    A ``decimal(4,1)`` has under 20,000 possible values, so the running sum is computed over their histogram
    instead of the rows, and the ranks are broadcast.
    """
    higher_pct_window = Window.orderBy(desc(pct_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = df.filter(col(pct_col).isNotNull()).groupBy(pct_col).count()
    ranks = histogram.select(
        pct_col,
        (coalesce(F.sum("count").over(higher_pct_window), lit(0)) + 1).alias(rank_col),
    )
    return df.join(broadcast(ranks), pct_col, "left").select(*df.columns, rank_col)


def sort_for_write(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort before a write so that reading the output files in filename order preserves ``order_by``."""
    if get_shuffle_partitions(df.sparkSession) > _MAX_ORDERED_FILES:
        return df.repartitionByRange(
            _MAX_ORDERED_FILES, *order_by
        ).sortWithinPartitions(*order_by)
    return df.orderBy(*order_by)
