"""Approximate aggregations built on small, mergeable sketches, which avoid shuffling every key."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from ticketloom import policy
from ticketloom.functions.text import phrases
from ticketloom.operators.scoring import filter_usable_cells
from ticketloom.scratch import materialize_with_metrics

# 2**15 buckets make a HyperLogLog sketch of at most 32 KB, with a standard error under 0.6%.
_BUCKET_BITS = 15


def _distinct_sketch(column: str) -> Column:
    # Values are hashed first because the sketch itself would skip empty strings.
    return hll_sketch_agg(xxhash64(column), _BUCKET_BITS)


def daily_summaries(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot count and sketches of distinct tickets and clients for each capture day."""
    return snapshots.groupBy(col("captured_at").cast("date").alias("capture_day")).agg(
        count("*").alias("snapshots"),
        _distinct_sketch("inquiry_id").alias("ticket_sketch"),
        _distinct_sketch("client_name").alias("client_sketch"),
    )


def estimate_daily_inflation(summaries: DataFrame) -> DataFrame:
    """Return daily and cumulative estimates from :func:`daily_summaries`. The window input is one row per day."""
    cumulative_window = Window.orderBy("capture_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return summaries.select(
        "capture_day",
        "snapshots",
        F.sum("snapshots").over(cumulative_window).alias("snapshots_to_date"),
        hll_sketch_estimate("ticket_sketch").alias("approx_tickets"),
        hll_sketch_estimate("client_sketch").alias("approx_clients"),
        hll_sketch_estimate(
            hll_union_agg("ticket_sketch").over(cumulative_window)
        ).alias("approx_tickets_to_date"),
    )


def estimate_total_inflation(summaries: DataFrame) -> DataFrame:
    """Estimate totals for any subset of days from :func:`daily_summaries`, without rescanning the snapshots."""
    return summaries.agg(
        coalesce(F.sum("snapshots"), lit(0)).alias("snapshots"),
        hll_sketch_estimate(hll_union_agg("ticket_sketch")).alias("approx_tickets"),
        hll_sketch_estimate(hll_union_agg("client_sketch")).alias("approx_clients"),
    )


def find_frequent_phrases(
    tickets: DataFrame, min_support: float = 0.01, tolerance: float = 0.0025
) -> DataFrame:
    """Find bigrams that occur in at least ``min_support`` of the tickets, in one pass with bounded memory.

    Each batch emits only the phrases found in more than ``tolerance`` of its tickets, so counts are
    underestimated by at most that fraction of all tickets, regardless of text length. There are no false
    negatives, and no phrase with support below ``min_support - tolerance`` is returned.
    """

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = batch["phrases"].flatten().value_counts().flatten()
            yield pa.record_batch({"phrase": values, "n": counts}).filter(
                counts.to_numpy() > tolerance * len(batch)
            )
            yield pa.record_batch(
                {"phrase": pa.nulls(1, values.type), "n": [len(batch)]}
            )

    batch_counts = tickets.select(
        phrases(col("topic_text")).alias("phrases")
    ).mapInArrow(count_phrases, "phrase string, n long")
    phrase_counts = batch_counts.groupBy("phrase").agg(
        F.sum("n").alias("approx_tickets")
    )
    # The null-phrase row holds the total ticket count, so it is always the maximum.
    phrase_counts, metrics = materialize_with_metrics(
        phrase_counts, tickets=zeroifnull(F.max("approx_tickets"))
    )
    is_frequent = col("phrase").isNotNull() & (
        col("approx_tickets") >= (min_support - tolerance) * metrics["tickets"]
    )
    return phrase_counts.filter(is_frequent).withColumn(
        "backlog_total", lit(metrics["tickets"]).cast("bigint")
    )


def estimate_accuracy_percentiles(
    scores: DataFrame, min_sample: int = policy.MIN_SAMPLE
) -> DataFrame:
    """Estimate the p10, p50 and p90 of usable accuracies per category, with a rank error of at most 0.1%."""
    percentiles = percentile_approx("accuracy_pct", [0.1, 0.5, 0.9], 1000)
    return (
        filter_usable_cells(scores, min_sample)
        .groupBy("category_id")
        .agg(
            count("*").alias("cells"),
            percentiles[0].alias("p10"),
            percentiles[1].alias("p50"),
            percentiles[2].alias("p90"),
        )
    )
