"""Validate delivered snapshots and deduplicate them into tickets.

The ticket system sends a snapshot each time a ticket is updated. Counting snapshots overstates every
volume, so everything downstream starts from one row per ticket.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from ticketloom import policy
from ticketloom.functions.scores import ratio
from ticketloom.functions.text import is_profane
from ticketloom.functions.times import timestamp_ntz_literal
from ticketloom.operators.joins import has_duplicate_ids, semi_join_by_bitmap
from ticketloom.operators.keyed import earliest_per_key

_REQUIRED_COLUMNS = ("inquiry_id", "client_name", "topic_text")
_TICKET_FIELDS = ("client_name", "topic_text", "agent_id")


def capture_order() -> Column:
    """Return the sort key for a ticket's snapshots: capture time, then ingestion order."""
    return struct("captured_at", "snapshot_id")


def missing_field_reason() -> Column:
    """Return ``missing_<column>`` for the first required column that is null, or null if all are present."""
    return coalesce(
        *[when(col(name).isNull(), f"missing_{name}") for name in _REQUIRED_COLUMNS]
    )


def intake_rejection_reason(blocklist: str = policy.BLOCKLIST) -> Column:
    """Return a delivered row's rejection reason, ``incomplete`` or ``profane``, or null if the row is valid."""
    is_incomplete = missing_field_reason().isNotNull()
    return when(is_incomplete, "incomplete").when(
        is_profane(col("topic_text"), blocklist), "profane"
    )


def split_delivery(
    delivery: DataFrame, rejection_reason: Column, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return accepted rows, with ``captured_at`` defaulting to ``run_time``, and rejected rows with an ``outcome``."""
    accepted = delivery.filter(rejection_reason.isNull()).withColumn(
        "captured_at", coalesce("captured_at", timestamp_ntz_literal(run_time))
    )
    return accepted, delivery.withColumn("outcome", rejection_reason).filter(
        col("outcome").isNotNull()
    )


def with_snapshot_ids(df: DataFrame, max_existing_id: int) -> DataFrame:
    """Assign each row a unique ``snapshot_id`` greater than ``max_existing_id``. IDs may have gaps.

    A ticket's snapshots with the same timestamp are ordered by content, so which one is the latest does not
    depend on how the delivery was partitioned.
    """
    sort_cols = (
        "inquiry_id",
        "captured_at",
        "client_name",
        "topic_text",
        "category_hint",
        "agent_id",
    )
    sorted_df = df.orderBy([name for name in sort_cols if name in df.columns])
    return sorted_df.withColumn(
        "snapshot_id", monotonically_increasing_id() + max_existing_id + 1
    )


def get_latest_snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """Return each ticket's latest ``snapshot_id`` and its ``snapshots`` count, without reading the text columns."""
    latest_id = F.max(capture_order())["snapshot_id"]
    return snapshots.groupBy("inquiry_id").agg(
        latest_id.alias("snapshot_id"), count("*").alias("snapshots")
    )


def get_snapshots_by_id(
    snapshots: DataFrame, snapshot_ids: DataFrame, min_id: int | None
) -> DataFrame:
    """Return the requested snapshots, deduplicated. IDs increase on ingestion, so files below ``min_id`` are skipped.

    Rows are filtered without a shuffle, and text is compared only if duplicate IDs are found.
    """
    matched = semi_join_by_bitmap(
        snapshots.filter(col("snapshot_id") >= min_id), snapshot_ids, "snapshot_id"
    )
    return matched.distinct() if has_duplicate_ids(matched, "snapshot_id") else matched


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each ticket's latest snapshot and its ``snapshots`` count. Also supports streaming input."""
    latest = F.max(
        struct("captured_at", "snapshot_id", "category_hint", *_TICKET_FIELDS)
    )
    tickets = snapshots.groupBy("inquiry_id").agg(
        latest.alias("newest"), count("*").alias("snapshots")
    )
    return tickets.select("inquiry_id", "newest.*", "snapshots")


def get_earliest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each ticket's earliest snapshot. Ties are broken by content, as IDs within a delivery are arbitrary."""
    sort_cols = ["captured_at", *_TICKET_FIELDS]
    return earliest_per_key(
        snapshots.select("inquiry_id", *sort_cols), ["inquiry_id"], sort_cols
    )


def as_inquiries(snapshots: DataFrame) -> DataFrame:
    """Project snapshots, already one per ticket, onto the inquiries table schema."""
    return snapshots.select(
        "inquiry_id", *_TICKET_FIELDS, col("captured_at").alias("opened_at")
    )


def with_valid_hint(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_id``: the snapshot's hint if it exactly matches a category ID, otherwise null."""
    return snapshots.join(
        categories.select("category_id"),
        col("category_hint") == col("category_id"),
        "left",
    )


def _latest_valid_hint() -> Column:
    return max_by("category_id", when(col("category_id").isNotNull(), capture_order()))


def build_tickets_from_snapshots(
    snapshots: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each ticket's latest agent and latest valid hint, using a single shuffle. Either may be null."""
    return (
        with_valid_hint(snapshots, categories)
        .groupBy("inquiry_id")
        .agg(
            max_by("agent_id", capture_order()).alias("agent_id"),
            _latest_valid_hint().alias("category_id"),
        )
    )


def compute_inflation(snapshots: DataFrame) -> DataFrame:
    """Return one row with the snapshot count, ticket count, their ratio and the maximum snapshots per ticket."""
    totals = (
        snapshots.groupBy("inquiry_id")
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("snapshots"),
            count("*").alias("tickets"),
            F.max("count").alias("max_snapshots"),
        )
    )
    return totals.select(
        "snapshots",
        "tickets",
        ratio(col("snapshots"), col("tickets")).alias("ratio"),
        "max_snapshots",
    )


def simulate_daily_loads(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the tickets and labels that one insert-only load per calendar day would have produced.

    The loads are not actually replayed. A ticket is determined by its first day and its label by the first day
    with a valid hint, so two aggregations give the same result for any number of days.
    """
    daily_tickets = (
        with_valid_hint(snapshots, categories)
        .groupBy("inquiry_id", col("captured_at").cast("date").alias("day"))
        .agg(
            max_by(
                struct(*_TICKET_FIELDS, col("captured_at").alias("opened_at")),
                capture_order(),
            ).alias("row"),
            _latest_valid_hint().alias("category_id"),
            count("*").alias("snapshots"),
        )
    )
    valid_hint_day = when(col("category_id").isNotNull(), col("day"))
    tickets = daily_tickets.groupBy("inquiry_id").agg(
        min_by("row", "day").alias("row"),
        min_by("category_id", valid_hint_day).alias("category_id"),
        F.min(valid_hint_day).alias("classified_on"),
        (F.sum("snapshots") - min_by("snapshots", "day")).alias("ignored_snapshots"),
    )
    return tickets.select(
        "inquiry_id", "row.*", "category_id", "classified_on", "ignored_snapshots"
    )
