"""Streaming queries that validate, load, label and promote incoming tickets."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ticketloom import policy
from ticketloom.functions.times import timestamp_ntz_literal
from ticketloom.operators import labels, snapshots
from ticketloom.operators.joins import in_range_of
from ticketloom.plans.intake import stage_delivery
from ticketloom.plans.labelling import add_promoted_categories
from ticketloom.sources.tables import CATEGORIES, CLASSIFICATIONS, INQUIRIES, Table
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming.runner import cached, start

Clock = Callable[[], datetime]

LATEST_SNAPSHOTS = Table(
    "latest_snapshots",
    "inquiry_id string, snapshot_id bigint, client_name string, topic_text string, category_hint string, "
    "agent_id string, captured_at timestamp_ntz, snapshots bigint",
    key=("inquiry_id",),
)
RULE_TOTALS = Table(
    "rule_totals",
    "outcome string, tickets bigint, last_opened_at timestamp_ntz",
    key=("outcome",),
)


def check_arriving_tickets(
    warehouse: Warehouse,
    deliveries: DataFrame,
    every: str | None = None,
    clock: Clock = datetime.now,
) -> StreamingQuery:
    """Append valid rows to staging, and quarantine rows that are incomplete or contain profanity."""

    def handle_batch(batch_df: DataFrame, token: str) -> None:
        stage_delivery(
            warehouse, *snapshots.split_delivery(batch_df, col("fault"), clock()), token
        )

    checked_df = deliveries.withColumn("fault", snapshots.intake_rejection_reason())
    return start(warehouse, "ticket_intake", checked_df, cached(handle_batch), every)


def load_and_classify(
    warehouse: Warehouse,
    staged: DataFrame,
    every: str | None = None,
    clock: Clock = datetime.now,
) -> StreamingQuery:
    """Insert new tickets and classify each unlabelled ticket from the first micro-batch that yields a label.

    The inquiries and classifications tables are the only state. Tickets are written first to avoid orphaned
    labels. Each batch reads only the stored files whose ticket ID range overlaps its own.
    """

    def handle_batch(batch_df: DataFrame, _token: str) -> None:
        range_filter = in_range_of(batch_df, "inquiry_id")
        warehouse.insert_missing(
            INQUIRIES,
            snapshots.as_inquiries(snapshots.latest_snapshots(batch_df)),
            range_filter,
        )
        labels_df = labels.choose_labels(
            labels.build_hint_proposals(batch_df), warehouse[CATEGORIES]
        )
        warehouse.insert_missing(
            CLASSIFICATIONS,
            labels_df.withColumn("classified_at", timestamp_ntz_literal(clock())),
            range_filter,
        )

    return start(warehouse, "load_and_classify", staged, handle_batch, every)


def track_latest_snapshots(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest snapshot of each ticket, regardless of arrival order.

    Each micro-batch writes only the tickets it updated.
    """

    def handle_batch(updates_df: DataFrame, _token: str) -> None:
        warehouse.upsert(LATEST_SNAPSHOTS, updates_df)

    return start(
        warehouse,
        "latest_snapshots",
        snapshots.latest_snapshots(staged),
        handle_batch,
        every,
        "update",
    )


def promote_arriving_tickets(
    warehouse: Warehouse,
    tickets: DataFrame,
    every: str | None = None,
    clock: Clock = datetime.now,
    rules: Sequence[policy.PromotionRule] = policy.PROMOTION_RULES,
) -> StreamingQuery:
    """Label the unlabelled tickets that match a promotion rule, and keep running totals per rule."""
    add_promoted_categories(warehouse, rules, clock())

    @cached
    def write_totals_and_labels(matched_df: DataFrame, token: str) -> None:
        # Write totals first: once its labels are stored, a replayed batch no longer sees its matches as backlog.
        combined_totals_df = warehouse[RULE_TOTALS].unionByName(
            labels.rule_totals(matched_df)
        )
        totals_df = combined_totals_df.groupBy("outcome").agg(
            F.sum("tickets").alias("tickets"),
            F.max("last_opened_at").alias("last_opened_at"),
        )
        warehouse.replace(RULE_TOTALS, totals_df, token)
        promoted_df = matched_df.filter(col("category_id").isNotNull())
        warehouse.append(
            CLASSIFICATIONS,
            promoted_df.withColumn("classified_at", timestamp_ntz_literal(clock())),
            token,
        )

    def handle_batch(batch_df: DataFrame, token: str) -> None:
        existing_labels_df = warehouse[CLASSIFICATIONS].filter(
            in_range_of(batch_df, "inquiry_id")
        )
        matched_df = labels.apply_rules(
            labels.backlog(batch_df, existing_labels_df), rules
        )
        write_totals_and_labels(
            matched_df.select("inquiry_id", "category_id", "opened_at"), token
        )

    projected_df = tickets.select("inquiry_id", "topic_text", "opened_at")
    return start(warehouse, "backlog_promotion", projected_df, handle_batch, every)
