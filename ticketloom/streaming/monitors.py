"""Streaming monitors for snapshot inflation, sample sizes, client profiles and alerts.

Each monitor aggregates its input into dedicated tables and does not modify the batch jobs' tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ticketloom import policy
from ticketloom.functions.scores import ratio
from ticketloom.functions.times import hour_start
from ticketloom.operators import alerts, profiles
from ticketloom.operators.joins import in_range_of, filter_by_matching_keys
from ticketloom.operators.keyed import merge, find_new_rows
from ticketloom.operators.labels import with_labels
from ticketloom.operators.scoring import CELL_KEY, get_latest_judgments
from ticketloom.operators.snapshots import with_valid_hint
from ticketloom.scratch import materialize
from ticketloom.sources.tables import (
    CATEGORIES,
    CLASSIFICATIONS,
    CLIENT_PROFILES,
    ROSTER,
    SCORES,
    Table,
)
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming.runner import start

# Broadcast the IDs of batches up to this size to avoid shuffling unrelated stored rows.
_SMALL_BATCH_ROWS = 100_000

HOURLY_INFLATION = Table(
    "hourly_inflation",
    "hour_start timestamp_ntz, snapshots bigint, tickets bigint, ratio decimal(18,2), unhinted bigint",
    key=("hour_start",),
)
TICKET_HOURS = Table(
    "ticket_hours",
    "hour_start timestamp_ntz, inquiry_id string, snapshots bigint, unhinted bigint",
)
# Join state: each row is a ticket (agent_id set) or a label (agent_id null), tagged with its batch token.
PAIRING_ROWS = Table(
    "pairing_rows",
    "inquiry_id string, agent_id string, category_id string, classified_at timestamp_ntz, batch string",
)
CELL_VOLUMES = Table(
    "cell_volumes",
    "agent_id string, category_id string, n bigint, last_classified_at timestamp_ntz, enough_sample boolean",
    key=tuple(CELL_KEY),
)
CLIENT_CATEGORY_COUNTS = Table(
    "client_tallies",
    "client_name string, tallies array<struct<category_name:string,tickets:bigint,last_contact:timestamp_ntz>>",
    key=("client_name",),
)
LIVE_PROFILES = Table("live_client_profiles", CLIENT_PROFILES.ddl, CLIENT_PROFILES.key)
JUDGED_ACCURACIES = Table(
    "judged_accuracies",
    "agent_id string, category_id string, accuracy_pct decimal(4,1)",
    key=tuple(CELL_KEY),
)
OPEN_ALERTS = Table(
    "open_alerts",
    "category_id string, low_agents bigint, agent_ids array<string>",
    key=("category_id",),
)


def monitor_inflation(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain exact hourly counts of snapshots, distinct tickets and snapshots without a valid hint.

    Each batch is aggregated by hour and ticket and written sorted by hour. The affected hours are then
    recomputed, using file statistics to skip the data for all other hours.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        batch_counts_df = (
            with_valid_hint(batch_df, warehouse[CATEGORIES])
            .groupBy(hour_start(col("captured_at")).alias("hour_start"), "inquiry_id")
            .agg(
                count("*").alias("snapshots"),
                count_if(isnull("category_id")).alias("unhinted"),
            )
        )
        write_result = warehouse.append(
            TICKET_HOURS, batch_counts_df.sortWithinPartitions("hour_start"), token
        )
        affected_df = filter_by_matching_keys(
            warehouse[TICKET_HOURS], write_result.rows, "hour_start"
        )
        hourly_df = affected_df.groupBy("hour_start").agg(
            F.sum("snapshots").alias("snapshots"),
            count_distinct("inquiry_id").alias("tickets"),
            F.sum("unhinted").alias("unhinted"),
        )
        warehouse.upsert(
            HOURLY_INFLATION,
            hourly_df.withColumn("ratio", ratio(col("snapshots"), col("tickets"))),
        )

    input_df = staged.select("inquiry_id", "category_hint", "captured_at")
    return start(warehouse, "inflation_monitor", input_df, process_batch, every)


def track_cell_volumes(
    warehouse: Warehouse,
    tickets: DataFrame,
    labels: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join tickets to labels regardless of arrival order and maintain the sample size per agent and category.

    Join state is buffered in a table, without the ticket text. A stream-stream join would use four state stores
    per partition, and the data its tasks report to the driver grows superlinearly with the partition count.
    """

    def find_new_matches(new_rows_df: DataFrame, token: str) -> DataFrame:
        candidates_df = warehouse[PAIRING_ROWS].filter(
            in_range_of(new_rows_df, "inquiry_id")
        )
        if new_rows_df.count() <= _SMALL_BATCH_ROWS:
            candidates_df = candidates_df.join(
                broadcast(new_rows_df.select("inquiry_id")), "inquiry_id", "left_semi"
            )
        is_new = col("batch") == token
        tickets_df = candidates_df.filter(isnotnull("agent_id")).select(
            "inquiry_id", "agent_id", is_new.alias("new_ticket")
        )
        labels_df = candidates_df.filter(isnull("agent_id")).select(
            *CLASSIFICATIONS.columns, is_new.alias("new_label")
        )
        # Force a sort-merge join: IDs compress so well on disk that Spark would otherwise broadcast millions of rows.
        return tickets_df.join(labels_df.hint("merge"), "inquiry_id").filter(
            col("new_ticket") | col("new_label")
        )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        new_rows_df = warehouse.append(
            PAIRING_ROWS, batch_df.withColumn("batch", lit(token)), token
        ).rows
        increments_df = find_new_matches(new_rows_df, token).select(
            *CELL_KEY,
            lit(1).alias("n"),
            col("classified_at").alias("last_classified_at"),
            lit(True).alias("grew"),
        )
        updated_cells_df = (
            increments_df.unionByName(warehouse[CELL_VOLUMES], allowMissingColumns=True)
            .groupBy(CELL_KEY)
            .agg(
                F.sum("n").alias("n"),
                *[F.max(name).alias(name) for name in ("last_classified_at", "grew")],
            )
            .filter("grew")
        )
        warehouse.upsert(
            CELL_VOLUMES,
            updated_cells_df.withColumn("enough_sample", col("n") >= policy.MIN_SAMPLE),
            token,
        )

    assigned_tickets_df = tickets.filter(col("agent_id").isNotNull()).select(
        "inquiry_id", "agent_id"
    )
    input_df = assigned_tickets_df.unionByName(
        labels.select(CLASSIFICATIONS.columns), allowMissingColumns=True
    )
    return start(warehouse, "cell_volumes", input_df, process_batch, every)


def track_client_profiles(
    warehouse: Warehouse, tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain client profiles from incoming tickets, using the labels available at processing time.

    Counts are retained for all of a client's categories, since any could later enter the top three. They are
    stored as one row per client and updated incrementally, so earlier batches are never reprocessed.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        labelled_df = with_labels(
            batch_df,
            warehouse[CLASSIFICATIONS].filter(in_range_of(batch_df, "inquiry_id")),
        )
        batch_counts_df = materialize(
            profiles.client_tallies(labelled_df, warehouse[CATEGORIES])
        )
        existing_counts_df = warehouse[CLIENT_CATEGORY_COUNTS].join(
            batch_counts_df, "client_name", "left_semi"
        )
        merged_df = (
            existing_counts_df.select("client_name", inline("tallies"))
            .unionByName(batch_counts_df)
            .groupBy("client_name", "category_name")
            .agg(
                F.sum("tickets").alias("tickets"),
                F.max("last_contact").alias("last_contact"),
            )
            .groupBy("client_name")
            .agg(
                collect_list(struct("category_name", "tickets", "last_contact")).alias(
                    "tallies"
                )
            )
        )
        counts_df = warehouse.upsert(
            CLIENT_CATEGORY_COUNTS, merged_df, token
        ).rows.select("client_name", inline("tallies"))
        warehouse.upsert(LIVE_PROFILES, profiles.build_profiles_from_counts(counts_df))

    input_df = tickets.select("inquiry_id", "client_name", "opened_at")
    return start(warehouse, "client_profiles", input_df, process_batch, every)


def track_instruction_alerts(
    warehouse: Warehouse, judgments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain open alerts, overriding stored accuracy with the latest judgment per agent and category.

    Each batch recomputes alerts only for the categories it contains. Other changes to the scores or the roster
    take effect when the stream restarts.
    """

    def compute_open_alerts(
        scores_df: DataFrame, accuracies_df: DataFrame
    ) -> DataFrame:
        cells_df = merge(
            scores_df.filter(col("n") >= policy.MIN_SAMPLE), accuracies_df, CELL_KEY
        )
        alerts_df = alerts.instruction_alerts(
            alerts.low_cells(cells_df, warehouse[ROSTER])
        )
        return OPEN_ALERTS.conform(
            alerts_df.withColumn("agent_ids", col("agents.agent_id"))
        )

    def process_batch(batch_df: DataFrame, _token: str) -> None:
        affected_categories_df = (
            warehouse.upsert(JUDGED_ACCURACIES, batch_df)
            .rows.select("category_id")
            .distinct()
        )
        affected_dfs = [
            warehouse[table].join(affected_categories_df, "category_id", "left_semi")
            for table in (SCORES, JUDGED_ACCURACIES)
        ]
        unchanged_alerts_df = find_new_rows(
            warehouse[OPEN_ALERTS], affected_categories_df, OPEN_ALERTS.key
        )
        warehouse.replace(
            OPEN_ALERTS,
            unchanged_alerts_df.unionByName(compute_open_alerts(*affected_dfs)),
        )

    warehouse.replace(
        OPEN_ALERTS,
        compute_open_alerts(warehouse[SCORES], warehouse[JUDGED_ACCURACIES]),
    )
    return start(
        warehouse,
        "instruction_alerts",
        get_latest_judgments(judgments),
        process_batch,
        every,
        "update",
    )
