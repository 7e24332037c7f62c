"""Queries for ticket ingestion, staging and loading."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticketloom.operators import sketches, snapshots
from ticketloom.operators.joins import prefilter_for_join
from ticketloom.operators.keyed import union_with_new_flag, with_count
from ticketloom.plans import intake, monitoring
from ticketloom.queries import RUN_TIME
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import (
    CLASSIFICATIONS,
    INCOMING_TICKETS,
    INQUIRIES,
    QUARANTINE,
    SNAPSHOTS,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse


def append_snapshot_batch(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each incoming row with its outcome: appended to staging with a new ID, or quarantined with a reason."""
    warehouse = Warehouse.trial(spark, data_dir)
    intake.append_snapshot_batch(
        warehouse, warehouse[INCOMING_TICKETS], run_time.isoformat(), run_time
    )
    appended_df = warehouse.last_written(SNAPSHOTS).withColumn(
        "outcome", lit("appended")
    )
    return appended_df.unionByName(
        warehouse.last_written(QUARANTINE), allowMissingColumns=True
    )


def load_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged ticket from its latest snapshot and return the inquiries table with new rows flagged."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing_df = warehouse[INQUIRIES]
    intake.load_inquiries(warehouse)
    return union_with_new_flag(existing_df, warehouse.last_written(INQUIRIES))


LOADED_INQUIRIES_SQL = f"""
SELECT *, false AS is_new FROM inquiries
UNION ALL
SELECT inquiry_id, client_name, topic_text, agent_id, captured_at, true
FROM {sql.LATEST_SNAPSHOTS} ANTI JOIN inquiries USING (inquiry_id)
"""


def load_uncategorized_backlog(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest a batch as uncategorized and return the resulting warehouse state of its tickets."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing_df = warehouse[INQUIRIES]
    intake.load_uncategorized_backlog(
        warehouse, warehouse[INCOMING_TICKETS], run_time.isoformat(), run_time
    )
    batch_keys_df = warehouse.last_written(SNAPSHOTS).select("inquiry_id").distinct()
    tickets_df = union_with_new_flag(
        existing_df, warehouse.last_written(INQUIRIES)
    ).join(batch_keys_df, "inquiry_id")
    staged_df, labels_df = (
        prefilter_for_join(warehouse[table], batch_keys_df, ["inquiry_id"])
        for table in (SNAPSHOTS, CLASSIFICATIONS)
    )
    tickets_df = with_count(tickets_df, staged_df, "inquiry_id", "snapshots")
    labelled_df = tickets_df.join(labels_df, "inquiry_id", "left")
    return labelled_df.select(
        *tickets_df.columns, col("category_id").isNull().alias("in_backlog")
    )


UNCATEGORIZED_TICKETS_SQL = f"""
WITH accepted AS (
    SELECT inquiry_id, client_name, topic_text, agent_id, coalesce(captured_at, {sql.NOW}) AS opened_at
    FROM incoming_tickets
    WHERE inquiry_id IS NOT NULL AND client_name IS NOT NULL AND topic_text IS NOT NULL
        AND NOT {sql.profane("topic_text")}),
tickets AS (
    SELECT *, false AS is_new FROM inquiries SEMI JOIN accepted USING (inquiry_id)
    UNION ALL
    SELECT *, true FROM accepted ANTI JOIN inquiries USING (inquiry_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY inquiry_id ORDER BY opened_at, client_name, topic_text, agent_id NULLS FIRST)),
staged AS (
    SELECT inquiry_id, count(*) AS snapshots
    FROM (SELECT inquiry_id FROM raw_inquiry_snapshots UNION ALL SELECT inquiry_id FROM accepted) GROUP BY ALL)
SELECT *, inquiry_id NOT IN (SELECT inquiry_id FROM classifications) AS in_backlog
FROM tickets JOIN staged USING (inquiry_id)
"""


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one insert-only load per day of staged data and return the resulting tickets and labels."""
    warehouse = Warehouse.trial(spark, data_dir)
    intake.replay_daily_loads(warehouse)
    return warehouse.report("replayed_loads")


DAILY_LOADS_SQL = """
WITH ordered AS (
    SELECT *, captured_at::DATE AS day, row_number() OVER (
        PARTITION BY inquiry_id ORDER BY captured_at::DATE, captured_at DESC, snapshot_id DESC) AS turn
    FROM raw_inquiry_snapshots),
labels AS (
    SELECT inquiry_id, arg_min(category_id, turn) AS category_id, min(day) AS classified_on
    FROM ordered JOIN categories ON category_hint = category_id GROUP BY inquiry_id)
SELECT inquiry_id, client_name, topic_text, agent_id, captured_at AS opened_at, category_id, classified_on,
    (SELECT count(*) FROM ordered later WHERE later.inquiry_id = loaded.inquiry_id AND later.day > loaded.day)
        AS ignored_snapshots
FROM ordered loaded LEFT JOIN labels USING (inquiry_id) WHERE turn = 1
"""


def snapshot_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the staged snapshot count overstates the distinct ticket count."""
    return snapshots.compute_inflation(TableFolder(spark, data_dir)[SNAPSHOTS])


SNAPSHOT_INFLATION_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS snapshots, count(*) AS tickets,
    ({sql.rounded("(100 * sum(n))", "count(*)")} * 0.01)::DECIMAL(18,2) AS ratio, max(n) AS max_snapshots
FROM (SELECT count(*) AS n FROM raw_inquiry_snapshots GROUP BY inquiry_id)
"""


def approx_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily and cumulative snapshot counts with distinct ticket and client estimates from stored sketches."""
    warehouse = Warehouse.trial(spark, data_dir)
    monitoring.summarize_staging(warehouse)
    return sketches.estimate_daily_inflation(warehouse[monitoring.DAILY_SUMMARIES])
