"""Queries that run the full warehouse build and report on the result."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from ticketloom.plans.full_run import build_warehouse
from ticketloom.plans.reports import write_report
from ticketloom.queries import RUN_TIME
from ticketloom.queries import shared_sql as sql
from ticketloom.queries.criteria import COMPOSITE_SCORES_SQL
from ticketloom.queries.edit_log import READINESS_SQL
from ticketloom.queries.knowledge import GENERATED_ARTICLES_SQL, LEAKS_SQL
from ticketloom.queries.scoring import INSTRUCTION_ALERTS_SQL, cells_sql, standings_sql
from ticketloom.queries.taxonomy import SEEDED_TAXONOMY_SQL
from ticketloom.scratch import new_scratch_path
from ticketloom.session import run_concurrently
from ticketloom.sources.warehouse import Warehouse


def _get_built_warehouse(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> Warehouse:
    warehouse_dir = new_scratch_path(spark, "warehouse")
    build_warehouse(spark, data_dir, warehouse_dir, run_time)
    return Warehouse.open(spark, warehouse_dir)


def warehouse_full_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a new warehouse from the inputs in ``data_dir``, and return its agents' overall scores."""
    return _get_built_warehouse(spark, data_dir, run_time).report(
        "overall_score_rollup"
    )


_BUILT_TABLES_SQL = f"""
WITH seeded AS ({SEEDED_TAXONOMY_SQL}),
hinted AS (WITH categories AS (SELECT * FROM seeded) SELECT * FROM {sql.HINTED_LABELS}),
loaded AS (
    SELECT inquiry_id, topic_text, agent_id FROM {sql.LATEST_SNAPSHOTS}
    UNION ALL
    SELECT inquiry_id, topic_text, agent_id FROM incoming_tickets ANTI JOIN raw_inquiry_snapshots USING (inquiry_id)
    WHERE inquiry_id IS NOT NULL AND client_name IS NOT NULL AND topic_text IS NOT NULL
        AND NOT {sql.profane("topic_text")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY inquiry_id
        ORDER BY coalesce(captured_at, {sql.NOW}), client_name, topic_text, agent_id NULLS FIRST)),
labelled AS (
    SELECT agent_id, coalesce(category_id, {sql.PROMOTED_CATEGORY}) AS category_id
    FROM loaded LEFT JOIN hinted USING (inquiry_id)),
categories AS (
    SELECT category_id, class_id, class_name FROM seeded
    UNION ALL
    SELECT * FROM (
        VALUES ('support_hours_inquiry', 'contact', 'Contact & Escalation'),
            ('formal_complaint_filing', 'feedback', 'Feedback')
    ) promoted(category_id, class_id, class_name) ANTI JOIN seeded USING (category_id)),
cells AS ({cells_sql("labelled")})
"""
FULL_RUN_SCORES_SQL = f"""{_BUILT_TABLES_SQL}
SELECT agent_id, overall_score, total_autofails, total_scored_n, tickets FROM ({standings_sql("cells")})
"""


def report_on_built_warehouse(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a warehouse, write four reports, and summarize each as a metric and a status per agent or category."""
    warehouse = _get_built_warehouse(spark, data_dir, run_time)
    report_names = (
        "composite_score",
        "instruction_alerts",
        "leak_scan",
        "article_readiness",
    )
    run_concurrently(
        spark, *[partial(write_report, warehouse, name) for name in report_names]
    )
    composites, alerts, leak_scan, readiness = map(warehouse.report, report_names)
    leak_count = count_if(~col("is_clean"))
    statuses = concat_ws("/", "generalized_status", "law_status", "reference_status")
    summaries = (
        composites.select(
            "agent_id",
            "score",
            when(col("autofail"), "autofail").otherwise(col("band")),
        ),
        alerts.select("category_id", "low_agents", lit("alert")),
        leak_scan.groupBy("category_id").agg(
            leak_count, when(leak_count > 0, "leak").otherwise("clean")
        ),
        readiness.select("category_id", lit(None), statuses),
    )
    named_summaries = [
        summary.select(lit(name), "*") for name, summary in zip(report_names, summaries)
    ]
    return reduce(DataFrame.union, named_summaries).toDF(
        "report", "subject_id", "figure", "status"
    )


BUILT_WAREHOUSE_REPORTS_SQL = f"""{_BUILT_TABLES_SQL},
agent_category_scores AS (SELECT * FROM cells),
written AS (WITH categories AS (SELECT * FROM seeded) SELECT * FROM ({GENERATED_ARTICLES_SQL})),
articles AS (
    SELECT category_id, coalesce(body, '(pending content -- newly promoted, not yet written)') AS body,
        NULL::VARCHAR AS source, NULL::STRUCT(verdict VARCHAR, note VARCHAR)[] AS statements
    FROM categories LEFT JOIN written USING (category_id))
SELECT 'composite_score' AS report, agent_id AS subject_id, score::BIGINT AS figure,
    if(autofail, 'autofail', band) AS status FROM ({COMPOSITE_SCORES_SQL})
UNION ALL SELECT 'instruction_alerts', category_id, low_agents, 'alert' FROM ({INSTRUCTION_ALERTS_SQL})
UNION ALL SELECT 'leak_scan', category_id, count(*) FILTER (NOT is_clean), if(bool_and(is_clean), 'clean', 'leak')
    FROM ({LEAKS_SQL}) GROUP BY category_id
UNION ALL SELECT 'article_readiness', category_id, NULL, generalized_status || '/' || law_status || '/' ||
    reference_status FROM ({READINESS_SQL})
"""
