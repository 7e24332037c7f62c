"""Queries for ticket labels and the backlog of unlabelled tickets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import labels
from ticketloom.operators.keyed import union_with_new_flag, with_count
from ticketloom.plans import labelling
from ticketloom.queries import RUN_TIME
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import CLASSIFICATIONS, INQUIRIES, SNAPSHOTS, TableFolder
from ticketloom.sources.warehouse import Warehouse


def classify_new_inquiries(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Classify backlog tickets by their latest valid hint and return all labels with new rows flagged."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing_df = warehouse[CLASSIFICATIONS]
    labelling.classify_new_inquiries(warehouse, run_time)
    return union_with_new_flag(existing_df, warehouse.last_written(CLASSIFICATIONS))


CLASSIFIED_INQUIRIES_SQL = f"""
SELECT *, false AS is_new FROM classifications
UNION ALL
SELECT inquiry_id, category_id, {sql.NOW}, true FROM {sql.HINTED_LABELS} JOIN {sql.BACKLOG} USING (inquiry_id)
"""


def promote_backlog_categories(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each backlog ticket with its newly promoted category, or null if it remains unlabelled."""
    warehouse = Warehouse.trial(spark, data_dir)
    labelling.promote_backlog_categories(warehouse, run_time)
    return warehouse.report("promotion_matches").select("inquiry_id", "category_id")


PROMOTED_TICKETS_SQL = (
    f"SELECT inquiry_id, {sql.PROMOTED_CATEGORY} AS category_id FROM {sql.BACKLOG}"
)


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a promotion by counting the backlog tickets matched by each rule and those left unmatched."""
    backlog_df = labelling.get_current_backlog(TableFolder(spark, data_dir))
    return labels.fill_missing_rule_totals(
        labels.rule_totals(labels.apply_rules(backlog_df))
    )


PROMOTION_SUMMARY_SQL = f"""
SELECT outcome, count(inquiry_id) AS tickets, max(opened_at) AS last_opened_at
FROM (VALUES ('support_hours_inquiry'), ('formal_complaint_filing'), ('uncategorized')) outcomes(outcome)
LEFT JOIN (SELECT *, coalesce({sql.PROMOTED_CATEGORY}, 'uncategorized') AS outcome FROM {sql.BACKLOG}) USING (outcome)
GROUP BY outcome
"""


def unclassified_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabelled tickets with the category hints from their snapshots."""
    tables = TableFolder(spark, data_dir)
    return labels.with_hints(labelling.get_current_backlog(tables), tables[SNAPSHOTS])


BACKLOG_WITH_HINTS_SQL = f"""
SELECT waiting.*, coalesce(hints, []) AS hints
FROM {sql.BACKLOG} waiting LEFT JOIN (
    SELECT inquiry_id, list_sort(list_distinct(list(category_hint))) AS hints FROM raw_inquiry_snapshots GROUP BY ALL
) USING (inquiry_id)
"""


def backlog_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count backlog tickets by recurring theme to help editors identify candidate categories."""
    return labels.backlog_digest(
        labelling.get_current_backlog(TableFolder(spark, data_dir))
    )


BACKLOG_DIGEST_SQL = rf"""
WITH themed AS (
    SELECT inquiry_id, regexp_extract_all(lower(topic_text), '[\pL\pN_]+') AS terms,
        CASE WHEN list_has_any(terms, ['phone', 'telephone', 'hotline']) THEN 'phone_number'
            WHEN list_has_any(terms, ['claim', 'complaint', 'reclamation']) THEN 'formal_claim'
            WHEN list_has_any(terms, ['reach', 'contact', 'support']) THEN 'reach_support' ELSE 'other' END AS theme
    FROM {sql.BACKLOG})
SELECT theme, count(inquiry_id) AS tickets, (SELECT count(*) FROM themed) AS backlog_total
FROM (VALUES ('phone_number'), ('formal_claim'), ('reach_support'), ('other')) themes(theme)
LEFT JOIN themed USING (theme) GROUP BY theme
"""


def recent_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most recent tickets per category, with the category's total ticket count."""
    tables = TableFolder(spark, data_dir)
    inquiries_df = tables[INQUIRIES]
    classifications_df = tables[CLASSIFICATIONS]
    examples_df = labels.get_recent_examples(
        inquiries_df, labels.get_classified_tickets(inquiries_df, classifications_df)
    )
    classified_df = labels.get_classified_tickets(inquiries_df, classifications_df)
    return with_count(examples_df, classified_df, "category_id", "category_tickets")


RECENT_EXAMPLES_SQL = f"""
SELECT category_id, example_no, inquiry_id, client_name, topic_text, agent_id, opened_at,
    count(*) OVER (PARTITION BY category_id) AS category_tickets
FROM {sql.RANKED_TICKETS} QUALIFY example_no <= 8
"""
