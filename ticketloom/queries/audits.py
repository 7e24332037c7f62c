"""Queries that audit the warehouse without modifying its tables."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import audits
from ticketloom.operators.constraints import count_violations
from ticketloom.plans import monitoring
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import (
    ANSWER_PAIRS,
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    INCOMING_TICKETS,
    INQUIRIES,
    PROMPT_ROUTES,
    ROSTER,
    SCORES,
    SNAPSHOTS,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, not-null and foreign key violations per table and rule, including incoming tickets."""
    audited_tables = (
        INCOMING_TICKETS,
        SNAPSHOTS,
        INQUIRIES,
        CLASSIFICATIONS,
        CATEGORIES,
        ARTICLES,
        SCORES,
    )
    warehouse = Warehouse.trial(spark, data_dir)
    monitoring.audit_constraints(warehouse, audited_tables)
    return count_violations(warehouse.report("constraint_breaches"), audited_tables)


def _table_constraints_sql(table: str, key: str, required: str) -> str:
    has_key, has_required = (
        " AND ".join(f"{col} IS NOT NULL" for col in cols.split(", "))
        for cols in (key, required)
    )
    return f"""
    SELECT '{table}' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT ({key})) AS violations
    FROM {table} WHERE {has_key}
    UNION ALL SELECT '{table}', 'not_null', count(*) FROM {table} WHERE NOT ({has_key} AND {has_required})"""


def _foreign_key_sql(table: str, rule: str, parent: str, column: str) -> str:
    return f"SELECT '{table}', '{rule}', count(*) FROM {table} ANTI JOIN {parent} USING ({column})"


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _table_constraints_sql(
            "incoming_tickets", "inquiry_id", "client_name, topic_text, captured_at"
        ),
        _table_constraints_sql(
            "raw_inquiry_snapshots",
            "snapshot_id",
            "inquiry_id, client_name, topic_text, captured_at",
        ),
        _table_constraints_sql(
            "inquiries", "inquiry_id", "client_name, topic_text, opened_at"
        ),
        _table_constraints_sql(
            "classifications", "inquiry_id", "category_id, classified_at"
        ),
        _table_constraints_sql(
            "categories", "category_id", "class_id, class_name, category_name, active"
        ),
        _table_constraints_sql(
            "articles", "category_id", "title, body, updated_at, updated_by"
        ),
        _table_constraints_sql(
            "agent_category_scores", "agent_id, category_id", "n, autofail"
        ),
        _foreign_key_sql("articles", "category_exists", "categories", "category_id"),
        _foreign_key_sql(
            "classifications", "category_exists", "categories", "category_id"
        ),
        _foreign_key_sql(
            "agent_category_scores", "category_exists", "categories", "category_id"
        ),
        _foreign_key_sql(
            "classifications", "inquiry_exists", "inquiries", "inquiry_id"
        ),
    ]
)


def warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for manual review after a run."""
    tables = TableFolder(spark, data_dir)
    sources = (
        SNAPSHOTS,
        INQUIRIES,
        CLASSIFICATIONS,
        CATEGORIES,
        PROMPT_ROUTES,
        ARTICLES,
        SCORES,
    )
    return audits.compute_control_totals(*(tables[table] for table in sources))


CONTROL_TOTALS_SQL = f"""
SELECT 'snapshots' AS metric, count(*) AS n FROM raw_inquiry_snapshots
UNION ALL SELECT 'staged_tickets', count(DISTINCT inquiry_id) FROM raw_inquiry_snapshots
UNION ALL SELECT 'inquiries', count(*) FROM inquiries
UNION ALL SELECT 'classifications', count(*) FROM classifications
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'backlog', count(*) FROM {sql.BACKLOG}
UNION ALL SELECT 'clients', count(DISTINCT client_name) FROM inquiries
UNION ALL SELECT 'routes', count(prompt_key) FROM categories
UNION ALL SELECT 'article_slots', count(*) FROM articles
UNION ALL SELECT 'filled_articles', count(*) FROM articles WHERE body <> '(pending content)'
UNION ALL SELECT 'pending_articles', count(*) FROM articles WHERE body LIKE '(pending content%'
UNION ALL SELECT 'score_cells', count(*) FROM agent_category_scores
"""


def rejected_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category hints not found in the taxonomy, with counts of tickets left without a valid hint."""
    tables = TableFolder(spark, data_dir)
    return audits.find_rejected_hints(tables[SNAPSHOTS], tables[CATEGORIES])


REJECTED_HINTS_SQL = f"""
SELECT category_hint, count(*) AS snapshots, count(DISTINCT inquiry_id) AS tickets,
    count(DISTINCT inquiry_id) FILTER (category_id IS NULL) AS stranded_tickets
FROM raw_inquiry_snapshots LEFT JOIN {sql.HINTED_LABELS} USING (inquiry_id)
WHERE category_hint IS NOT NULL AND category_hint NOT IN (SELECT c.category_id FROM categories c)
GROUP BY category_hint
"""


def label_flip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that would change on reclassification, by stored and new category."""
    tables = TableFolder(spark, data_dir)
    return audits.count_label_changes(
        tables[CLASSIFICATIONS], tables[SNAPSHOTS], tables[CATEGORIES]
    )


LABEL_FLIPS_SQL = f"""
SELECT *, tickets / compared AS flip_share FROM (
    SELECT stored.category_id AS stored_category_id, fresh.category_id AS fresh_category_id, count(*) AS tickets,
        (sum(count(*)) OVER (PARTITION BY stored.category_id))::BIGINT AS compared
    FROM classifications stored JOIN {sql.HINTED_LABELS} fresh USING (inquiry_id)
    GROUP BY stored.category_id, fresh.category_id)
WHERE stored_category_id <> fresh_category_id
"""


def inflated_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots and tickets per agent and category, flagging where only snapshots meet the minimum sample."""
    tables = TableFolder(spark, data_dir)
    return audits.find_inflated_samples(tables[SNAPSHOTS], tables[CATEGORIES])


INFLATED_SAMPLES_SQL = f"""
SELECT agent_id, category_id, count(*) FILTER (naive) AS naive_n, count(*) FILTER (NOT naive) AS true_n,
    naive_n >= 15 AND true_n < 15 AS false_pass
FROM (
    SELECT agent_id, category_id, true AS naive
    FROM raw_inquiry_snapshots JOIN categories ON category_hint = category_id
    UNION ALL
    SELECT agent_id, category_id, false FROM {sql.LATEST_SNAPSHOTS} JOIN {sql.HINTED_LABELS} USING (inquiry_id))
WHERE agent_id IS NOT NULL GROUP BY agent_id, category_id
"""


def profanity_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored tickets that match the blocklist, and whether each is exported or shown as an example."""
    tables = TableFolder(spark, data_dir)
    return audits.find_profanity_leaks(tables[INQUIRIES], tables[CLASSIFICATIONS])


PROFANITY_LEAKS_SQL = rf"""
SELECT inquiry_id, regexp_extract(lower(regexp_extract(i.topic_text, {sql.PROFANITY})), '\pL+') AS term, category_id,
    category_id IS NOT NULL AS exported, coalesce(example_no <= 8, false) AS shown_as_example
FROM inquiries i LEFT JOIN {sql.RANKED_TICKETS} USING (inquiry_id) WHERE {sql.profane("i.topic_text")}
"""


def category_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ticket volume, low-scoring agents, diverged drafts, leaks and legal status."""
    tables = TableFolder(spark, data_dir)
    sources = (CATEGORIES, ARTICLES, CLASSIFICATIONS, SCORES, ROSTER, ANSWER_PAIRS)
    return audits.category_health(*(tables[table] for table in sources))


CATEGORY_HEALTH_SQL = f"""
SELECT category_id, {sql.label_count("categories")} AS traffic, coalesce(low, 0) AS low_agents,
    coalesce(low >= 2, false) AS alert, coalesce(drifted, 0) AS diverged_pairs,
    coalesce(regexp_matches(body, {sql.LEAK}), false) AS leaks, {sql.LEGAL_STATUS} AS legal_status
FROM categories LEFT JOIN articles USING (category_id)
LEFT JOIN (
    SELECT category_id, count(*) AS low FROM agent_category_scores JOIN roster USING (agent_id)
    WHERE n >= 15 AND accuracy_pct < 60 GROUP BY category_id) USING (category_id)
LEFT JOIN (
    SELECT category_id, count(*) AS drifted FROM answer_pairs WHERE {sql.MATCH_PCT} < 80 GROUP BY category_id
) USING (category_id)
"""
