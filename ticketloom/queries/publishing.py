"""Queries that publish documents or the assistant's queue and read the output back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, transform

from ticketloom.operators.documents import flatten_classes
from ticketloom.plans import publishing
from ticketloom.queries import shared_sql as sql
from ticketloom.queries.criteria import CELL_METRICS_SQL, OVERALL_METRICS_SQL
from ticketloom.sources.json_files import read_documents
from ticketloom.sources.warehouse import Warehouse


def build_class_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation tree: categories that have an article, grouped by class, with their ticket counts."""
    warehouse = Warehouse.trial(spark, data_dir)
    publishing.build_class_tree(warehouse)
    return read_documents(warehouse, publishing.CLASS_TREE)


CLASS_TREE_SQL = f"""
SELECT class_id, max(class_name) AS class_name,
    list(struct_pack(id := category_id, name := category_name, traffic := traffic) ORDER BY category_name, category_id)
        AS items
FROM (SELECT *, {sql.label_count("categories")} AS traffic FROM categories) SEMI JOIN articles USING (category_id)
GROUP BY class_id
"""


def build_kb_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog and return each category's article body, legal basis, ticket count and latest example."""
    warehouse = Warehouse.trial(spark, data_dir)
    publishing.build_kb_catalog(warehouse)
    return flatten_classes(read_documents(warehouse, publishing.KB_CATALOG)).select(
        "category_id",
        "class_id",
        "category_name",
        "body",
        "source",
        "legal_statement",
        "traffic",
        "example.pair_id",
        "example.question",
        "example.match_pct",
    )


KB_CATALOG_SQL = f"""
SELECT category_id, class_id, category_name, body, source, legal_statement, {sql.label_count("categories")} AS traffic,
    pair_id, question, {sql.MATCH_PCT} AS match_pct
FROM categories LEFT JOIN articles USING (category_id) LEFT JOIN (
    SELECT * FROM answer_pairs QUALIFY pair_id = max(pair_id) OVER (PARTITION BY category_id)) USING (category_id)
"""


def build_agent_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scorecards and return one row per agent and criterion, with category scores and example ticket IDs."""
    warehouse = Warehouse.trial(spark, data_dir)
    publishing.build_agent_scorecards(warehouse)
    criteria_df = read_documents(warehouse, publishing.SCORECARDS).select(
        "agent_id", inline("criteria")
    )
    category_scores = transform(
        "by_category",
        lambda score: score.withField("examples", score["examples"]["inquiry_id"]),
    )
    return criteria_df.select(
        "agent_id",
        "criterion_id",
        "pct",
        "n",
        "autofail_categories",
        category_scores.alias("by_category"),
    )


SCORECARDS_SQL = f"""
WITH newest AS (
    SELECT category_id, list(inquiry_id ORDER BY example_no) AS ids FROM {sql.RANKED_TICKETS}
    WHERE example_no <= 6 GROUP BY category_id),
cells AS (
    SELECT agent_id, criterion_id,
        list(struct_pack(category_id, pct, n, examples := coalesce(ids, [])) ORDER BY category_id) AS entries
    FROM ({CELL_METRICS_SQL}) LEFT JOIN newest USING (category_id) GROUP BY agent_id, criterion_id)
SELECT agent_id, criterion_id, pct, n,
    CASE WHEN criterion_id = 'accuracy' THEN autofail_categories ELSE [] END AS autofail_categories,
    coalesce(entries, []) AS by_category
FROM ({OVERALL_METRICS_SQL}) LEFT JOIN cells USING (agent_id, criterion_id)
"""


def build_ticket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lists for the editor's ticket panel: the eight most recent tickets per category."""
    warehouse = Warehouse.trial(spark, data_dir)
    publishing.build_ticket_lists(warehouse)
    return read_documents(warehouse, publishing.TICKET_LISTS)


TICKET_LISTS_SQL = f"""
SELECT category_id, list({{
    'inquiry_id': inquiry_id, 'client': client_name, 'topic': topic_text, 'agent_id': agent_id, 'opened_at': opened_at
}} ORDER BY example_no) AS examples
FROM {sql.RANKED_TICKETS} WHERE example_no <= 8 GROUP BY category_id
"""


def seed_review_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed and return the initial editorial review state of each imported article."""
    warehouse = Warehouse.trial(spark, data_dir)
    publishing.seed_review_state(warehouse)
    return read_documents(warehouse, publishing.REVIEW_STATE).drop(
        "title", "body", "source"
    )


INITIAL_REVIEW_STATE_SQL = """
SELECT category_id, true AS generalized,
    [{'statement': legal_statement, 'verdict': CASE source WHEN 'external' THEN 'confirmed' ELSE 'internal' END}]
        AS legal_statements,
    [{'who': 'Knowledge base import', 'logged_when': 'initial export', 'snapshot_text': NULL::VARCHAR}] AS history,
    shared_block.block_id AS shared_block_id
FROM articles
"""


def route_tickets_to_copilot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drafting assistant's work queue: each classified ticket with its prompt route and article state."""
    warehouse = Warehouse.trial(spark, data_dir)
    publishing.route_tickets_to_copilot(warehouse)
    return publishing.read_copilot_queue(warehouse).drop("topic_text")


COPILOT_QUEUE_SQL = """
SELECT inquiry_id, agent_id, category_id, class_id, class_name, category_name,
    coalesce(prompt_key, 'draft_' || category_id) AS prompt_key, true AS copilot_only,
    CASE WHEN title IS NULL THEN 'missing' WHEN body = '' OR body LIKE '(pending content%' THEN 'pending'
        ELSE 'ready' END AS article_state,
    title AS article_title
FROM inquiries JOIN classifications USING (inquiry_id) JOIN categories USING (category_id)
LEFT JOIN articles USING (category_id)
"""
