"""Queries for the taxonomy and its prompt routes."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import taxonomy
from ticketloom.operators.keyed import union_with_new_flag, merge
from ticketloom.plans import taxonomy as jobs
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import (
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    CORPUS,
    PROMPT_ROUTES,
    SCORES,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse


def seed_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the taxonomy from the corpus: one category per intent, using the class of the intent's last record."""
    warehouse = Warehouse.trial(spark, data_dir)
    jobs.seed_taxonomy(warehouse)
    return warehouse[CATEGORIES]


SEEDED_TAXONOMY_SQL = f"""
SELECT intent AS category_id, lower(category) AS class_id, class_name, {sql.humanize("intent")} AS category_name,
    true AS active
FROM (SELECT * FROM corpus WHERE intent IS NOT NULL QUALIFY row_pos = max(row_pos) OVER (PARTITION BY intent))
JOIN (VALUES ('ACCOUNT', 'Account'), ('CANCEL', 'Cancellations'), ('CONTACT', 'Contact & Escalation'),
    ('DELIVERY', 'Delivery'), ('FEEDBACK', 'Feedback'), ('INVOICE', 'Invoicing'), ('ORDER', 'Orders'),
    ('PAYMENT', 'Payment'), ('REFUND', 'Refunds'), ('SHIPPING', 'Shipping'), ('SUBSCRIPTION', 'Subscriptions')
) classes(category, class_name) USING (category)
"""


def upsert_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corpus-derived categories into the taxonomy and return each category with its merge outcome."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing_df = warehouse[CATEGORIES]
    jobs.upsert_taxonomy(warehouse)
    return merge(existing_df, warehouse.last_written(CATEGORIES), CATEGORIES.key)


MERGED_TAXONOMY_SQL = f"""
SELECT category_id, coalesce(stored.class_id, seeded.class_id) AS class_id,
    coalesce(stored.class_name, seeded.class_name) AS class_name,
    coalesce(seeded.category_name, stored.category_name) AS category_name, coalesce(stored.active, true) AS active,
    CASE WHEN stored.active IS NULL THEN 'inserted' WHEN seeded.active THEN 'updated' ELSE 'kept' END AS outcome
FROM categories stored FULL JOIN ({SEEDED_TAXONOMY_SQL}) seeded USING (category_id)
"""


def route_category_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a drafting assistant route for each category without one and return all routes with new rows flagged."""
    warehouse = Warehouse.trial(spark, data_dir)
    existing_df = warehouse[PROMPT_ROUTES]
    jobs.route_category_prompts(warehouse)
    return union_with_new_flag(existing_df, warehouse.last_written(PROMPT_ROUTES))


PROMPT_ROUTES_SQL = """
SELECT category_id, coalesce(c.prompt_key, 'draft_' || category_id) AS prompt_key, true AS copilot_only,
    c.prompt_key IS NULL AS is_new
FROM categories c
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categories and classified tickets per class."""
    tables = TableFolder(spark, data_dir)
    return taxonomy.compute_class_distribution(
        tables[CATEGORIES], tables[CLASSIFICATIONS]
    )


CLASS_DISTRIBUTION_SQL = """
SELECT class_name, count(DISTINCT category_id) AS category_count, count(inquiry_id) AS tickets
FROM categories LEFT JOIN classifications USING (category_id) GROUP BY class_name
"""


def reseed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how :func:`seed_taxonomy` would change each category and how many dependent rows would be lost."""
    tables = TableFolder(spark, data_dir)
    derived_categories_df = taxonomy.build_categories_from_intents(
        taxonomy.map_intents_to_classes(tables[CORPUS])
    )
    return taxonomy.compute_reseed_impact(
        derived_categories_df,
        tables[CATEGORIES],
        tables[PROMPT_ROUTES],
        tables[ARTICLES],
        tables[CLASSIFICATIONS],
        tables[SCORES],
    )


RESEED_IMPACT_SQL = f"""
WITH fates AS (
    SELECT category_id, stored.prompt_key IS NOT NULL AS lost_route,
        CASE WHEN stored.class_id IS NULL THEN 'added' WHEN seeded.class_id IS NULL THEN 'dropped'
            WHEN stored.class_id = seeded.class_id THEN 'same' ELSE 'moved' END AS fate
    FROM categories stored FULL JOIN ({SEEDED_TAXONOMY_SQL}) seeded USING (category_id))
SELECT category_id, fate,
    (SELECT count(*) FROM articles a WHERE a.category_id = fates.category_id) AS lost_articles,
    {sql.label_count("fates")} AS lost_labels,
    (SELECT count(*) FROM agent_category_scores s WHERE s.category_id = fates.category_id) AS lost_cells, lost_route
FROM fates
"""
