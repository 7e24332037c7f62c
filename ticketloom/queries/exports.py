"""Queries that write a CSV export and read it back as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import exports
from ticketloom.sources.warehouse import Warehouse


def _round_trip(
    spark: SparkSession, data_dir: str, export: exports.Export
) -> DataFrame:
    warehouse = Warehouse.trial(spark, data_dir)
    exports.write_export(warehouse, export)
    return exports.read_export(warehouse, export, numbered=bool(export.order))


def export_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five exports, validate them against their sources, and return their headers and record counts."""
    warehouse = Warehouse.trial(spark, data_dir)
    exports.export_warehouse(warehouse)
    return warehouse.report("export_manifest").drop("path")


EXPORT_MANIFEST_SQL = """
SELECT 'articles' AS export_name, 'class_id,class_name,category_id,category_name,title,body' AS header,
    count(*) AS records FROM articles JOIN categories USING (category_id)
UNION ALL SELECT 'classification', 'inquiry_id,category_id', count(*) FROM classifications
UNION ALL SELECT 'agent_category_scores', 'agent_id,category_id,accuracy_pct,n,autofail', count(*)
    FROM agent_category_scores
UNION ALL SELECT 'client_profile', 'client_name,total_inquiries,top_categories,last_contact',
    count(DISTINCT client_name) FROM inquiries
UNION ALL SELECT 'example_tickets', 'inquiry_id,category_id,client_name,topic_text,agent_id,opened_at', count(*)
    FROM inquiries JOIN classifications USING (inquiry_id)
"""


def export_articles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export articles with their class and category, sorted by class name and category name."""
    return _round_trip(spark, data_dir, exports.ARTICLES_EXPORT)


ARTICLES_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY class_name, category_name, category_id) AS record_no,
    class_id, class_name, category_id, category_name, title, body
FROM articles JOIN categories USING (category_id)
"""


def export_classification_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each ticket's label, sorted by ticket id. Message text is excluded."""
    return _round_trip(spark, data_dir, exports.CLASSIFICATION_EXPORT)


CLASSIFICATION_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY inquiry_id) AS record_no, inquiry_id, category_id FROM classifications
"""


def export_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export agent-category scores, sorted by agent and category."""
    return _round_trip(spark, data_dir, exports.SCORES_EXPORT)


SCORES_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY agent_id, category_id) AS record_no, * FROM agent_category_scores
"""


def export_client_profiles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export client profiles, with the list of top categories serialized into a single field."""
    return _round_trip(spark, data_dir, exports.PROFILES_EXPORT)


def export_example_tickets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all classified tickets, sorted by category and then newest first."""
    return _round_trip(spark, data_dir, exports.EXAMPLES_EXPORT)


EXAMPLES_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY category_id, opened_at DESC, inquiry_id) AS record_no,
    inquiry_id, category_id, client_name, topic_text, nullif(agent_id, '') AS agent_id, opened_at
FROM inquiries JOIN classifications USING (inquiry_id)
"""
