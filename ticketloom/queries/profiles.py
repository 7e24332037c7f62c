"""Queries for client profiles."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import profiles
from ticketloom.plans import profiles as jobs
from ticketloom.sources.tables import (
    CATEGORIES,
    CLASSIFICATIONS,
    CLIENT_PROFILES,
    INQUIRIES,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse


def refresh_client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, write and return each client's profile: ticket count, top three categories and last contact time."""
    warehouse = Warehouse.trial(spark, data_dir)
    jobs.refresh_client_profiles(warehouse)
    return warehouse[CLIENT_PROFILES]


CLIENT_PROFILES_SQL = """
SELECT client_name, total_inquiries, coalesce(names[:3], []) AS top_categories, last_contact
FROM (SELECT client_name, count(*) AS total_inquiries, max(opened_at) AS last_contact FROM inquiries GROUP BY ALL)
LEFT JOIN (
    SELECT client_name, list(category_name ORDER BY n DESC, category_name) AS names
    FROM (
        SELECT client_name, category_name, count(*) AS n
        FROM inquiries JOIN classifications USING (inquiry_id) JOIN categories USING (category_id) GROUP BY ALL)
    GROUP BY client_name
) USING (client_name)
"""


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five clients by ticket count, with their most frequent categories."""
    tables = TableFolder(spark, data_dir)
    return profiles.top_clients(
        tables[INQUIRIES], tables[CLASSIFICATIONS], tables[CATEGORIES]
    )


TOP_CLIENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_inquiries DESC, client_name)::INTEGER AS place, * EXCLUDE (last_contact)
FROM ({CLIENT_PROFILES_SQL}) QUALIFY place <= 5
"""
