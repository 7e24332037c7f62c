"""Queries on the source corpus of example questions and answers."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import corpus
from ticketloom.plans import intake
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import CLEAN_CORPUS, CORPUS, CORPUS_TICKETS, TableFolder
from ticketloom.sources.warehouse import Warehouse


def drop_profane_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out corpus records whose question or answer contains a blocked term."""
    warehouse = Warehouse.trial(spark, data_dir)
    intake.screen_corpus(warehouse)
    return warehouse[CLEAN_CORPUS]


CLEAN_CORPUS_SQL = f"SELECT * FROM corpus WHERE {sql.CLEAN_RECORD}"


def clean_response_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each templated response to plain article text."""
    return corpus.clean_responses(TableFolder(spark, data_dir)[CORPUS])


CLEANED_RESPONSES_SQL = f"""
SELECT row_pos, {sql.cleaned("response")} AS cleaned,
    len(regexp_extract_all({sql.filled("response")}, {sql.PLACEHOLDER}))::INTEGER AS removed
FROM corpus
"""


def assign_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, sequential ticket ids to records with an intent, in one contiguous range per intent."""
    return corpus.assign_ticket_ids(
        TableFolder(spark, data_dir)[CORPUS].select("row_pos", "intent")
    )


TICKET_IDS_SQL = """
SELECT row_pos, intent, ticket_no, printf('INQ-%05d', ticket_no) AS inquiry_id
FROM (
    SELECT *, row_number() OVER (ORDER BY first_pos, row_pos) AS ticket_no
    FROM (SELECT *, min(row_pos) OVER (PARTITION BY intent) AS first_pos FROM corpus WHERE intent IS NOT NULL))
"""


def stage_corpus_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 200 clean records per intent and stage them as tickets."""
    warehouse = Warehouse.trial(spark, data_dir)
    intake.stage_corpus_tickets(warehouse)
    return warehouse[CORPUS_TICKETS]


def sample_backlog_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 90 clean records from the two broadest intents to help find missing categories."""
    return corpus.sample_backlog_candidates(TableFolder(spark, data_dir)[CORPUS])
