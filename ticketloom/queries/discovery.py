"""Approximate and machine learning queries for backlog themes, text classification and score analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from ticketloom.learning.effects import fit_agent_category_effects
from ticketloom.learning.themes import propose_keywords
from ticketloom.operators import sketches
from ticketloom.plans import learning
from ticketloom.plans.labelling import get_current_backlog
from ticketloom.sources.tables import SCORES, TableFolder
from ticketloom.sources.warehouse import Warehouse


def approx_backlog_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that occur in about 1% or more of backlog tickets, with estimated ticket counts."""
    return sketches.find_frequent_phrases(
        get_current_backlog(TableFolder(spark, data_dir))
    )


def approx_accuracy_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate agent accuracy percentiles per category, for comparison with the alert and band thresholds."""
    return sketches.estimate_accuracy_percentiles(TableFolder(spark, data_dir)[SCORES])


def propose_backlog_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten ranked phrases that would cover the most backlog tickets as keyword rules."""
    return propose_keywords(get_current_backlog(TableFolder(spark, data_dir)))


def separate_agent_and_category_effects(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate each agent's accuracy adjusted for category mix, and each category's adjusted for agent mix."""
    return fit_agent_category_effects(TableFolder(spark, data_dir)[SCORES])


def train_ticket_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2026, 7, 1)
) -> DataFrame:
    """Train on labelled tickets before ``test_from``, and return predictions for those at or after it."""
    warehouse = Warehouse.trial(spark, data_dir)
    learning.train_ticket_classifier(warehouse, test_from)
    return warehouse.report("classifier_predictions")


def label_backlog_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suggested category for each backlog ticket, or none where model confidence is low."""
    warehouse = Warehouse.trial(spark, data_dir)
    learning.suggest_backlog_labels(warehouse)
    return warehouse[learning.LABEL_SUGGESTIONS]


def cluster_backlog_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster backlog tickets by text, and return each ticket with its theme and that theme's keywords."""
    warehouse = Warehouse.trial(spark, data_dir)
    learning.cluster_backlog_themes(warehouse)
    ticket_themes = warehouse.report("ticket_themes").join(
        warehouse.report("theme_digest"), "theme_id", "left"
    )
    return ticket_themes.select(
        "inquiry_id", "theme_id", coalesce("keywords", array()).alias("keywords")
    )
