"""Queries that call a language model, defaulting to an offline stub based on word matching.

In both cases, the ``model`` column identifies the model that produced the responses.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.learning.language_models import (
    LanguageModel,
    OfflineClassifier,
    OfflineDrafter,
)
from ticketloom.plans import assistant
from ticketloom.queries import RUN_TIME
from ticketloom.sources.warehouse import Warehouse


def classify_with_language_model(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return each backlog ticket with its predicted label, or an ``outcome`` explaining why it has none."""
    warehouse = Warehouse.trial(spark, data_dir)
    assistant.classify_with_language_model(
        warehouse, model or OfflineClassifier(), run_time
    )
    return warehouse.report("model_labels")


def draft_agent_replies(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Return each classified ticket with a draft reply for agent review, or the reason none was drafted."""
    warehouse = Warehouse.trial(spark, data_dir)
    assistant.draft_agent_replies(warehouse, model or OfflineDrafter())
    return warehouse[assistant.REPLY_DRAFTS]
