"""Machine learning jobs. They write models and tables for human review, and never assign labels."""

from datetime import datetime

from pyspark.sql.functions import avg, col, count, isnull, when

from ticketloom.functions.times import timestamp_ntz_literal
from ticketloom.learning import themes
from ticketloom.learning.classifier import Classifier, predict, train_classifier
from ticketloom.operators.labels import get_classified_tickets, with_unanimous_hint
from ticketloom.operators.taxonomy import filter_to_taxonomy
from ticketloom.plans.job import Metrics, job
from ticketloom.plans.labelling import get_current_backlog
from ticketloom.scratch import observe_metrics
from ticketloom.sources.tables import (
    CATEGORIES,
    CLASSIFICATIONS,
    CORPUS,
    INQUIRIES,
    SNAPSHOTS,
    Table,
)
from ticketloom.sources.warehouse import Warehouse

LABEL_SUGGESTIONS = Table(
    "label_suggestions",
    "inquiry_id string, hint string, suggested_category_id string, confidence double",
    key=("inquiry_id",),
)

_CLASSIFIER = "ticket_classifier"


def load_ticket_classifier(warehouse: Warehouse) -> Classifier:
    """Load the latest model saved by :func:`train_ticket_classifier`, for use with ``classifier.predict``."""
    return Classifier.load(
        warehouse.spark, warehouse.folder("models", _CLASSIFIER).newest()
    )


@job
def train_ticket_classifier(warehouse: Warehouse, test_from: datetime) -> Metrics:
    """Train on the labelled tickets opened before ``test_from``, save the model, and evaluate it on the rest.

    Evaluation uses the model reloaded from storage. Predictions are written to the ``classifier_predictions``
    report, and per-category accuracy to ``classifier_accuracy``.
    """
    labelled = filter_to_taxonomy(
        get_classified_tickets(warehouse[INQUIRIES], warehouse[CLASSIFICATIONS]),
        warehouse[CATEGORIES],
    )
    is_train = col("opened_at") < timestamp_ntz_literal(test_from)
    model = train_classifier(labelled.filter(is_train), "topic_text")
    if model is not None:
        warehouse.folder("models", _CLASSIFIER).write_with(model.save)
        model = load_ticket_classifier(warehouse)

    test_set = labelled.filter(~is_train).select(
        "inquiry_id", "category_id", "topic_text"
    )
    accuracy = avg((col("predicted_category_id") == col("category_id")).cast("int"))
    predictions, observation = observe_metrics(
        predict(model, test_set if model else test_set.limit(0)), accuracy=accuracy
    )
    predictions_result = warehouse.write_report("classifier_predictions", predictions)
    category_accuracy = predictions_result.rows.groupBy("category_id").agg(
        count("*").alias("tickets"), accuracy.alias("accuracy")
    )
    warehouse.write_report("classifier_accuracy", category_accuracy)
    return {"tested": predictions_result.count, "accuracy": observation.get["accuracy"]}


@job
def suggest_backlog_labels(warehouse: Warehouse, threshold: float = 0.7) -> Metrics:
    """Train on corpus questions and suggest a category for backlog tickets whose confidence meets ``threshold``.

    Snapshot hints are stored alongside the suggestions for evaluation only. They are never used as model input.
    """
    categories = warehouse[CATEGORIES]
    questions = (
        warehouse[CORPUS]
        .filter(col("instruction").isNotNull())
        .withColumnRenamed("intent", "category_id")
    )
    model = train_classifier(filter_to_taxonomy(questions, categories), "instruction")

    suggested_category = when(
        col("confidence") >= threshold, col("predicted_category_id")
    )
    backlog = get_current_backlog(warehouse).select("inquiry_id", "topic_text")
    suggestions = with_unanimous_hint(predict(model, backlog), warehouse[SNAPSHOTS])
    suggestions = LABEL_SUGGESTIONS.conform(
        suggestions.withColumn("suggested_category_id", suggested_category)
    )
    suggestions, observation = observe_metrics(
        suggestions, unlabelled=avg(isnull("suggested_category_id").cast("int"))
    )
    result = warehouse.replace(LABEL_SUGGESTIONS, suggestions)

    matches_hint = col("suggested_category_id").eqNullSafe(col("hint")).cast("int")
    return {
        "tickets": result.count,
        "threshold": threshold,
        "hint_agreement": filter_to_taxonomy(result.rows, categories, "hint")
        .agg(avg(matches_hint))
        .first()[0],
        "unlabelled_share": observation.get["unlabelled"],
    }


@job
def cluster_backlog_themes(warehouse: Warehouse, max_themes: int = 20) -> Metrics:
    """Cluster the backlog by text, reporting assignments in ``ticket_themes`` and summaries in ``theme_digest``."""
    backlog = get_current_backlog(warehouse)
    assignments = warehouse.write_report(
        "ticket_themes", themes.cluster_tickets(backlog, max_themes)
    )
    summaries = warehouse.write_report(
        "theme_digest", themes.describe_themes(assignments.rows, warehouse[INQUIRIES])
    )
    return {"tickets": assignments.count, "themes": summaries.count}
