"""Jobs that write knowledge-base articles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if

from ticketloom import policy
from ticketloom.operators import articles
from ticketloom.operators.constraints import find_violations
from ticketloom.operators.corpus import get_first_clean_answers
from ticketloom.operators.edit_log import EditLog
from ticketloom.operators.keyed import find_new_rows
from ticketloom.operators.taxonomy import filter_to_taxonomy
from ticketloom.plans.job import Metrics, job
from ticketloom.scratch import materialize, materialize_with_metrics
from ticketloom.session import run_concurrently
from ticketloom.sources.tables import (
    ARTICLE_EVENTS,
    ARTICLES,
    CATEGORIES,
    CORPUS,
    CURATED_FIELDS,
    IMPORTED_BODIES,
    Table,
)
from ticketloom.sources.warehouse import Warehouse

CURATED_ARTICLES = Table(
    "curated_articles",
    f"category_id string, title string, body string, {CURATED_FIELDS}",
    key=("category_id",),
    required=("title", "body"),
)


@job
def create_article_slots(warehouse: Warehouse, run_time: datetime) -> Metrics:
    """Insert a placeholder article for each category that has none."""
    inserted = warehouse.insert_missing(
        ARTICLES, articles.build_placeholder_articles(warehouse[CATEGORIES], run_time)
    )
    return {"added": inserted.count, "slots": warehouse[ARTICLES].count()}


@job
def fill_article_bodies(warehouse: Warehouse, run_time: datetime) -> Metrics:
    """Set each article's body to the first clean corpus answer for its category."""
    categories = warehouse[CATEGORIES]
    answers = materialize(get_first_clean_answers(warehouse[CORPUS]))
    bodies = filter_to_taxonomy(answers, categories)
    updated_articles = articles.apply_article_bodies(
        warehouse[ARTICLES], bodies, policy.FILL_AUTHOR, run_time
    )
    unmatched_intents = find_new_rows(answers, categories, ["category_id"]).select(
        col("category_id").alias("intent")
    )
    upserted, skipped = run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(ARTICLES, updated_articles),
        lambda: warehouse.write_report("intents_without_category", unmatched_intents),
    )
    populated_count = warehouse[ARTICLES].filter(articles.is_filled()).count()
    return {
        "filled": upserted.count,
        "skipped_intents": skipped.count,
        "with_content": populated_count,
    }


@job
def import_curated_articles(
    warehouse: Warehouse, curated: DataFrame, run_time: datetime
) -> Metrics:
    """Upsert curated articles, including their legal basis. No categories are created.

    Articles with an unknown category, no usable body or an invalid source are written to the
    ``refused_articles`` report, and ``curated_outcomes`` lists the outcome for every category. The whole
    import fails if any article has a duplicate key or a null title or body.
    """
    curated = CURATED_ARTICLES.conform(curated)
    if violations := find_violations({CURATED_ARTICLES: curated}).take(5):
        raise ValueError(
            f"Cannot import: {', '.join(f'{violation.key} breaks {violation.rule}' for violation in violations)}."
        )
    is_accepted = col("outcome") == "imported"
    outcome = col("outcome")
    validated, metrics = materialize_with_metrics(
        articles.validate_curated(curated, warehouse[CATEGORIES]),
        external=count_if(is_accepted & (col("source") == "external")),
        internal=count_if(is_accepted & (col("source") == "internal")),
        not_covered=count_if(~is_accepted & (outcome != "unknown_category")),
    )
    changed_articles = CURATED_ARTICLES.conform(validated.filter(is_accepted)).subtract(
        CURATED_ARTICLES.conform(warehouse[ARTICLES])
    )
    upserted, rejected, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(
            ARTICLES,
            changed_articles.withColumns(
                articles.audit_columns(policy.BASELINE_AUTHOR, run_time)
            ),
        ),
        lambda: warehouse.write_report(
            "refused_articles",
            validated.filter(~is_accepted & (outcome != "not_delivered")),
        ),
        lambda: warehouse.write_report(
            "curated_outcomes", validated.select("category_id", "outcome")
        ),
    )
    del metrics["rows"]
    return {**metrics, "changed": upserted.count, "refused": rejected.count}


def get_baseline_articles(warehouse: Warehouse) -> DataFrame:
    """Return the articles with their pre-edit bodies, even after the edit log has been applied."""
    if not warehouse.has(IMPORTED_BODIES):
        return warehouse[ARTICLES]
    joined = warehouse[ARTICLES].join(warehouse[IMPORTED_BODIES], "category_id", "left")
    return materialize(
        joined.withColumn("body", coalesce("imported_body", "body")).drop(
            "imported_body"
        )
    )


def edit_log(warehouse: Warehouse) -> EditLog:
    return EditLog(get_baseline_articles(warehouse), warehouse[ARTICLE_EVENTS])


@job
def apply_edit_log(warehouse: Warehouse, run_time: datetime) -> Metrics:
    """Set each article's body to its published text, and report published and draft text in ``current_texts``.

    Each body is backed up before its first overwrite, so later runs replay the log from the same baseline.
    """
    current_texts = warehouse.write_report(
        "current_texts", edit_log(warehouse).current_text()
    )
    existing_articles = warehouse[ARTICLES]
    stale_articles = existing_articles.join(current_texts.rows, "category_id").filter(
        col("body") != col("published")
    )
    warehouse.insert_missing(
        IMPORTED_BODIES, stale_articles.withColumnRenamed("body", "imported_body")
    )
    bodies = stale_articles.select("category_id", col("published").alias("body"))
    updated = warehouse.upsert(
        ARTICLES,
        articles.apply_article_bodies(
            existing_articles, bodies, policy.EDIT_LOG_AUTHOR, run_time
        ),
    )
    return {"articles": current_texts.count, "updated": updated.count}
