"""Streaming job that maintains article state from the edit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from ticketloom.functions.text import has_leak, text_key
from ticketloom.operators.edit_log import (
    get_imported_versions,
    get_published_texts,
    extract_text_edits,
    with_text,
)
from ticketloom.operators.keyed import latest_per_key, find_new_rows
from ticketloom.operators.versions import compute_new_versions
from ticketloom.plans.knowledge import get_baseline_articles
from ticketloom.scratch import materialize, materialize_with_metrics
from ticketloom.sources.tables import Table
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming.runner import start

ARTICLE_VERSIONS = Table(
    "article_versions",
    "category_id string, version_no bigint, text_key binary, text string",
    key=("category_id", "version_no"),
)
ARTICLE_STATE = Table(
    "article_state",
    "category_id string, published string, versions bigint, is_clean boolean, last_seq bigint",
    key=("category_id",),
)


def _versions_to_state(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(
        "category_id",
        col("text").alias("published"),
        col("version_no").alias("versions"),
        (~has_leak(col("text"))).alias("is_clean"),
    )


def _get_restorable_versions(
    versions_df: DataFrame, state_df: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each article's current version, plus older versions that a restore in ``events`` could reference.

    The version history is not scanned if the batch has no restore events.
    """
    current_df = state_df.select(
        "category_id",
        col("versions").alias("version_no"),
        col("published").alias("text"),
    )
    restore_depths_df = (
        events.filter(col("action") == "restore")
        .groupBy("category_id")
        .agg(F.max("idx").alias("deepest"))
    )
    min_version = (col("versions") - col("deepest") - 1).alias("oldest")
    version_bounds_df = restore_depths_df.join(state_df, "category_id").select(
        "category_id", "versions", min_version
    )
    version_bounds_df, metrics = materialize_with_metrics(
        version_bounds_df, oldest=F.min("oldest")
    )
    candidates_df = versions_df.filter(col("version_no") >= metrics["oldest"]).join(
        version_bounds_df, "category_id"
    )
    prior_versions_df = candidates_df.filter(
        "oldest <= version_no AND version_no < versions"
    ).select(versions_df.columns)
    return prior_versions_df.unionByName(
        current_df.withColumn("text_key", text_key(col("text")))
    )


def follow_edit_log(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each article's published text, version count and leak flag. Events must arrive in ``seq`` order.

    A restore can reference any earlier version, so an article's history is unbounded. It is stored as table
    rows rather than as a single value in Spark's state store. The highest ``seq`` processed per article is
    also stored, which is enough to filter out redelivered events.
    """
    new_articles_df = find_new_rows(
        get_baseline_articles(warehouse), warehouse[ARTICLE_STATE], ["category_id"]
    )
    if not new_articles_df.isEmpty():
        imported_df = get_imported_versions(new_articles_df)
        warehouse.insert_missing(ARTICLE_VERSIONS, imported_df)
        warehouse.append(ARTICLE_STATE, _versions_to_state(imported_df))

    def process_batch(batch_df: DataFrame, token: str) -> None:
        state_df = materialize(warehouse[ARTICLE_STATE])
        new_events_df = batch_df.join(
            state_df.select("category_id", "last_seq"), "category_id"
        ).filter(isnull("last_seq") | (col("seq") > col("last_seq")))
        history_df = _get_restorable_versions(
            warehouse[ARTICLE_VERSIONS], state_df, new_events_df
        )
        new_versions_df = compute_new_versions(
            history_df, extract_text_edits(new_events_df)
        )
        texts_df = get_published_texts(new_events_df).unionByName(
            history_df.drop("version_no")
        )
        write_result = warehouse.append(
            ARTICLE_VERSIONS,
            with_text(new_versions_df, texts_df, "text_key", "text"),
            token,
        )

        last_seq_df = new_events_df.groupBy("category_id").agg(
            F.max("seq").alias("last_seq")
        )
        combined_state_df = state_df.drop("last_seq").unionByName(
            _versions_to_state(write_result.rows)
        )
        latest_state_df = latest_per_key(
            combined_state_df, ["category_id"], ["versions"]
        )
        warehouse.upsert(
            ARTICLE_STATE, latest_state_df.join(last_seq_df, "category_id")
        )

    return start(warehouse, "article_state", events, process_batch, every)
