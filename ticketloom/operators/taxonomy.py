"""Build the closed category taxonomy, its prompt routes and its ticket counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    when,
)

from ticketloom import policy
from ticketloom.functions.text import humanize
from ticketloom.operators.keyed import latest_per_key, merge, with_count
from ticketloom.operators.sizing import repartition_before_expansion
from ticketloom.scratch import create_literal_table

# A taxonomy of up to this many entries is sent to every task as a single array.
INLINE_TAXONOMY_LIMIT = 10_000


def map_intents_to_classes(
    corpus: DataFrame, class_names: Mapping[str, str] = policy.CLASS_NAMES
) -> DataFrame:
    """Map each intent to the ``code`` of its last record and that code's ``class_name`` (null if unknown)."""
    records = corpus.filter(col("intent").isNotNull()).select(
        "intent", "row_pos", col("category").alias("code")
    )
    class_lookup = create_literal_table(
        corpus.sparkSession, class_names.items(), "code string, class_name string"
    )
    latest_records = latest_per_key(records, ["intent"], ["row_pos"])
    return latest_records.join(class_lookup, "code", "left").select(
        "intent", "code", "class_name"
    )


def rejected_intents(intents: DataFrame) -> DataFrame:
    """Return the rows of :func:`map_intents_to_classes` with an unknown class, which cannot become categories."""
    return intents.filter(col("class_name").isNull()).select("intent", "code")


def build_categories_from_intents(intents: DataFrame) -> DataFrame:
    """Build one category for each row of :func:`map_intents_to_classes` with a known class."""
    return intents.filter(col("class_name").isNotNull()).select(
        col("intent").alias("category_id"),
        lower("code").alias("class_id"),
        "class_name",
        humanize(col("intent")).alias("category_name"),
        lit(True).alias("active"),
    )


def merge_categories(existing: DataFrame, derived: DataFrame) -> DataFrame:
    """Upsert categories. Existing ones get the new name but keep their class and active flag."""
    return merge(existing, derived, ["category_id"], update=["category_name"])


def default_prompt_key() -> Column:
    """Return the drafting prompt key for a category that has none configured."""
    return concat(lit(policy.PROMPT_KEY_PREFIX), "category_id")


def build_default_routes(categories: DataFrame) -> DataFrame:
    """Build one route to the drafting assistant per category. No route may answer a client directly."""
    return categories.select(
        "category_id",
        default_prompt_key().alias("prompt_key"),
        lit(True).alias("copilot_only"),
    )


def filter_to_taxonomy(
    df: DataFrame, categories: DataFrame, column: str = "category_id"
) -> DataFrame:
    """Keep the rows whose ``column`` exactly matches a category ID, active or not."""
    return df.join(
        categories.select(col("category_id").alias(column)), column, "left_semi"
    ).select(df.columns)


def with_traffic(df: DataFrame, classifications: DataFrame) -> DataFrame:
    """Add ``traffic``, the number of tickets labelled with each row's category."""
    return with_count(df, classifications, "category_id", "traffic")


def compute_class_distribution(
    categories: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Count categories and classified tickets per class name."""
    return (
        with_traffic(categories, classifications)
        .groupBy("class_name")
        .agg(count("*").alias("category_count"), F.sum("traffic").alias("tickets"))
    )


def cross_join_scopes(
    df: DataFrame, scopes: DataFrame, inline_limit: int = INLINE_TAXONOMY_LIMIT
) -> DataFrame:
    """Cross join ``df`` with the categories or classes in ``scopes``, for drill-downs that show every scope.

    The scopes are counted first. A small set is collected into an array and exploded, with no join. A larger one
    is hashed into blocks and joined on the block number, so no task holds all of it.
    """
    num_scopes = scopes.count()
    df = repartition_before_expansion(df)
    if num_scopes <= inline_limit:
        scopes_array = scopes.agg(collect_list(struct(*scopes.columns))).scalar()
        return df.withColumn("scopes", scopes_array).select(
            *df.columns, inline("scopes")
        )
    num_blocks = -(-num_scopes // max(1, inline_limit // 100))
    hashed_scopes = scopes.withColumn(
        "block", pmod(F.hash(*scopes.columns), lit(num_blocks))
    )
    replicated_df = df.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return replicated_df.join(hashed_scopes, "block").drop("block")


def compute_reseed_impact(
    derived: DataFrame,
    categories: DataFrame,
    routes: DataFrame,
    articles: DataFrame,
    classifications: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Report how replacing ``categories`` with ``derived`` would affect each category and its dependent rows."""
    old_class = col("old_class")
    new_class = col("new_class")
    change_type = (
        when(old_class.isNull(), "added")
        .when(new_class.isNull(), "dropped")
        .when(old_class != new_class, "moved")
        .otherwise("same")
    )
    impact = (
        categories.select("category_id", col("class_id").alias("old_class"))
        .join(
            derived.select("category_id", col("class_id").alias("new_class")),
            "category_id",
            "full",
        )
        .select("category_id", change_type.alias("fate"))
    )
    dependent_tables = {
        "lost_articles": articles,
        "lost_labels": classifications,
        "lost_cells": scores,
        "lost_route": routes,
    }
    for count_col, df in dependent_tables.items():
        impact = with_count(impact, df, "category_id", count_col)
    return impact.withColumn("lost_route", col("lost_route") > 0)
