"""The drafting assistant's work queue, and the divergence between its drafts and reference answers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    lit,
)

from ticketloom import policy
from ticketloom.functions.scores import band, divide_half_up
from ticketloom.functions.text import words
from ticketloom.operators.articles import article_state
from ticketloom.operators.labels import get_classified_tickets
from ticketloom.operators.sizing import repartition_small_input
from ticketloom.operators.taxonomy import default_prompt_key
from ticketloom.scratch import materialize


def build_work_queue(
    inquiries: DataFrame,
    classifications: DataFrame,
    categories: DataFrame,
    routes: DataFrame,
    articles: DataFrame,
) -> DataFrame:
    """Return tickets labelled with a valid category, enriched with their class, prompt route and article state."""
    category_lookup = (
        categories.join(routes, "category_id", "left")
        .join(articles, "category_id", "left")
        .select(
            "category_id",
            "class_id",
            "class_name",
            "category_name",
            coalesce("prompt_key", default_prompt_key()).alias("prompt_key"),
            lit(True).alias("copilot_only"),
            article_state().alias("article_state"),
            col("title").alias("article_title"),
        )
    )
    # Materialize the lookup: Spark overestimates join output size and would otherwise shuffle tickets by category.
    queue = get_classified_tickets(inquiries, classifications).join(
        materialize(category_lookup), "category_id"
    )
    return queue.select(
        "inquiry_id", "agent_id", *category_lookup.columns, "topic_text"
    )


def with_match_pct(pairs: DataFrame) -> DataFrame:
    """Add ``match_pct``, the word-level Jaccard similarity of the draft and reference answer as a percentage."""
    tokenized = pairs.withColumns(
        {"ours": words(col("draft")), "theirs": words(col("reference_answer"))}
    )
    word_counts = tokenized.withColumns(
        {
            "in_both": array_size(array_intersect("ours", "theirs")).cast("bigint"),
            "in_either": array_size(array_union("ours", "theirs")),
        }
    )
    match_pct = divide_half_up(100 * col("in_both"), col("in_either"))
    return word_counts.select(*pairs.columns, match_pct.cast("int").alias("match_pct"))


def compute_answer_divergence(
    pairs: DataFrame, threshold: int = policy.DIVERGENCE_THRESHOLD
) -> DataFrame:
    """Compute each pair's match percentage, band and ``diverged`` flag (false if there is nothing to compare)."""
    match_pct = col("match_pct")
    texts = repartition_small_input(
        pairs.select("pair_id", "category_id", "draft", "reference_answer")
    )
    return with_match_pct(texts).select(
        "pair_id",
        "category_id",
        match_pct,
        coalesce(match_pct < threshold, lit(False)).alias("diverged"),
        band(match_pct).alias("band"),
    )
