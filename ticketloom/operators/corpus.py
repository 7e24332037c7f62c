"""Filtering, cleaning, sampling and ticket ID assignment for the source corpus of questions and answers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from ticketloom import policy
from ticketloom.functions.text import (
    clean_template,
    is_profane,
    count_unknown_placeholders,
)
from ticketloom.operators.keyed import earliest_per_key
from ticketloom.operators.ordering import (
    number_rows,
    seeded_random_order,
    top_per_group,
    top_rows,
)
from ticketloom.operators.sizing import repartition_small_input
from ticketloom.scratch import materialize, materialize_with_metrics


def _is_clean(blocklist: str) -> Column:
    return ~(
        is_profane(col("instruction"), blocklist)
        | is_profane(col("response"), blocklist)
    )


def drop_profane(corpus: DataFrame, blocklist: str = policy.BLOCKLIST) -> DataFrame:
    """Drop records whose question or answer contains a blocked term."""
    return corpus.filter(_is_clean(blocklist))


def clean_responses(corpus: DataFrame) -> DataFrame:
    """Convert each answer to plain text and count the placeholders ``removed`` from it."""
    response = col("response")
    return repartition_small_input(corpus).select(
        "row_pos",
        clean_template(response).alias("cleaned"),
        count_unknown_placeholders(response).alias("removed"),
    )


def get_first_clean_answers(
    corpus: DataFrame, blocklist: str = policy.BLOCKLIST
) -> DataFrame:
    """Return each intent's first answer that passes the blocklist, as ``category_id`` and a cleaned ``body``."""
    answers = drop_profane(
        corpus.filter(col("intent").isNotNull() & col("response").isNotNull()),
        blocklist,
    )
    first_answers = earliest_per_key(
        answers.select("intent", "row_pos", "response"), ["intent"], ["row_pos"]
    )
    return first_answers.select(
        col("intent").alias("category_id"),
        clean_template(col("response")).alias("body"),
    )


def filter_ticket_candidates(
    corpus: DataFrame, blocklist: str = policy.BLOCKLIST
) -> DataFrame:
    """Keep records eligible to become tickets: those with an intent, a question and no blocked terms."""
    return drop_profane(
        corpus.filter(col("intent").isNotNull() & col("instruction").isNotNull()),
        blocklist,
    )


def sample_per_intent(records: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``size`` records per intent, or all if it has fewer. Deterministic for a given seed."""
    return top_per_group(
        records, ["intent"], seeded_random_order("row_pos", seed), size, "draw"
    ).drop("draw")


def assign_ticket_ids(
    records: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Add a consecutive ``ticket_no`` and the corresponding ``inquiry_id``, dropping records without an intent.

    Each intent gets a contiguous range of numbers. Ranges are ordered by the intent's first appearance in
    ``records``, or in the source population ``drawn_from`` if provided.
    """
    population = records if drawn_from is None else drawn_from
    first_seen = materialize(
        population.groupBy("intent").agg(F.min("row_pos").alias("intent_pos"))
    )
    numbered = number_rows(
        records.join(first_seen, "intent"), ["intent_pos", "row_pos"], "ticket_no"
    )
    return numbered.select(
        *records.columns,
        "ticket_no",
        format_string(policy.TICKET_ID_FORMAT, "ticket_no").alias("inquiry_id")
    )


def sample_backlog_candidates(
    corpus: DataFrame,
    size: int = 90,
    seed: int = 11,
    intents: Sequence[str] = policy.BROAD_INTENTS,
) -> DataFrame:
    """Sample a total of ``size`` eligible records across the broad ``intents``, as uncategorized tickets."""
    eligible = filter_ticket_candidates(corpus.filter(col("intent").isin(*intents)))
    candidates, metrics = materialize_with_metrics(
        eligible.select("row_pos", "intent", "instruction")
    )
    return top_rows(
        candidates, seeded_random_order("row_pos", seed), size, "draw"
    ).select(
        format_string(policy.BACKLOG_TICKET_ID_FORMAT, "draw").alias("inquiry_id"),
        lit(policy.UNCATEGORIZED).alias("category_hint"),
        lit(metrics["rows"]).cast("bigint").alias("candidates"),
        "row_pos",
        "intent",
        col("instruction").alias("topic_text"),
    )
