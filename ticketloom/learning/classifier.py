"""A naive Bayes classifier for ticket text that uses every informative word as a feature.

Weights are stored in a table with one row per word and joined to tickets for scoring, so vocabulary size is
unbounded. The driver collects only one row per category and a capped number of weights for the most common words.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from ticketloom.functions.text import words
from ticketloom.operators.joins import salted_join
from ticketloom.operators.keyed import count_by
from ticketloom.operators.ordering import top_rows
from ticketloom.scratch import (
    create_literal_table,
    materialize,
    materialize_with_metrics,
)

# Weights are stored as integer multiples of this unit so their sum does not depend on word order.
_FIXED_POINT_UNIT = 1e-9
_SCORES_PER_BATCH = 1 << 21

# Maximum number of weights (16 MB) broadcast to every task instead of being shuffled with the tickets.
MAX_BROADCAST_WEIGHTS = 1 << 21


def _extract_terms(text_col: str) -> Column:
    return array_distinct(words(coalesce(text_col, lit("")))).alias("terms")


class Classifier(NamedTuple):
    """A trained model. A category's score is its ``log_prior``, plus ``log_unseen`` and any ``lift`` per known word."""

    categories: DataFrame
    words: DataFrame

    def save(self, path: str) -> None:
        for name, df in self._asdict().items():
            df.write.parquet(os.path.join(path, name))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        return cls(
            *(spark.read.parquet(os.path.join(path, name)) for name in cls._fields)
        )


def _select_informative_words(
    examples: DataFrame, priors: DataFrame, min_information: float
) -> DataFrame:
    """Return each ``word`` that is predictive of the category, with its per-category counts in ``uses``.

    A word's information is the KL divergence of its category distribution from the prior, as a fraction of
    the prior's entropy. Greetings and stop words score near zero, but if kept they would outweigh the one or
    two predictive words, especially at the expense of small categories.
    """
    word_counts = count_by(
        examples.select("category_id", explode("terms").alias("word")),
        ["word", "category_id"],
        "n",
    )
    n, doc_freq = col("n"), F.sum("n")
    divergence = F.round(F.sum(n * log(n / col("prior"))) / doc_freq - log(doc_freq), 9)
    entropy = priors.agg(-F.sum(col("prior") * log("prior"))).scalar()
    category_counts = collect_list(struct("category_no", "n"))
    return (
        word_counts.join(priors, "category_id")
        .groupBy("word")
        .agg(
            doc_freq.alias("texts"),
            divergence.alias("divergence"),
            category_counts.alias("uses"),
        )
        .filter((col("texts") >= 2) & (col("divergence") >= min_information * entropy))
        .select("word", "uses")
    )


def train_classifier(
    examples: DataFrame,
    text_col: str,
    smoothing: float = 0.05,
    min_information: float = 0.25,
) -> Classifier | None:
    """Train a model to predict ``category_id`` from ``text_col``, or return None if there are no examples.

    Labels must come from the taxonomy, which bounds their cardinality. Training only aggregates counts, so
    it is deterministic.
    """
    examples, example_metrics = materialize_with_metrics(
        examples.select("category_id", _extract_terms(text_col))
    )
    if not example_metrics["rows"]:
        return None
    category_counts = sorted(count_by(examples, "category_id", "n").collect())
    prior_rows = [
        (index, category, n / example_metrics["rows"])
        for index, (category, n) in enumerate(category_counts)
    ]
    priors = create_literal_table(
        examples.sparkSession,
        prior_rows,
        "category_no int, category_id string, prior double",
    )

    def with_lift(entry: Column) -> Column:
        return entry.withField(
            "lift",
            F.round(log1p(entry["n"] / smoothing) / _FIXED_POINT_UNIT).cast("bigint"),
        )

    vocabulary = _select_informative_words(
        examples, priors, min_information
    ).withColumn("uses", transform("uses", with_lift))
    vocabulary, vocabulary_metrics = materialize_with_metrics(vocabulary)
    totals = (
        vocabulary.select(inline("uses"))
        .groupBy("category_no")
        .agg(F.sum("n").alias("n"))
    )
    unseen_prob = smoothing / (
        zeroifnull("n") + smoothing * max(vocabulary_metrics["rows"], 1)
    )
    categories = priors.join(totals, "category_no", "left").select(
        "category_no",
        "category_id",
        log("prior").alias("log_prior"),
        log(unseen_prob).alias("log_unseen"),
    )
    return Classifier(materialize(categories), vocabulary)


def _index_broadcast_words(model: Classifier, max_words: int) -> DataFrame:
    """Return the vocabulary, assigning a ``word_no`` to the ``max_words`` words with the highest shuffle cost."""
    doc_freq = aggregate("uses.n", lit(0).cast("bigint"), lambda acc, n: acc + n)
    shuffle_costs = model.words.select("word", (doc_freq * size("uses")).alias("load"))
    broadcast_words = top_rows(
        shuffle_costs, [desc("load"), "word"], max_words, "word_no"
    ).drop("load")
    lifts = model.words.withColumn(
        "uses", transform("uses", lambda entry: entry.dropFields("n"))
    )
    return materialize(lifts.join(broadcast_words, "word", "left"))


def _build_lift_matrix(indexed_words: DataFrame, num_categories: int) -> np.ndarray:
    """Collect the lifts of the broadcast words into a dense matrix indexed by ``word_no`` and ``category_no``."""
    entries = (
        indexed_words.filter(isnotnull("word_no"))
        .select("word_no", inline("uses"))
        .toArrow()
    )
    word_no, category_no, lift = (
        entries[name].to_numpy() for name in ("word_no", "category_no", "lift")
    )
    lifts = np.zeros((word_no.max(initial=0) + 1, num_categories), np.int64)
    lifts[word_no, category_no] = lift
    return lifts


def _predict_category(categories: list[Row], lift_matrix: np.ndarray) -> Column:
    """Return the most likely category and its probability from the ``known``, ``word_nos`` and ``uses`` columns."""
    _, category_ids, log_priors, log_unseen = map(np.array, zip(*categories))
    unit = _FIXED_POINT_UNIT
    chunk_size = max(1, _SCORES_PER_BATCH // len(category_ids))

    def get_parent_indices(lists: pa.Array) -> np.ndarray:
        return np.repeat(np.arange(len(lists)), lists.value_lengths())

    def sum_lifts(word_nos: pa.Array, sparse_lifts: pa.Array) -> np.ndarray:
        lifts = np.zeros((len(sparse_lifts), len(category_ids)), np.int64)
        entries = sparse_lifts.flatten()
        np.add.at(
            lifts,
            (get_parent_indices(sparse_lifts), entries.field("category_no").to_numpy()),
            entries.field("lift").to_numpy(),
        )
        row_indices = get_parent_indices(word_nos)
        word_indices = word_nos.flatten().to_numpy()
        for start in range(0, len(row_indices), chunk_size):
            unique_rows, offsets = np.unique(
                row_indices[start : start + chunk_size], return_index=True
            )
            lifts[unique_rows] += np.add.reduceat(
                lift_matrix[word_indices[start : start + chunk_size]], offsets
            )
        return lifts

    def predict_batch(
        known_counts: pa.Array, word_nos: pa.Array, sparse_lifts: pa.Array
    ) -> pa.Array:
        batches = []
        for start in range(0, len(known_counts), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores = (
                log_priors
                + np.outer(known_counts[chunk], log_unseen)
                + unit * sum_lifts(word_nos[chunk], sparse_lifts[chunk])
            )
            confidence = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
            batches.append(
                pa.record_batch(
                    {
                        "predicted_category_id": category_ids[scores.argmax(1)],
                        "confidence": confidence,
                    }
                )
            )
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(predict_batch, "predicted_category_id string, confidence double")(
        "known", "word_nos", "uses"
    )


def predict(
    model: Classifier | None,
    tickets: DataFrame,
    text_col: str = "topic_text",
    key_col: str = "inquiry_id",
    shared_weights: int = MAX_BROADCAST_WEIGHTS,
) -> DataFrame:
    """Replace ``text_col`` with ``predicted_category_id`` and ``confidence``. Tickets must be unique by ``key_col``.

    Without a model, the prediction is null and the confidence is 0. The join is salted to reduce skew on common words.

    Common words have a lift in nearly every category, so up to ``shared_weights`` weights are broadcast and only
    those words' indices are shuffled. The sparse lifts of rarer words are shuffled with the tickets. The limit does
    not affect the result.
    """
    passthrough_cols = tickets.drop(text_col).columns
    if model is None:
        null_prediction = {
            "predicted_category_id": lit(None).cast("string"),
            "confidence": lit(0.0),
        }
        return tickets.select(passthrough_cols).withColumns(null_prediction)
    categories = sorted(model.categories.collect())
    indexed_words = _index_broadcast_words(model, shared_weights // len(categories))
    word_lookup = indexed_words.withColumn("uses", when(isnull("word_no"), col("uses")))
    ticket_words = materialize(
        tickets.select(*passthrough_cols, _extract_terms(text_col))
    ).select(*passthrough_cols, explode_outer("terms").alias("word"))
    features = (
        salted_join(ticket_words, word_lookup, "word", key_col, "left")
        .groupBy(passthrough_cols)
        .agg(
            count_if(isnotnull("word_no") | isnotnull("uses")).alias("known"),
            collect_list("word_no").alias("word_nos"),
            flatten(collect_list("uses")).alias("uses"),
        )
    )
    prediction = _predict_category(
        categories, _build_lift_matrix(indexed_words, len(categories))
    )
    return features.select(*passthrough_cols, prediction.alias("best")).select(
        *passthrough_cols, "best.*"
    )
