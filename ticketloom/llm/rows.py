"""Helpers for row fingerprinting, training data sampling, and eager shuffle file cleanup."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    forall,
    lit,
    sha2,
    shiftrightunsigned,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from ticketloom.operators.joins import salted_join
from ticketloom.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def fingerprint(value: Column) -> Column:
    """Return the first 128 bits of a string's SHA-256, for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_fingerprint(row: Column) -> Column:
    """Return the fingerprint of a struct with fields of any type. Nulls are treated as values."""
    return fingerprint(to_json(row, _MICROSECOND_FORMAT_OPTIONS))


def all_finite(vector: Column) -> Column:
    """Check that the vector is not null and has no null, infinite or NaN elements."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` distinct (``text``, ``label``) pairs, roughly balanced across labels.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null in either, or with no matching document,
    are ignored. Ids are sampled by hash before any text is read, so only the sampled texts are shuffled.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels = materialize(valid_labels)
    with_counts = salted_join(
        valid_labels,
        materialize(valid_labels.groupBy("label").count()),
        "label",
        "doc_id",
    )
    # Estimate each id's rank within its label from its hash to avoid a per-label sort.
    approx_rank = shiftrightunsigned(xxhash64("doc_id"), 11).cast("double") * col(
        "count"
    )
    sampled = with_counts.orderBy(approx_rank, "label").limit(max_examples)
    texts = docs.select("doc_id", "text").dropna().join(broadcast(sampled), "doc_id")
    examples = (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
    return materialize(
        examples.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "text"
        ).distinct()
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files as soon as it finishes. Use for steps that persist their output."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
