"""Mix sources to target weights using systematic sampling (Madow, 1949).

A source's documents are assigned consecutive intervals whose lengths are their expected copy counts. All
intervals are shifted by one random offset, and a document is emitted once per integer in its interval. Sorting
by size ensures that the sampled word count differs from the source's target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ticketloom.llm.rows import row_fingerprint
from ticketloom.llm.words import count_words
from ticketloom.llm.workers import apply_text_udf
from ticketloom.operators.joins import salted_join
from ticketloom.operators.ordering import number_rows, top_per_group
from ticketloom.scratch import materialize, materialize_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [asc_nulls_last("source")], "turn")
        weight_idx = ((col("turn") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        ).drop("turn")

    return add_weights


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight",
            coalesce(try_element_at(weight_map, "source"), lit(float(default))),
        )

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """A weighted source mix targeting ``scale`` times the total word count, with at most ``max_epochs`` copies per row."""

    weighting: Weighting
    scale: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add ``weight`` and ``target`` columns to a DataFrame of ``source`` and ``source_size``.

        Budget that a source cannot fill is redistributed to the others by weight, until no target exceeds its limit.
        """
        weight = col("weight")
        limit = col("source_size") * float(self.max_epochs)
        sources, totals = materialize_with_metrics(
            self.weighting(sources), size=F.sum("source_size"), weight=F.sum(weight)
        )
        budget = self.scale * (totals["size"] or 0)
        words_per_weight = 0.0
        capped_words = 0.0
        uncapped_weight = totals["weight"]
        prev_num_capped = 0
        while uncapped_weight:
            words_per_weight = max(
                words_per_weight, (budget - capped_words) / uncapped_weight
            )
            is_capped = limit <= weight * words_per_weight
            agg_exprs = (
                count_if(is_capped),
                F.sum(when(is_capped, limit)),
                F.sum(when(~is_capped, weight)),
            )
            num_capped, capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
            if num_capped == prev_num_capped:
                break
            prev_num_capped = num_capped
        return sources.withColumn("target", least(limit, weight * words_per_weight))

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``copies`` and
        ``row_key``. Null is treated as a separate source. Null or empty texts have size 0 and are sampled like
        any other, but a source with no words yields no copies. Duplicate rows and ids are separate documents.
        Ties in size are broken by a row hash, so the plan does not depend on input partitioning.
        """
        word_count = apply_text_udf(count_words, "long", "text")
        # The row number only breaks ties between identical rows, so heavily duplicated rows can span several tasks.
        row_no = monotonically_increasing_id().alias("row_no")
        doc_sizes = materialize(
            docs.select(
                "doc_id", "source", word_count.alias("size"), _row_key(), row_no
            )
        )
        sort_keys = [
            asc_nulls_last("source"),
            "size",
            xxhash64(lit(self.seed), "row_key"),
            "row_no",
        ]
        numbered = number_rows(doc_sizes, sort_keys, "place").withColumn(
            "source_key", struct("source")
        )
        sources = numbered.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("place").alias("first")
        )
        targets = self.targets(materialize(sources))
        lookup = materialize(
            targets.select(
                struct("source").alias("source_key"), "source_size", "first", "target"
            )
        )
        joined = salted_join(numbered, lookup, "source_key", "place")
        copies = self._copies(col("place") - col("first")).alias("copies")
        return joined.select(
            "doc_id", "source", "size", "source_size", "target", copies, "row_key"
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, replicating each row according to :meth:`plan` and preserving all columns."""
        copy_counts = (
            self.plan(docs)
            .groupBy("row_key")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
        )
        keyed_rows = docs.select(struct("*").alias("row"), _row_key())
        deduplicated = top_per_group(keyed_rows, ["row_key"], ["row_key"], 1, "nth")
        # Rows are deduplicated before the join, then replicated in batches so that array sizes stay bounded.
        batch_size = 10_000
        batches = deduplicated.join(materialize(copy_counts), "row_key").select(
            "row", explode(sequence("copies", lit(1), lit(-batch_size))).alias("left")
        )
        return batches.select(
            "row", explode(sequence(lit(1), least("left", lit(batch_size))))
        ).select("row.*")

    def _copies(self, doc_index: Column) -> Column:
        """Count the integers in a document's interval. All documents in a source have the same expected copy count."""
        expected = coalesce(try_divide("target", "source_size"), lit(0.0))
        # The integer part always yields that many copies, so accumulate only the fraction to preserve precision.
        base_copies = floor(expected)
        fraction = expected - floor(expected)
        offset = shiftrightunsigned(xxhash64(lit(self.seed), "source"), 11) / float(
            1 << 53
        )
        start = offset + fraction * doc_index
        stop = offset + fraction * (doc_index + 1)
        return base_copies + (floor(stop) > floor(start)).cast("long")


def _row_key() -> Column:
    return row_fingerprint(struct("*")).alias("row_key")
