"""Near-duplicate embedding detection with a pivot-permutation index (Chávez, Figueroa and Navarro, 2008).

A vector's signature is its nearest pivots in order, and it is posted to the inverted lists of the first few.
Vectors in the same list that share enough pivots are candidate pairs, and are linked if their cosine similarity
meets the threshold. There are no false positives. A true match is missed only if the signatures differ too much.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ticketloom.llm.arrays import to_padded_matrix, matrix_to_list_array
from ticketloom.llm.components import connected_components, roots
from ticketloom.llm.rows import all_finite, freeing_shuffles, row_fingerprint
from ticketloom.llm.workers import prepare_workers
from ticketloom.operators.joins import salted_join
from ticketloom.scratch import materialize
from ticketloom.session import get_shuffle_partitions

_PIVOTS_PER_ROOT = 4
_SCORES_PER_BATCH = 1 << 22


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_padded_matrix(vectors, len(vectors[0])).astype(np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class PivotIndex:
    """An index of each vector's ``described_by`` nearest pivots, of which a candidate pair must share ``min_shared``.

    Pivots are sampled by hash from the distinct vectors. Their count grows with the square root of the largest
    label group's size, up to ``max_pivots``, which bounds the data collected and broadcast. Every vector is
    indexed. Increasing ``posted_to`` raises recall and cost. Lists longer than ``block_rows`` are compared in blocks.
    """

    min_cosine: float = 0.93
    described_by: int = 16
    posted_to: int = 6
    min_shared: int = 4
    max_pivots: int = 16_384
    block_rows: int = 1024

    def _spread_out(self, sample: np.ndarray) -> np.ndarray:
        """Select pivots twice the threshold angle apart, so a near-duplicate cluster is not split across many."""
        max_cosine = max(2 * self.min_cosine**2 - 1, 0)
        pivots = np.empty(sample.shape, np.float32)
        count = 0
        for vector in sample.astype(np.float32):
            if not (pivots[:count] @ vector >= max_cosine).any():
                pivots[count], count = vector, count + 1
        return pivots[:count]

    def _pivots(self, vectors: DataFrame) -> dict[int, np.ndarray]:
        """Sample the vectors and return the pivots, keyed by vector dimension."""
        max_label_size = (
            vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        sample_size = min(
            max(ceil(_PIVOTS_PER_ROOT * sqrt(max_label_size)), 4 * self.described_by),
            self.max_pivots,
        )
        sample = (
            vectors.orderBy("key")
            .limit(sample_size)
            .select("vector")
            .toArrow()["vector"]
        )
        dims = pc.list_value_length(sample).to_numpy()
        return {
            dim: self._spread_out(_l2_normalise(sample.filter(dims == dim)))
            for dim in set(dims)
        }

    def _describe(
        self, vectors: pa.Array, pivots_by_dim: dict[int, np.ndarray]
    ) -> pa.Array:
        """Return each vector's nearest pivots in order, padded with shared placeholder ids if there are too few."""
        signatures = np.tile(
            np.arange(self.described_by, dtype=np.int32), (len(vectors), 1)
        )
        dims = pc.list_value_length(vectors).to_numpy()
        for dim, pivots in pivots_by_dim.items():
            rows = np.flatnonzero(dims == dim)
            k = min(self.described_by, len(pivots))
            for start in range(
                0, len(rows), batch_size := ceil(_SCORES_PER_BATCH / len(pivots))
            ):
                batch = rows[start : start + batch_size]
                distances = -(
                    _l2_normalise(vectors.take(batch)).astype(np.float32) @ pivots.T
                )
                top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
                signatures[batch, :k] = np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(1), 1
                )
        return matrix_to_list_array(signatures)

    def _link_blocks(self, tile: pa.Table) -> pa.Table:
        """Compare two blocks of a list, or one with itself, and return each linked node's local link count and root.

        A pair is counted only in the list of the lowest pivot that both are posted to, so the counts are additive.
        """
        pivot, first_block, second_block = (
            tile[name][0].as_py() for name in ("pivot", "first", "second")
        )
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block)
            for block in (first_block, second_block)
        )
        signatures = to_padded_matrix(tile["nearest"], self.described_by)
        pivot_ids, pivot_indices = np.unique(signatures, return_inverse=True)

        def count_shared(
            depth: int, pivot_mask: np.ndarray | bool = True
        ) -> np.ndarray:
            has_pivot = np.zeros((len(pivot_ids), len(right)), np.uint8)
            has_pivot[pivot_indices[right, :depth], np.arange(len(right))[:, None]] = 1
            return (has_pivot * np.reshape(pivot_mask, (-1, 1)))[
                pivot_indices[left, :depth]
            ].sum(1, dtype=np.uint8)

        is_candidate = (count_shared(self.described_by) >= self.min_shared) & (
            count_shared(self.posted_to, pivot_ids < pivot) == 0
        )
        if first_block == second_block:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(1))
        columns = np.flatnonzero(is_candidate.any(0))
        left, right, unit = left[rows], right[columns], _l2_normalise(tile["vector"])
        src, dst = np.nonzero(
            is_candidate[np.ix_(rows, columns)]
            & (unit[left] @ unit[right].T >= self.min_cosine)
        )
        src = left[src]
        dst = right[dst]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        result = {
            "node": nodes,
            "links": link_counts.astype(np.int64),
            "root": nodes[roots(src, dst, len(nodes))],
        }
        return pa.table(result).filter(link_counts > 0)

    def links(self, vectors: DataFrame) -> DataFrame:
        """Return ``node``, ``links`` and ``root`` rows for deduplicated vectors, each representing ``copies`` rows."""
        spark = vectors.sparkSession
        prepare_workers(spark)
        broadcast_pivots = spark.sparkContext.broadcast(self._pivots(vectors))

        def compute_signatures(batch: pa.Array) -> pa.Array:
            return self._describe(batch, broadcast_pivots.value)

        signature = arrow_udf(compute_signatures, "array<int>")("vector")
        with_signatures = materialize(
            vectors.drop("key").withColumn("nearest", signature)
        )
        postings = with_signatures.withColumn(
            "pivot", explode(F.slice("nearest", 1, self.posted_to))
        )
        postings = postings.withColumn(
            "list", struct("label", size("vector").alias("length"), "pivot")
        )
        block_counts = postings.groupBy("list").agg(
            F.ceil(F.count("*") / self.block_rows).alias("blocks")
        )
        joined = salted_join(
            postings,
            materialize(block_counts.filter("blocks > 1")),
            "list",
            "node",
            "left",
        )
        blocked = joined.fillna(1, ["blocks"]).withColumn(
            "block", pmod(xxhash64("node"), "blocks")
        )
        replicated = blocked.withColumn(
            "other", explode(sequence(lit(0), col("blocks") - 1))
        )
        tiles = replicated.withColumns(
            {"first": least("block", "other"), "second": greatest("block", "other")}
        )
        tile_keys = ["list", "first", "second"]
        grouped = tiles.repartition(get_shuffle_partitions(spark), *tile_keys).groupBy(
            *tile_keys
        )
        tile_links = grouped.applyInArrow(
            lambda tile: self._link_blocks(tile), "node long, links long, root long"
        )
        return materialize(tile_links)


def find_near_duplicate_vectors(
    embeddings: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` and deduplication flag ``kept``.

    Only vectors with the same dimension and the same non-null ``label`` are compared. An ``embedding`` that is
    null, empty or all zeros, or has a null or non-finite element, is never linked. Identical vectors are indexed
    once. Duplicate rows count as separate vectors. A row with a null id can be linked, but never supplies the
    component id and is never kept. Other columns are ignored.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull() & all_finite(vector) & exists(vector, lambda x: x != 0)
    )
    key = when(is_valid, row_fingerprint(struct("label", vector))).alias("key")
    rows = embeddings.select("vec_id", "label", vector.alias("vector"), key)
    grouped = rows.filter(col("key").isNotNull()).groupBy("key")
    deduplicated = grouped.agg(
        *(first(name).alias(name) for name in ("label", "vector")),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    with freeing_shuffles(embeddings.sparkSession):
        vectors = materialize(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        links = index.links(vectors.drop("first_id"))
        components = connected_components(
            links.filter("node != root").select(
                col("node").alias("a"), col("root").alias("b")
            )
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        linked = vectors.join(components.join(degrees, "node"), "node", "left").select(
            "key",
            "first_id",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        linked = materialize(linked.filter("n_links > 0"))
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup = materialize(
        salted_join(linked, component_ids, "component", "key").select(
            "key", "n_links", "component_id"
        )
    )
    # Rows without a valid vector get a join key derived from their id, to avoid skew on the null key.
    keyed_rows = rows.select(
        "vec_id", coalesce("key", row_fingerprint(struct("vec_id"))).alias("key")
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_join(keyed_rows, lookup, "key", "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )
