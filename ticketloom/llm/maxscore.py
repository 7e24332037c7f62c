"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each vector component is a term, with an upper bound on its score contribution for each block of postings.
Terms whose combined bounds cannot exceed a query's k-th best score are non-essential. Only essential terms
are traversed, and the rest are probed for as long as a candidate can still reach the top k. Shards are
searched independently and their top-k results are merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from ticketloom.llm.arrays import to_padded_matrix
from ticketloom.llm.rows import all_finite
from ticketloom.llm.workers import prepare_workers
from ticketloom.operators.ordering import top_per_group
from ticketloom.scratch import materialize_with_metrics
from ticketloom.session import get_shuffle_partitions

_HITS_SCHEMA = "query_id long, query_key long, vec_id long, score long"
# Posting blocks start small to establish a pruning threshold early, then double up to the maximum size.
_FIRST_BLOCK, _LARGEST_BLOCK = 32, 2048
_QUERIES_PER_BATCH = 256


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    return when(
        all_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def find_pairs_above_threshold(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and score of each pair that scores above the query's threshold.

    ``weights`` has one row per query and ``postings`` has one row per term.
    """
    upper_bounds = np.maximum(
        np.maximum(weights * postings.max(1), weights * postings.min(1)), 0
    )
    term_order = np.argsort(upper_bounds, axis=1)
    # Column n is the sum of a query's n smallest upper bounds.
    cumulative_bounds = np.cumsum(
        np.pad(np.take_along_axis(upper_bounds, term_order, 1), ((0, 0), (1, 0))),
        axis=1,
    )
    num_non_essential = (cumulative_bounds[:, 1:] <= thresholds[:, None]).sum(1)

    partial_scores = (
        np.where(
            np.argsort(term_order, axis=1) >= num_non_essential[:, None], weights, 0
        )
        @ postings
    )
    cutoffs = thresholds[:, None] - cumulative_bounds
    query_idx, candidate_idx = np.nonzero(
        partial_scores > np.take_along_axis(cutoffs, num_non_essential[:, None], 1)
    )
    scores = partial_scores[query_idx, candidate_idx]
    num_unprobed = num_non_essential
    while (is_probing := num_unprobed > 0).any():
        num_unprobed = num_unprobed - is_probing
        term_idx = np.take_along_axis(term_order, num_unprobed[:, None], 1)
        term_weights = np.where(
            is_probing, np.take_along_axis(weights, term_idx, 1)[:, 0], 0
        )
        scores = (
            scores
            + term_weights[query_idx] * postings[term_idx[query_idx, 0], candidate_idx]
        )
        competitive = np.flatnonzero(
            scores > np.take_along_axis(cutoffs, num_unprobed[:, None], 1)[query_idx, 0]
        )
        query_idx = query_idx[competitive]
        candidate_idx = candidate_idx[competitive]
        scores = scores[competitive]
    return query_idx, candidate_idx, scores


def _search_top_k(
    weights: np.ndarray,
    query_ids: np.ndarray,
    postings: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple:
    """Return each query's top ``k`` ids and scores. Candidates are in ascending id order, so ties keep the lower id."""
    best_ids = np.zeros((len(weights), k), np.int64)
    best_scores = np.full((len(weights), k), -np.inf, weights.dtype)
    start, size = 0, _FIRST_BLOCK
    while start < len(ids):
        query_idx, candidate_idx, scores = find_pairs_above_threshold(
            weights, postings[:, start : start + size], best_scores[:, -1]
        )
        not_self = ids[start + candidate_idx] != query_ids[query_idx]
        query_idx = np.concatenate(
            [np.arange(len(weights)).repeat(k), query_idx[not_self]]
        )
        merged_ids = np.concatenate(
            [best_ids.ravel(), ids[start + candidate_idx[not_self]]]
        )
        merged_scores = np.concatenate([best_scores.ravel(), scores[not_self]])
        score_order = np.argsort(-merged_scores, kind="stable")
        ranked = score_order[np.argsort(query_idx[score_order], kind="stable")]
        top_idx = ranked[
            np.searchsorted(query_idx[ranked], np.arange(len(weights)))[:, None]
            + np.arange(k)
        ]
        best_ids = merged_ids[top_idx]
        best_scores = merged_scores[top_idx]
        start = start + size
        size = min(2 * size, _LARGEST_BLOCK)
    return best_ids, best_scores


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    names = [field.split()[0] for field in _HITS_SCHEMA.split(", ")]
    if not len(queries) or not len(shard):
        return pa.table([pa.array([], pa.int64())] * len(names), names)
    shard = shard.sort_by("vec_id")
    num_terms = max(
        1,
        *(
            pc.max(pc.list_value_length(table["terms"])).as_py()
            for table in (queries, shard)
        ),
    )
    weights, postings = (
        to_padded_matrix(queries["terms"], num_terms),
        to_padded_matrix(shard["terms"], num_terms).T,
    )
    # Doubles represent integers exactly up to 2 ** 53. Fall back to Python integers if scores could exceed that.
    score_bound = (
        num_terms
        * np.abs(weights.astype(float)).max()
        * np.abs(postings.astype(float)).max()
    )
    weights, postings = (
        matrix.astype(float if score_bound < 2**52 else object, "C")
        for matrix in (weights, postings)
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    batches = [
        slice(start, start + _QUERIES_PER_BATCH)
        for start in range(0, len(queries), _QUERIES_PER_BATCH)
    ]
    batch_results = [
        _search_top_k(weights[batch], query_ids[batch], postings, candidate_ids, k)
        for batch in batches
    ]
    hit_ids, scores = map(np.concatenate, zip(*batch_results))
    query_idx, rank = np.nonzero(scores > -np.inf)
    query_keys = queries.select(["vec_id", "query_key"]).take(query_idx)
    return pa.table(
        [
            *query_keys.columns,
            hit_ids[query_idx, rank],
            scores[query_idx, rank].astype(np.int64),
        ],
        names,
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, terms_per_task: int = 4_000_000
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``terms``; other columns are ignored. Shorter arrays are
    zero-padded. Rows with a null id, array or term are dropped. Candidates with the query's own id are
    excluded, ties go to the smaller id, and all candidates are returned if there are fewer than ``k``.
    Identical queries are deduplicated, different queries sharing an id are ranked separately, and duplicate
    candidates each get their own rank. A score that overflows 64 bits raises an error.

    Each pair of query block and shard is searched in one task. Each holds at most about ``terms_per_task`` terms.
    """
    spark = candidates.sparkSession
    prepare_workers(spark)

    def select_valid_rows(df: DataFrame) -> DataFrame:
        typed = df.select(col("vec_id").cast("long"), col("terms").cast("array<long>"))
        return typed.filter(col("vec_id").isNotNull() & forall("terms", isnotnull))

    def plan_splits(df: DataFrame) -> tuple[DataFrame, int]:
        df, metrics = materialize_with_metrics(df, width=F.max(F.size("terms")))
        return df, max(
            1, ceil(metrics["rows"] * (metrics["width"] or 1) / terms_per_task)
        )

    queries, num_blocks = plan_splits(
        select_valid_rows(queries).distinct().withColumn("query_key", xxhash64("terms"))
    )
    candidates, num_shards = plan_splits(
        select_valid_rows(candidates).withColumn("row", monotonically_increasing_id())
    )
    num_blocks = max(
        num_blocks, ceil(spark.sparkContext.defaultParallelism / num_shards)
    )

    def group_by_tile(
        df: DataFrame,
        split_col: str,
        split_id: Column,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        replicated = df.withColumns(
            {split_col: split_id, replica_col: replica_id}
        ).drop("row")
        return replicated.repartition(
            get_shuffle_partitions(spark), "block", "shard"
        ).groupBy("block", "shard")

    query_tiles = group_by_tile(
        queries,
        "block",
        pmod(xxhash64("vec_id", "query_key"), lit(num_blocks)),
        "shard",
        num_shards,
    )
    shard_tiles = group_by_tile(
        candidates, "shard", pmod(xxhash64("row"), lit(num_shards)), "block", num_blocks
    )
    hits = query_tiles.cogroup(shard_tiles).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k), _HITS_SCHEMA
    )
    top_hits = top_per_group(
        hits, ["query_id", "query_key"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")
