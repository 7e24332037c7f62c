"""Test that MaxScore returns exactly the same results as exhaustive scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_matches_sql, get_physical_plan, to_sorted_tuples
from tests.llm.corpus import with_conflicting_columns
from ticketloom.llm.maxscore import (
    find_pairs_above_threshold,
    quantize,
    top_inner_products,
)
from ticketloom.llm.queries import TOP_INNER_PRODUCTS_SQL, search_embeddings
from ticketloom.scratch import create_literal_table


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "vec_id long, terms array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, weights in queries:
        scored = [
            (-sum(map(int.__mul__, weights, terms)), vec_id)
            for vec_id, terms in candidates
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(hits)


def test_sample_top_k_matches_sql_without_cross_join(spark, sample_dir):
    top_k_df = search_embeddings(spark, sample_dir)
    assert_matches_sql(top_k_df, sample_dir, TOP_INNER_PRODUCTS_SQL)
    assert "Cartesian" not in get_physical_plan(
        top_k_df
    ) and "NestedLoop" not in get_physical_plan(top_k_df)


@pytest.mark.parametrize("to_beat", [-np.inf, -40, 0, 25, 90, 10_000])
def test_pruning_keeps_all_pairs_above_threshold(to_beat):
    rng = np.random.default_rng(0)
    weights = rng.integers(-9, 10, (40, 12)).astype(float)
    postings = rng.integers(-9, 10, (12, 200)) * (rng.random((12, 200)) < 0.4)
    query_idx, candidate_idx, scores = find_pairs_above_threshold(
        weights, postings, np.full(40, to_beat)
    )
    all_scores = weights @ postings
    assert np.array_equal([query_idx, candidate_idx], np.nonzero(all_scores > to_beat))
    assert np.array_equal(scores, all_scores[query_idx, candidate_idx])


@pytest.mark.parametrize(
    ("scale", "terms_per_task"), [(1, 4_000_000), (1, 100), (400_000_001, 600)]
)
def test_handles_ties_duplicates_and_short_vectors_across_shards(
    spark, scale, terms_per_task
):
    rng = np.random.default_rng(1)
    rows = [
        (n, (scale * rng.integers(-2, 3, rng.integers(5))).tolist())
        for n in range(-20, 280)
    ]
    queries = rows[::8]
    invalid_rows = [(None, [9, 9]), (900, None), (901, [9, None])]
    candidates_df = create_vectors_df(spark, rows + rows[:50] + invalid_rows)
    top_k_df = top_inner_products(
        create_vectors_df(spark, queries * 2 + invalid_rows),
        candidates_df,
        5,
        terms_per_task,
    )
    assert to_sorted_tuples(top_k_df) == brute_force_top_k(queries, rows + rows[:50], 5)


def test_few_or_no_candidates(spark):
    pair_df = create_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = create_vectors_df(spark, [])
    assert to_sorted_tuples(top_inner_products(pair_df, pair_df, 5)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_inner_products(pair_df, empty_df, 5).isEmpty()
        and top_inner_products(empty_df, pair_df, 5).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
        (5, []),
    ]
    df = create_literal_table(spark, rows, "n int, vector array<float>")
    quantized = [
        terms
        for _, terms in to_sorted_tuples(df.select("n", quantize(col("vector"), 256)))
    ]
    assert quantized == [(128, -1), None, None, None, None, ()]
