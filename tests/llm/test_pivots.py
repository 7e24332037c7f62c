"""Compared with brute-force search, the pivot index has no false positives and high recall."""

import numpy as np
import pytest

from tests.helpers import to_sorted_tuples
from tests.llm.corpus import read_rows, reference_components, with_conflicting_columns
from ticketloom.llm.pivots import PivotIndex, find_near_duplicate_vectors
from ticketloom.llm.queries import deduplicate_embeddings
from ticketloom.scratch import create_literal_table


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_literal_table(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_adjacency(vectors, labels):
    adjacency = (
        l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    return adjacency & ~np.eye(len(vectors), dtype=bool)


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(0)
    base = l2_normalise(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal = l2_normalise(noise - base * (noise * base).sum(1, keepdims=True))
    cosines = np.where(np.arange(1500) < 1200, 0.931, 0.929)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    actual = to_sorted_tuples(
        find_near_duplicate_vectors(
            embeddings(spark, [(n, vector, 0) for n, vector in enumerate(vectors)])
        )
    )
    degrees = np.array([row[1] for row in actual])
    expected_degrees = brute_force_adjacency(vectors, np.zeros(3000)).sum(1)
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.97 * expected_degrees.sum() > 0


@pytest.mark.parametrize("block_rows", [1024, 25])
def test_large_duplicate_clusters_count_each_pair_once(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(120, 32))
    near_duplicates = centres[[0] * 150 + [1] * 20] + rng.normal(
        scale=0.05, size=(170, 32)
    )
    vectors = np.concatenate(
        [centres, near_duplicates, centres[[0] * 30], 3 * centres[:5]]
    )
    labels = (np.arange(len(vectors)) % 7 == 3).astype(int)
    adjacency = brute_force_adjacency(vectors, labels)
    component_ids = reference_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    embeddings_df = embeddings(spark, zip(range(len(vectors)), vectors, labels))
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    assert (
        to_sorted_tuples(
            find_near_duplicate_vectors(
                embeddings_df, PivotIndex(block_rows=block_rows)
            )
        )
        == expected
    )


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2 + [[1.0, 2.0, 0.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(unmatched_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    expected = [
        (None, 2, 30, False),
        *[(row[0], 0, row[0], True) for row in rows],
        *[(30, 2, 30, True)] * 2,
    ]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (None, [1e300, 2e300], 1)]
    assert (
        to_sorted_tuples(find_near_duplicate_vectors(embeddings(spark, rows)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_sample_neighbour_counts_match_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    adjacency = brute_force_adjacency(
        np.array([row["embedding"] for row in rows]), [row["label"] for row in rows]
    )
    assert [
        row[1] for row in to_sorted_tuples(deduplicate_embeddings(spark, sample_dir))
    ] == adjacency.sum(1).tolist()
