"""Test that the Jaccard similarity join finds the same components as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain, combinations
from unittest import mock

import numpy as np
import pytest

from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    with_conflicting_columns,
)
from ticketloom.llm.components import connected_components
from ticketloom.llm.jaccard import (
    _build_shingle_sets,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from ticketloom.llm.prefixes import JaccardSimilarity
from ticketloom.llm.queries import DOCUMENT_COMPONENTS_SQL, join_similar_documents
from ticketloom.scratch import create_literal_table


def brute_force_edges(texts, similarity):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets = [build_shingles(text) for text in texts]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= similarity.percent * len(set_a | set_b)
    ]
    return shingle_sets, edges


def brute_force_components(texts, similarity):
    shingle_sets, edges = brute_force_edges(texts, similarity)
    return [
        (n, len(shingle_sets[n]), min_id)
        for n, min_id in reference_components(range(len(shingle_sets)), edges).items()
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts with similarities near the threshold. Some share a boilerplate suffix."""
    rng, texts = random.Random(seed), []
    for length, copies, edits in [
        (60, 150, 2),
        (150, 60, 3),
        (12, 40, 1),
        *[(n, 4, 1) for n in range(1, 90, 3)],
    ]:
        original = [f"w{rng.randrange(300)}" for _ in range(length)]
        for _ in range(copies):
            words = original[rng.choice([0, 0, 0, 1, length // 6]) :]
            for _ in range(rng.randint(edits - 1, edits) if words else 0):
                words[rng.randrange(len(words))] = f"W{rng.randrange(20)}"
            texts.append(
                " ".join(words)
                + rng.choice(["", "", "\nall rights are kept by those who wrote it"])
            )
    return texts


def test_sample_components_match_sql(spark, sample_dir):
    assert_matches_sql(
        join_similar_documents(spark, sample_dir), sample_dir, DOCUMENT_COMPONENTS_SQL
    )


@pytest.mark.parametrize(
    ("similarity", "block_sets", "broadcast_limit"),
    [
        (JaccardSimilarity(), 512, "10m"),
        (JaccardSimilarity(), 5, "-1"),
        (JaccardSimilarity(words=2, percent=90), 8, "10m"),
    ],
)
def test_components_match_brute_force_for_any_block_size(
    spark, similarity, block_sets, broadcast_limit
):
    texts = (
        generate_near_duplicates(block_sets)
        + EDGE_CASE_TEXTS * 2
        + [EDGE_CASE_TEXTS[-1] + "end"]
    )
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert to_sorted_tuples(
            find_near_duplicate_components(docs, similarity, block_sets)
        ) == brute_force_components(texts, similarity)


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(JaccardSimilarity(), 16), (JaccardSimilarity(words=2, percent=90), 512)],
)
def test_edges_are_counted_once_across_buckets(spark, similarity, block_sets):
    texts = (
        generate_near_duplicates(1)
        + generate_near_duplicates(1)[::7]
        + EDGE_CASE_TEXTS * 2
    )
    degrees = Counter(chain.from_iterable(brute_force_edges(texts, similarity)[1]))
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *[(None, None), (None, "twice")] * 2])
    )
    components_df = find_near_duplicate_components(
        docs, similarity, block_sets, count_links=True
    )
    null_id_rows = [(None, 0), (None, 0), (None, 1), (None, 1)]
    assert to_sorted_tuples(
        components_df.select("doc_id", "n_links")
    ) == null_id_rows + [(n, degrees[n]) for n in range(len(texts))]


def test_star_shaped_cluster_avoids_all_pairs_comparison(spark):
    original = [f"w{n}" for n in range(80)]
    texts = [
        " ".join(original + [f"own{copy}x{n}" for n in range(20)])
        for copy in range(200)
    ] + [" ".join(original)]
    with mock.patch("ticketloom.llm.jaccard._grid_tiles", side_effect=AssertionError):
        components_df = find_near_duplicate_components(
            documents(spark, enumerate(texts)), block_sets=10
        )
    assert to_sorted_tuples(components_df.select("component_id")) == [(0,)] * 201


def test_handles_null_ids_duplicate_ids_and_similarity_at_threshold(spark):
    three_shingles = "a b c d e f g"
    four_shingles = "A b c d e f g h"
    rows = [
        (5, three_shingles),
        (5, three_shingles),
        (5, four_shingles),
        (None, four_shingles),
        (9, four_shingles),
        (None, "alone"),
        (5, "other"),
        (1, ""),
        (2, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (None, 1, None),
        (None, 4, 5),
        (1, 0, 1),
        (2, 0, 2),
        (5, 1, 5),
        *[(5, 3, 5)] * 2,
        (5, 4, 5),
        (9, 4, 5),
    ]
    assert to_sorted_tuples(find_near_duplicate_components(docs)) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (2,),
        (5,),
        (5,),
    ]


def test_texts_are_shuffled_once_and_partitioned_evenly(spark):
    shingles_df = _build_shingle_sets(
        documents(spark, [(1, "some text")]), JaccardSimilarity(), text_bytes=9
    )
    shingles_df.collect()
    final_plan = get_physical_plan(shingles_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("ReusedExchange") == 1
        and "hashpartitioning(lot" not in final_plan
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_has_no_components(spark, count_links):
    assert find_near_duplicate_components(
        documents(spark, []), count_links=count_links
    ).isEmpty()


def test_prefixes_are_extended_only_while_cost_is_low():
    uniform = np.full(200, 50)
    skewed = np.array([2] * 51 + [100_000] * 149)
    assert JaccardSimilarity().matches_to_require(uniform) > 4
    assert JaccardSimilarity().matches_to_require(skewed) == 1


def test_chain_and_star_graphs_are_connected_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(n, 1000) for n in range(1001, 1100)]
        + [(-5, -6), (-5, -6)]
    )
    labels = dict(
        to_sorted_tuples(
            connected_components(
                create_literal_table(spark, edges, "a long, b long"), links_per_task=100
            )
        )
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == 3
