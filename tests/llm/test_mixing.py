"""Test that source targets respect weights and caps, and that systematic sampling meets each within one document."""

from collections import Counter, defaultdict

import pytest

from tests.helpers import to_multiset, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from ticketloom.llm.mixing import Mixture, weights_by_name
from ticketloom.llm.queries import TRAINING_MIXTURE, mix_sources
from ticketloom.scratch import create_literal_table


def reference_targets(sizes):
    """Allocate 150% of the total size by weight, capping each source at 2x its size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets, excess = (
        dict(zip(names, [3, 1, 2] * len(names))),
        Counter(),
        1.5 * sum(sizes.values()),
    )
    while excess > 1e-9:
        targets.update(
            {
                name: excess * weight / sum(weights.values())
                for name, weight in weights.items()
            }
        )
        overflow = {
            name: targets[name] - 2 * sizes[name]
            for name in weights
            if targets[name] >= 2 * sizes[name]
        }
        targets.subtract(overflow)
        excess, weights = sum(overflow.values()), {
            name: weights[name] for name in weights.keys() - overflow
        }
    return targets


def assert_valid_mixture_plan(plan, rows):
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, expected_copies = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            abs(row.copies - expected_copies) < 1 and row.copies <= 2
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sample_mixture_meets_targets(spark, sample_dir):
    plan = mix_sources(spark, sample_dir).collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    rows = read_rows(sample_dir, "documents")
    assert_valid_mixture_plan(
        plan, [(row["doc_id"], row["text"], row["source"]) for row in rows]
    )


def test_edge_case_mixture_matches_plan_regardless_of_partitioning(spark):
    sources = [None, "", "B", "a", "é", "～", "🙂"]
    rows = [(n, "word " * (n % 5 * 1500), sources[n % 7]) for n in range(200)] + [
        (7, "same row", "a")
    ] * 9
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (300, None, "wordless")
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
        )
    )
    plan = TRAINING_MIXTURE.plan(docs).collect()
    assert_valid_mixture_plan(plan, rows)
    mixed_df = TRAINING_MIXTURE.mix(docs.repartition(5))
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert to_multiset(mixed_df.select("doc_id", "source")) == expected


@pytest.mark.parametrize(
    ("scale", "expected"), [(0.5, [0, 20, 60, 420]), (9.0, [0, 20, 60, 1800])]
)
def test_excess_is_redistributed_until_all_sources_are_capped(spark, scale, expected):
    sources_df = create_literal_table(
        spark,
        [(None, 60), ("a", 10), ("b", 30), ("c", 900)],
        "source string, source_size long",
    )
    targets_df = Mixture(weights_by_name({"a": 8, "b": 1, "c": 1}), scale).targets(
        sources_df
    )
    assert [
        target for _, target in to_sorted_tuples(targets_df.select("source", "target"))
    ] == expected


def test_empty_input_yields_empty_mixture(spark):
    assert TRAINING_MIXTURE.mix(documents(spark, [])).isEmpty()
