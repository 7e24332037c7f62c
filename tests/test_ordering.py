"""Test that row numbering, top-k and sampling are independent of partitioning."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tests.helpers import connect_duckdb, get_physical_plan, settings, to_sorted_tuples
from ticketloom.operators import corpus
from ticketloom.operators.ordering import number_rows, top_per_group
from ticketloom.operators.taxonomy import cross_join_scopes
from ticketloom.queries import corpus as queries
from ticketloom.queries import shared_sql as sql
from ticketloom.sources.tables import CORPUS, TableFolder


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            spark.range(1000).repartition(7), [desc("id")], "place"
        )
    assert to_sorted_tuples(numbered_df.select("id", "place")) == [
        (value, 1000 - value) for value in range(1000)
    ]


@pytest.mark.parametrize("k", [3, 1001])
def test_top_per_group_splits_skewed_group_across_tasks(spark, k):
    skewed_df = spark.range(0, 4000, 1, 4).withColumn("hot", col("id") >= 2)
    top_k_df = top_per_group(skewed_df, ["hot"], [desc("id")], k, "place")
    assert to_sorted_tuples(top_k_df.select("id", "place")) == [
        (0, 2),
        (1, 1),
        *((4000 - n, n) for n in range(k, 0, -1)),
    ]
    assert ("Partial" if k == 3 else "xxhash64") in get_physical_plan(top_k_df)


@pytest.mark.parametrize("inline_limit", [100, 2])
def test_cross_join_scopes_returns_cartesian_product(spark, inline_limit):
    joined_df = cross_join_scopes(
        spark.range(4), spark.range(5).toDF("scope"), inline_limit
    )
    assert to_sorted_tuples(joined_df) == list(itertools.product(range(4), range(5)))


def _load_candidates(data_dir):
    query = f"SELECT row_pos, intent, instruction FROM corpus WHERE {sql.CLEAN_RECORD} ORDER BY row_pos"
    return {
        row[0]: row[1:]
        for row in connect_duckdb(data_dir).sql(query).fetchall()
        if None not in row
    }


def test_stages_up_to_200_clean_records_per_intent_with_consecutive_ids(
    spark, data_dir
):
    candidates = _load_candidates(data_dir)
    staged = to_sorted_tuples(queries.stage_corpus_tickets(spark, data_dir))
    intent_counts = Counter(intent for intent, _ in candidates.values())
    assert [row[0] for row in staged] == [
        f"INQ-{number:05d}" for number in range(1, len(staged) + 1)
    ]
    assert [row[1] for row in staged] == [
        intent
        for intent, count in intent_counts.items()
        for _ in range(min(count, 200))
    ]
    assert all(candidates.pop(pos) == (intent, text) for _, intent, pos, text in staged)


def test_backlog_sample_has_up_to_90_clean_records_from_broad_intents(spark, data_dir):
    intents = ("complaint", "contact_customer_service")
    candidates = {
        pos: row for pos, row in _load_candidates(data_dir).items() if row[0] in intents
    }
    total = len(candidates)
    sampled = to_sorted_tuples(queries.sample_backlog_candidates(spark, data_dir))
    assert [row[:3] for row in sampled] == [
        (f"INQ-UNCAT-{number:04d}", "uncategorized", total)
        for number in range(1, min(90, total) + 1)
    ]
    assert all(candidates.pop(row[3]) == row[4:] for row in sampled)


def test_sampling_depends_on_seed_but_not_partitioning(spark, sample_dir):
    corpus_df = TableFolder(spark, sample_dir)[CORPUS]
    repartitioned_df = corpus_df.repartition(5).sortWithinPartitions(desc("row_pos"))
    for sample_fn in (corpus.sample_per_intent, corpus.sample_backlog_candidates):
        assert (
            to_sorted_tuples(sample_fn(corpus_df, 5, 7))
            == to_sorted_tuples(sample_fn(repartitioned_df, 5, 7))
            != to_sorted_tuples(sample_fn(corpus_df, 5, 8))
        )


def test_sampling_is_uniform_across_row_positions(spark):
    corpus_df = spark.range(100_000).select(
        col("id").alias("row_pos"), (col("id") % 20).alias("intent")
    )
    sampled_df = corpus.sample_per_intent(corpus_df, 200, seed=7)
    decile_counts = Counter(row.row_pos // 10_000 for row in sampled_df.collect())
    assert all(320 < decile_counts[decile] < 480 for decile in range(10))
