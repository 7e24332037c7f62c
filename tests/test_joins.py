"""Test that joins optimized for skewed keys or unequal table sizes match plain joins and avoid their bottlenecks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id

from tests.helpers import (
    to_multiset,
    create_df,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)
from ticketloom.operators.joins import (
    is_hot,
    has_duplicate_ids,
    salted_join,
    filter_by_matching_keys,
    semi_join_by_bitmap,
)
from ticketloom.operators.keyed import find_new_rows
from ticketloom.operators.sizing import repartition_small_input
from ticketloom.plans.intake import load_inquiries
from ticketloom.scratch import materialize
from ticketloom.sources.tables import INQUIRIES, SNAPSHOTS

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(spark, how):
    skewed_df = spark.range(9000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    lookup_df = spark.range(0, 9000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(
        spark, {BROADCAST_THRESHOLD_KEY: "-1", "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id", how, hot_rows=100)
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "key", how)
        )
        max_partition_size_df = (
            joined_df.groupBy(spark_partition_id()).count().agg(F.max("count"))
        )
        assert max_partition_size_df.first()[0] < 3000


@pytest.mark.parametrize(("batch_size", "narrows"), [(10, True), (5000, False)])
def test_only_small_batch_is_broadcast_to_prefilter_target_table(
    spark, batch_size, narrows
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1000"}):
        new_rows_df = find_new_rows(
            spark.range(batch_size), spark.range(0, 10_000, 2), ["id"]
        )
        assert ("LeftSemi" in get_physical_plan(new_rows_df)) == narrows
        assert to_sorted_tuples(new_rows_df) == [
            (value,) for value in range(1, batch_size, 2)
        ]


@pytest.mark.parametrize("max_blocks", [1, 100])
def test_bitmap_semi_join_handles_full_bigint_range(spark, max_blocks):
    ids = [
        -(2**63),
        -4097,
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        4095,
        4096,
        2**40,
        2**63 - 1,
        None,
    ]
    df = spark.range(1).select(explode(lit(ids)).alias("id"))
    for selected_ids in (ids[:-1:2], ids[1:-1:2]):
        keys_df = spark.range(2).select(
            explode(lit([*selected_ids, 7, None])).alias("id")
        )
        assert to_sorted_tuples(semi_join_by_bitmap(df, keys_df, "id", max_blocks)) == [
            (value,) for value in selected_ids
        ]
    assert has_duplicate_ids(keys_df.dropna(), "id") and not has_duplicate_ids(
        df.dropna(), "id"
    )


def test_detects_hot_keys_including_null(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    is_hot_key = is_hot(skewed_df, "key", hot_rows=1000)
    assert to_multiset(skewed_df.select(col("id") % 3, is_hot_key.alias("hot"))) == {
        (0, True): 3000,
        (1, False): 3000,
        (2, True): 3000,
    }


def test_repartition_small_input_skips_tiny_and_large_inputs(spark):
    has_shuffle = [
        "Exchange" in get_physical_plan(repartition_small_input(spark.range(row_count)))
        for row_count in (10, 10**5, 10**10)
    ]
    assert has_shuffle == [False, spark.sparkContext.defaultParallelism > 1, False]


def test_key_range_filter_is_pushed_down_to_scan(warehouse):
    snapshots_df = warehouse[SNAPSHOTS]
    matched_df = filter_by_matching_keys(
        snapshots_df,
        snapshots_df.filter("snapshot_id BETWEEN 100 AND 200"),
        "snapshot_id",
    )
    assert to_multiset(matched_df) == to_multiset(
        snapshots_df.filter("snapshot_id BETWEEN 100 AND 200")
    )
    assert (
        "GreaterThanOrEqual(snapshot_id,100), LessThanOrEqual(snapshot_id,200)"
        in get_physical_plan(matched_df)
    )


@pytest.mark.parametrize("limit", ["500", "-1"])
@pytest.mark.parametrize(("known", "new"), [(1, 2), (1, 0), (0, 1), (0, 0)])
def test_loads_small_batch_into_large_table(spark, warehouse, now, limit, known, new):
    inquiry_ids = [warehouse[INQUIRIES].first().inquiry_id] * known + ["new"] * new
    rows = [
        (snapshot_id, inquiry_id, "client", "text", None, None, now)
        for snapshot_id, inquiry_id in enumerate(inquiry_ids)
    ]
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        metrics = load_inquiries(
            warehouse, materialize(create_df(spark, SNAPSHOTS, rows).coalesce(1))
        )
    assert metrics == {
        "snapshots": len(rows),
        "tickets": len(set(inquiry_ids)),
        "inserted": min(new, 1),
    }
