"""Check that jobs reuse statistics computed earlier in the run instead of rescanning tables."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from tests.helpers import create_df, get_physical_plan, settings, to_sorted_tuples
from ticketloom.operators.constraints import find_violations
from ticketloom.operators.joins import is_hot
from ticketloom.plans import intake, labelling
from ticketloom.sources.tables import (
    CATEGORIES,
    CLASSIFICATIONS,
    INCOMING_TICKETS,
    INQUIRIES,
    SNAPSHOTS,
)
from ticketloom.sources.warehouse import Warehouse


@contextmanager
def calls_of(spark, method):
    """Yield a spy that records calls to a DataFrame method."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, method, autospec=True, side_effect=getattr(df_class, method)
    ) as spy:
        yield spy


@pytest.fixture
def staged(warehouse_of, now):
    """Stage a duplicate row, a null ticket ID and null text. The highest snapshot ID is not its ticket's latest."""
    snapshots = [
        *[(1, "i1", "client", "text", "c1", None, now)] * 2,
        (9, "i1", "client", "text", "c2", None, now.replace(year=2020)),
        (3, None, "client", "text", "c1", None, now),
        (4, "i2", "client", None, None, None, now),
    ]
    return warehouse_of(
        {
            SNAPSHOTS: snapshots,
            CATEGORIES: [(name, "x", "X", name, True) for name in ("c1", "c2")],
        }
    )


@pytest.mark.parametrize("resumed", [False, True])
def test_hints_are_sampled_for_hot_keys_only_without_cached_stats(
    spark, staged, now, resumed
):
    assert intake.load_inquiries(staged) == {
        "snapshots": 5,
        "tickets": 3,
        "inserted": 3,
    }
    warehouse = Warehouse(spark, staged.root, staged.base) if resumed else staged
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), calls_of(
        spark, "sample"
    ) as sample_spy:
        labelling.classify_new_inquiries(warehouse, now)
    assert sample_spy.called == resumed
    assert to_sorted_tuples(warehouse[CLASSIFICATIONS]) == [("i1", "c1", now)]


def test_hot_key_is_detected_when_max_count_exceeds_threshold(spark):
    df = spark.range(3000).withColumn("key", lit(0))
    assert df.filter(is_hot(df, "key", hot_rows=1000, most_rows=3000)).count() == 3000


def test_stats_are_cached_only_for_full_table_and_invalidated_on_write(
    spark, staged, now
):
    intake.load_inquiries(staged, staged[SNAPSHOTS].filter("snapshot_id = 4"))
    assert not staged.measured(SNAPSHOTS)
    intake.load_inquiries(staged)
    assert staged.measured(SNAPSHOTS)["most_per_ticket"] == 3
    other_writer = Warehouse(spark, staged.root, staged.base)
    other_writer.append(
        SNAPSHOTS,
        create_df(spark, SNAPSHOTS, [(10, "i1", "client", "text", None, None, now)]),
    )
    assert not staged.measured(SNAPSHOTS)


def test_materialized_join_is_not_recounted(spark, warehouse_of, now):
    tickets = [("i1", "client", "text", None, now)] * 2 + [
        ("i2", "client", None, None, now)
    ]
    warehouse = warehouse_of(
        {INQUIRIES: tickets, CLASSIFICATIONS: [("i1", "c1", now)] * 2}
    )
    labelling.promote_backlog_categories(warehouse, now, keep_join=True)
    with calls_of(spark, "count") as count_spy:
        assert labelling.join_tickets_to_labels(warehouse) == {"tickets": 5}
    assert not count_spy.called
    assert labelling.join_tickets_to_labels(
        Warehouse(spark, warehouse.root, warehouse.base)
    ) == {"tickets": 5}


@pytest.mark.parametrize("limit", ["-1", "500", "10m"])
def test_new_snapshot_ids_start_above_cached_max_id(spark, staged, now, limit):
    delivery = create_df(spark, INCOMING_TICKETS, [("i3", "client", "text")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for _ in range(2):
            intake.load_inquiries(staged)
            with calls_of(spark, "first") as first_spy:
                assert intake._get_max_snapshot_id(staged) == 9
            assert not first_spy.called
    for day in ("monday", "tuesday"):
        intake.append_snapshot_batch(staged, delivery, day, now)
    assert to_sorted_tuples(
        staged[SNAPSHOTS].filter("inquiry_id = 'i3'").select("snapshot_id")
    ) == [(10,), (11,)]


def test_empty_staging_file_loads_no_rows(warehouse_of):
    warehouse = warehouse_of({SNAPSHOTS: []})
    assert intake.load_inquiries(warehouse) == {
        "snapshots": 0,
        "tickets": 0,
        "inserted": 0,
    }
    assert intake._get_max_snapshot_id(warehouse) == 0


def test_backlog_is_materialized_only_when_labels_exist(staged, now):
    intake.load_inquiries(staged)
    with mock.patch.object(
        labelling, "materialize", side_effect=labelling.materialize
    ) as spy:
        runs = [
            (labelling.classify_new_inquiries(staged, now)["labelled"], spy.call_count)
            for _ in range(2)
        ]
    assert runs == [(1, 0), (0, 1)]


def test_tables_with_same_key_are_audited_in_one_pass(spark, warehouse):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        plan = get_physical_plan(
            find_violations(
                {
                    table: warehouse[table]
                    for table in (CATEGORIES, INQUIRIES, CLASSIFICATIONS)
                }
            )
        )
    assert (
        plan.count("inquiries.parquet")
        == plan.count("hashpartitioning(inquiry_id")
        == 1
    )
