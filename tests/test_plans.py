"""Check that physical plans scale to large tables, even when no table is small enough to broadcast."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get_json_object

from tests.helpers import to_multiset, get_physical_plan, settings, to_sorted_tuples
from ticketloom.operators.constraints import find_violations
from ticketloom.operators.edit_log import diff_text_pairs, get_published_texts
from ticketloom.operators.joins import in_range_of
from ticketloom.operators.labels import choose_labels, build_hint_proposals, with_labels
from ticketloom.operators.profiles import (
    client_profiles,
    build_profiles_from_tickets,
    build_profiles_for_clients,
)
from ticketloom.plans.exports import EXAMPLES_EXPORT
from ticketloom.plans.intake import load_inquiries
from ticketloom.plans.labelling import (
    classify_new_inquiries,
    join_tickets_to_labels,
    labelled_tickets,
    promote_backlog_categories,
)
from ticketloom.plans.profiles import refresh_client_profiles
from ticketloom.plans.publishing import build_current_queue
from ticketloom.plans.scoring import score_agents_by_category
from ticketloom.queries import audits, criteria, knowledge, labelling, profiles, scoring
from ticketloom.sources.tables import (
    ARTICLE_EVENTS,
    CATEGORIES,
    CLASSIFICATIONS,
    INQUIRIES,
    SNAPSHOTS,
)
from ticketloom.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_agents_from_snapshots,
        scoring.class_scores_real_or_inherited,
        scoring.agents_for_category,
        criteria.composite_by_category,
        criteria.criterion_breakdown,
        labelling.unclassified_backlog,
        labelling.backlog_digest,
        knowledge.shared_passage_candidates,
        audits.label_flip_audit,
        audits.rejected_hints,
        audits.category_health_board,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_window(spark, awkward_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Window",
        get_physical_plan(query(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_agents_from_snapshots,
        profiles.top_clients,
        audits.inflated_sample_audit,
    ],
)
def test_count_queries_prune_ticket_text(spark, awkward_dir, query):
    assert "topic_text" not in get_physical_plan(query(spark, awkward_dir))


def test_snapshots_are_scanned_once_and_preaggregated_before_single_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(scoring.score_agents_from_snapshots(spark, awkward_dir))
    assert (
        plan.count("raw_inquiry_snapshots")
        == plan.count("hashpartitioning(inquiry_id")
        == 1
    )
    assert re.search(r"hashpartitioning\(inquiry_id.*\n.*partial_max_by", plan)


def test_alert_thresholds_are_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(scoring.instruction_alerts(spark, awkward_dir))
    assert "GreaterThanOrEqual(n,15), LessThan(accuracy_pct,60" in plan


def test_queue_does_not_shuffle_tickets_by_category(spark, warehouse):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert "hashpartitioning(category_id" not in get_physical_plan(
            build_current_queue(warehouse)
        )


def test_tickets_are_aggregated_before_shuffle_by_client(warehouse):
    tickets = warehouse[INQUIRIES]
    clients = tickets.select("client_name").distinct()
    plan = get_physical_plan(
        build_profiles_for_clients(
            clients, tickets, warehouse[CLASSIFICATIONS], warehouse[CATEGORIES]
        )
    )
    shuffle_inputs = re.findall(r"hashpartitioning\(client_name.*\n(.*)", plan)
    assert shuffle_inputs and all("Aggregate" in node for node in shuffle_inputs)


def _get_write_plan(job, warehouse, *args):
    """Run a job and return the physical plan of the last DataFrame it writes."""
    with mock.patch.object(
        Warehouse, "_write", autospec=True, side_effect=Warehouse._write
    ) as write_spy:
        job(warehouse, *args)
    return get_physical_plan(write_spy.call_args.args[2])


def test_load_pushes_snapshot_id_lower_bound_into_text_scan(warehouse):
    scans = [
        line
        for line in _get_write_plan(load_inquiries, warehouse).splitlines()
        if "FileScan" in line
    ]
    (text_scan,) = [scan for scan in scans if "topic_text" in scan]
    assert "GreaterThanOrEqual(snapshot_id" in text_scan


def test_load_does_not_shuffle_text(warehouse_of, now):
    warehouse = warehouse_of(
        {
            SNAPSHOTS: [
                (n, f"i{n // 2}", "client", "text", None, None, now) for n in range(6)
            ]
        }
    )
    assert "hashpartitioning" not in _get_write_plan(load_inquiries, warehouse)
    assert warehouse[INQUIRIES].count() == 3


def test_hot_key_handling_does_not_change_profiles_or_labels(warehouse):
    tables = warehouse[INQUIRIES], warehouse[CLASSIFICATIONS], warehouse[CATEGORIES]
    actual = build_profiles_from_tickets(
        with_labels(*tables[:2]), tables[2], F.hash("client_name") % 2 == 0
    )
    assert to_multiset(actual) == to_multiset(client_profiles(*tables))
    proposals = build_hint_proposals(warehouse[SNAPSHOTS])
    pending_ids = tables[0].select("inquiry_id")
    with mock.patch(
        "ticketloom.operators.labels.is_hot", return_value=F.hash("inquiry_id") % 2 == 0
    ):
        actual = choose_labels(proposals, tables[2], pending_ids)
    assert to_multiset(actual) == to_multiset(
        choose_labels(proposals, tables[2]).join(pending_ids, "inquiry_id", "left_semi")
    )


@pytest.mark.parametrize(
    ("odd_ids", "kept"), [([], True), (["i1"], True), (["i2"], False), ([None], False)]
)
def test_promotion_join_is_reused_only_if_equal_to_recomputed_join(
    warehouse_of, now, odd_ids, kept
):
    tickets = [
        (ticket_id, "client", "file a complaint", None, now)
        for ticket_id in ["i1", "i2", *odd_ids]
    ]
    tickets.append(("i3", "client", "hello", None, now))
    warehouse = warehouse_of({INQUIRIES: tickets, CLASSIFICATIONS: [("i1", "c1", now)]})
    assert promote_backlog_categories(warehouse, now, keep_join=True)["remaining"] == 1
    assert ("Join" not in get_physical_plan(labelled_tickets(warehouse))) == kept
    join_tickets_to_labels(warehouse)
    assert to_multiset(labelled_tickets(warehouse)) == to_multiset(
        with_labels(warehouse[INQUIRIES], warehouse[CLASSIFICATIONS])
    )


def test_hints_are_aggregated_only_after_backlog_join(warehouse, now):
    plan = _get_write_plan(classify_new_inquiries, warehouse, now)
    assert plan.rindex("partial_max(struct(preference") < plan.index("Join [inquiry_id")


@pytest.mark.parametrize(("task_size", "spread"), [("1k", True), ("64m", False)])
def test_large_proposal_sets_are_sorted_with_fixed_partition_count(
    spark, warehouse, now, task_size, spread
):
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size}
    ):
        plan = _get_write_plan(classify_new_inquiries, warehouse, now)
    assert (
        bool(re.search(r"hashpartitioning\(inquiry_id.*REPARTITION_BY_NUM", plan))
        == spread
    )


def test_key_checks_use_fixed_partition_count(warehouse):
    plan = get_physical_plan(
        find_violations({table: warehouse[table] for table in (SNAPSHOTS, INQUIRIES)})
    )
    shuffles = re.findall(r"Exchange hashpartitioning.*", plan)
    assert shuffles and all("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles)


def test_reports_null_duplicate_and_orphaned_keys(warehouse_of, now):
    warehouse = warehouse_of(
        {
            CATEGORIES: [("c1", "x", "X", "C", True)],
            INQUIRIES: [
                ("i1", "client", "text", None, now),
                ("i1", "client", None, None, now),
                (None,),
                (None,),
            ],
            CLASSIFICATIONS: [
                ("i1", None, now),
                ("i2", "c1", now),
                ("i2", "c1", now),
                (None, "c1", now),
            ],
        }
    )
    violations = find_violations(
        {table: warehouse[table] for table in (CATEGORIES, INQUIRIES, CLASSIFICATIONS)}
    )
    assert to_sorted_tuples(
        violations.withColumn("key", get_json_object("key", "$.inquiry_id"))
    ) == [
        ("classifications", "category_exists", "i1", 1),
        ("classifications", "inquiry_exists", None, 1),
        ("classifications", "inquiry_exists", "i2", 1),
        ("classifications", "inquiry_exists", "i2", 1),
        ("classifications", "not_null", None, 1),
        ("classifications", "not_null", "i1", 1),
        ("classifications", "primary_key", "i2", 1),
        ("inquiries", "not_null", None, 2),
        ("inquiries", "not_null", "i1", 1),
        ("inquiries", "primary_key", "i1", 1),
    ]


def test_scores_profiles_and_exports_reuse_ticket_label_join(warehouse):
    join_tickets_to_labels(warehouse)
    plans = [
        _get_write_plan(job, warehouse)
        for job in (score_agents_by_category, refresh_client_profiles)
    ]
    assert not any(
        "classifications" in plan
        for plan in [*plans, get_physical_plan(EXAMPLES_EXPORT.source(warehouse))]
    )


def test_batch_id_range_filter_is_pushed_down(warehouse):
    range_filter = in_range_of(warehouse[INQUIRIES].limit(3), "inquiry_id")
    assert "LessThanOrEqual(inquiry_id" in get_physical_plan(
        warehouse[CLASSIFICATIONS].filter(range_filter)
    )


def test_diffs_are_partitioned_by_text_pair(warehouse):
    texts = get_published_texts(warehouse[ARTICLE_EVENTS])
    pairs = texts.selectExpr(
        "struct(text_key AS replaced_key, text_key AS current_key) AS pair"
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_physical_plan(diff_text_pairs(pairs, texts)),
    )
    assert shuffle_keys[0] == "pair" and "category_id" not in shuffle_keys
