"""Test that jobs modify only their target tables, report metrics, are idempotent and resume after an interruption."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.helpers import (
    to_multiset,
    connect_duckdb,
    create_df,
    stopping_at,
    to_sorted_tuples,
    write_tables,
)
from ticketloom.plans import (
    exports,
    full_run,
    intake,
    knowledge,
    labelling,
    monitoring,
    profiles,
    publishing,
    scoring,
    taxonomy,
)
from ticketloom.plans.knowledge import CURATED_ARTICLES
from ticketloom.queries.intake import append_snapshot_batch
from ticketloom.sources.tables import (
    ARTICLE_EVENTS,
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    CLIENT_PROFILES,
    CORPUS,
    CORPUS_TICKETS,
    INCOMING_TICKETS,
    INQUIRIES,
    PROMPT_ROUTES,
    QUARANTINE,
    SCORES,
    SNAPSHOTS,
    WAREHOUSE_TABLES,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse


def collect_table_contents(warehouse, tables):
    return {table.name: to_multiset(warehouse[table]) for table in tables}


def get_committed_tables(warehouse):
    return {
        table
        for table in (*WAREHOUSE_TABLES, CORPUS_TICKETS)
        if warehouse.folder("tables", table.name).commits()
    }


@pytest.mark.parametrize(
    ("job", "takes_time", "changed"),
    [
        (taxonomy.upsert_taxonomy, False, [CATEGORIES]),
        (taxonomy.route_category_prompts, False, [PROMPT_ROUTES]),
        (intake.stage_corpus_tickets, False, [CORPUS_TICKETS]),
        (intake.load_inquiries, False, [INQUIRIES]),
        (intake.replay_daily_loads, False, [INQUIRIES, CLASSIFICATIONS]),
        (labelling.classify_new_inquiries, True, [CLASSIFICATIONS]),
        (
            labelling.promote_backlog_categories,
            True,
            [CATEGORIES, PROMPT_ROUTES, ARTICLES, CLASSIFICATIONS],
        ),
        (knowledge.create_article_slots, True, [ARTICLES]),
        (knowledge.fill_article_bodies, True, [ARTICLES]),
        (scoring.score_agents_by_category, False, [SCORES]),
        (scoring.upsert_agent_scores, False, [SCORES]),
        (profiles.refresh_client_profiles, False, [CLIENT_PROFILES]),
    ],
)
def test_job_is_idempotent(warehouse, now, job, takes_time, changed):
    args = (warehouse, now) if takes_time else (warehouse,)
    before = collect_table_contents(warehouse, changed)
    job(*args)
    after = collect_table_contents(warehouse, changed)
    job(*args)
    assert before != after == collect_table_contents(warehouse, changed)
    assert get_committed_tables(warehouse) == set(changed)


def test_load_inquiries_is_noop_on_empty_warehouse(warehouse_of):
    assert intake.load_inquiries(warehouse_of({})) == {
        "snapshots": 0,
        "tickets": 0,
        "inserted": 0,
    }


def test_deduplicates_snapshots_without_overwriting_tickets_or_labels(
    warehouse_of, now
):
    def at_hour(hour):
        return now.replace(hour=hour)

    warehouse = warehouse_of(
        {
            CATEGORIES: [(name, "x", "X", name, name == "c1") for name in ("c1", "c2")],
            SNAPSHOTS: [
                (2, "i1", "client", "early", "c1", "a", at_hour(8)),
                (1, "i1", "client", "late", "c2", None, at_hour(9)),
                (3, "i2", "client", "first", "c1", "a", at_hour(9)),
                (4, "i2", "client", "second", "uncategorized", "b", at_hour(9)),
                (5, "i3", "client", "only", "C1", "a", at_hour(10)),
            ],
        }
    )
    assert intake.load_inquiries(warehouse) == {
        "snapshots": 5,
        "tickets": 3,
        "inserted": 3,
    }
    assert labelling.classify_new_inquiries(warehouse, now) == {"labelled": 2}

    updates_df = warehouse[SNAPSHOTS].withColumns(
        {"category_hint": lit("c2"), "topic_text": lit("changed")}
    )
    intake.append_snapshot_batch(
        warehouse, updates_df.drop("snapshot_id"), "later", now
    )
    assert intake.load_inquiries(warehouse) == {
        "snapshots": 10,
        "tickets": 3,
        "inserted": 0,
    }
    assert labelling.classify_new_inquiries(warehouse, now) == {"labelled": 1}
    tickets_df = warehouse[INQUIRIES].join(warehouse[CLASSIFICATIONS], "inquiry_id")
    assert to_sorted_tuples(
        tickets_df.select("inquiry_id", "topic_text", "agent_id", "category_id")
    ) == [
        ("i1", "late", None, "c2"),
        ("i2", "second", "b", "c1"),
        ("i3", "only", "a", "c2"),
    ]
    assert to_sorted_tuples(warehouse.report("tickets_per_class")) == [("X", 2, 3)]


def test_custom_label_source_is_restricted_to_known_categories(warehouse, now):
    backlog_df = labelling.get_current_backlog(warehouse)
    existing_labels = to_multiset(warehouse[CLASSIFICATIONS])
    mentions_parcel = col("topic_text").contains("parcel")
    label_col = when(mentions_parcel, "track_order").otherwise("invented")
    labelling.classify_new_inquiries(
        warehouse,
        now,
        lambda _: warehouse[INQUIRIES].withColumn("category_id", label_col),
    )
    expected = Counter(
        (row.inquiry_id, "track_order", now)
        for row in backlog_df.filter(mentions_parcel).collect()
    )
    assert (
        expected
        and to_multiset(warehouse[CLASSIFICATIONS]) == existing_labels + expected
    )


def test_seeding_truncates_dependent_tables_and_reports_rejected_intents(warehouse):
    metrics = taxonomy.seed_taxonomy(warehouse)
    assert not any(
        collect_table_contents(
            warehouse, [PROMPT_ROUTES, ARTICLES, CLASSIFICATIONS, SCORES]
        ).values()
    )
    assert not warehouse[INQUIRIES].isEmpty()
    rejected = dict(to_sorted_tuples(warehouse.report("rejected_intents")))
    assert rejected and set(rejected.values()) <= {None, "order", "OTHER"}
    assert (
        metrics["categories"] + len(rejected)
        == warehouse[CORPUS].select("intent").dropna().distinct().count()
    )


def test_seeding_without_corpus_fails_before_truncating(warehouse_of, now):
    warehouse = warehouse_of({CLASSIFICATIONS: [("i1", "c1", now)]})
    with pytest.raises(FileNotFoundError, match="corpus"):
        taxonomy.seed_taxonomy(warehouse)
    assert warehouse[CLASSIFICATIONS].count() == 1


def test_append_batch_assigns_new_ids_to_all_valid_rows(spark, data_dir):
    outcomes_df = append_snapshot_batch(spark, data_dir)
    expected_sql = """
        SELECT * REPLACE (coalesce(captured_at, if(outcome = 'appended', TIMESTAMP '2026-09-01', NULL)) AS captured_at)
        FROM (
            SELECT *, CASE WHEN inquiry_id IS NULL THEN 'missing_inquiry_id'
                WHEN client_name IS NULL THEN 'missing_client_name'
                WHEN topic_text IS NULL THEN 'missing_topic_text' ELSE 'appended' END AS outcome
            FROM incoming_tickets)"""
    assert to_multiset(outcomes_df.drop("snapshot_id")) == to_multiset(
        connect_duckdb(data_dir).sql(expected_sql).to_arrow_table()
    )
    [(max_existing_id,)] = (
        connect_duckdb(data_dir)
        .sql("SELECT max(snapshot_id) FROM raw_inquiry_snapshots")
        .fetchall()
    )
    new_ids = [
        row.snapshot_id for row in outcomes_df.filter("outcome = 'appended'").collect()
    ]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max_existing_id
    assert outcomes_df.filter(
        "outcome <> 'appended' AND snapshot_id IS NOT NULL"
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "stop_at"),
    [
        (intake.append_snapshot_batch, QUARANTINE.name),
        (intake.load_uncategorized_backlog, INQUIRIES.name),
    ],
)
def test_batch_is_staged_exactly_once_after_restart(warehouse, now, job, stop_at):
    batch_df = warehouse[INCOMING_TICKETS]
    initial_count = warehouse[SNAPSHOTS].count()
    with stopping_at(stop_at):
        job(warehouse, batch_df, "monday", now)
    assert job(warehouse, batch_df, "monday", now)["appended"] == 0
    assert (
        warehouse[SNAPSHOTS].count() + warehouse[QUARANTINE].count()
        == initial_count + batch_df.count()
    )
    assert monitoring.audit_constraints(warehouse, [SNAPSHOTS, INQUIRIES]) == {
        "violations": 0
    }


def test_interrupted_promotion_leaves_no_orphaned_labels(warehouse, now):
    backlog_count = labelling.get_current_backlog(warehouse).count()
    before = collect_table_contents(warehouse, [CATEGORIES, CLASSIFICATIONS])
    with stopping_at("categories"):
        labelling.promote_backlog_categories(warehouse, now)
    assert collect_table_contents(warehouse, [CATEGORIES, CLASSIFICATIONS]) == before

    metrics = labelling.promote_backlog_categories(warehouse, now)
    assert metrics["promoted"] + metrics["remaining"] == backlog_count
    assert labelling.get_current_backlog(warehouse).count() == metrics["remaining"]
    assert list(to_multiset(warehouse[CATEGORIES]) - before["categories"]) == [
        (
            "support_hours_inquiry",
            "contact",
            "Contact & Escalation",
            "Support hours inquiry",
            True,
        )
    ]
    assert to_sorted_tuples(
        warehouse.last_written(ARTICLES).select("title", "body", "updated_by")
    ) == [
        (
            title,
            "(pending content -- newly promoted, not yet written)",
            "finalize_new_categories",
        )
        for title in ("Formal complaint filing", "Support hours inquiry")
    ]


def test_incremental_profile_merge_matches_full_refresh(warehouse):
    profiles.refresh_client_profiles(warehouse)
    intake.load_inquiries(warehouse)
    merge_metrics = profiles.merge_client_profiles(warehouse)
    assert (
        profiles.merge_client_profiles(warehouse, warehouse.last_written(INQUIRIES))
        == merge_metrics
    )
    assert profiles.merge_client_profiles(warehouse) == {"profiles": 0}
    merged = to_multiset(warehouse[CLIENT_PROFILES])
    assert (
        0
        < merge_metrics["profiles"]
        < profiles.refresh_client_profiles(warehouse)["profiles"]
    )
    assert merged == to_multiset(warehouse[CLIENT_PROFILES])


def test_edit_log_always_replays_from_imported_body(warehouse_of, now):
    warehouse = warehouse_of(
        {
            ARTICLES: [("c1", "Title", "A", now, "seed")],
            ARTICLE_EVENTS: [
                (1, "c1", now, "editor", "publish", "B"),
                (2, "c1", now, "editor", "publish", "C"),
                (3, "c1", now, "editor", "restore", None, 1),
                (4, "c1", now, "editor", "restore", None, 1),
            ],
        }
    )
    assert [knowledge.apply_edit_log(warehouse, now)["updated"] for _ in range(2)] == [
        1,
        0,
    ]
    assert to_sorted_tuples(warehouse[ARTICLES].select("title", "body")) == [
        ("Title", "B")
    ]


def test_curated_import_rejects_invalid_articles_and_is_idempotent(warehouse, now):
    def run_import(*articles, imported_at=now):
        return knowledge.import_curated_articles(
            warehouse,
            create_df(warehouse.spark, CURATED_ARTICLES, articles),
            imported_at,
        )

    valid_rows = [
        ("unused", "Title", "Text", "external", "A rule"),
        ("track_order", "Title", "Text", "internal"),
    ]
    with pytest.raises(ValueError, match="primary_key"):
        run_import(*valid_rows, valid_rows[0])
    assert not get_committed_tables(warehouse)

    invalid_rows = [
        ("gone", "T", "Text", "external"),
        ("café_voucher", "T", "", None),
        ("cancel_order", "T", "Text", "Law"),
    ]
    expected_metrics = {
        "external": 1,
        "internal": 1,
        "not_covered": 6,
        "changed": 2,
        "refused": 3,
    }
    assert run_import(*valid_rows, *invalid_rows) == expected_metrics
    rejection_reasons = to_sorted_tuples(
        warehouse.report("refused_articles").select("outcome")
    )
    assert rejection_reasons == [("bad_source",), ("no_body",), ("unknown_category",)]
    imported = to_multiset(warehouse[ARTICLES])
    assert {row[0] for row in imported if row[2] == "Text"} == {"unused", "track_order"}
    assert run_import(
        *valid_rows, *invalid_rows, imported_at=now.replace(day=2)
    ) == expected_metrics | {"changed": 0}
    assert to_multiset(warehouse[ARTICLES]) == imported and get_committed_tables(
        warehouse
    ) == {ARTICLES}


def test_files_are_staged_exactly_once_when_more_arrive_after_interruption(
    warehouse_of, tmp_path, now
):
    def write_input_file(name, valid_count):
        rows = [(name, "client", "text")] * valid_count + [(None, "client", "text")]
        write_tables(tmp_path / "in box", {replace(INCOMING_TICKETS, name=name): rows})
        return str(tmp_path / "in box")

    warehouse = warehouse_of({})
    with stopping_at(QUARANTINE.name):
        intake.stage_new_files(warehouse, write_input_file("monday", 2), now)
    metrics = intake.stage_new_files(
        warehouse, write_input_file("tuesday [late]", 20), now
    )
    assert metrics == {"appended": 20, "quarantined": 2, "snapshots": 22, "tickets": 2}
    assert intake.stage_new_files(warehouse, str(tmp_path / "in box"), now) == {
        "appended": 0,
        "quarantined": 0,
    }


def test_exports_never_use_stale_profiles_or_joins(warehouse):
    labelling.join_tickets_to_labels(warehouse)
    stale_profile_count = profiles.refresh_client_profiles(warehouse)["profiles"]
    intake.load_inquiries(warehouse)
    client_count = warehouse[INQUIRIES].select("client_name").distinct().count()
    assert (
        exports.write_export(warehouse, exports.PROFILES_EXPORT)["rows"]
        == client_count
        >= stale_profile_count
    )
    exported_df = exports.read_export(warehouse, exports.PROFILES_EXPORT)
    assert (
        exported_df.agg(F.sum("total_inquiries")).first()[0]
        == warehouse[INQUIRIES].count()
    )


def test_interrupted_update_keeps_previous_export_and_completes_on_retry(
    spark, awkward_dir, tmp_path, now
):
    def run_update():
        return full_run.update_warehouse(
            spark, warehouse.base.location(INCOMING_TICKETS), warehouse.root, now
        )

    def read_manifest():
        return json.loads(
            Path(warehouse.root, exports.CURRENT_EXPORTS_PATH).read_text()
        )

    warehouse = Warehouse.open(
        spark, str(tmp_path / "kept"), TableFolder(spark, awkward_dir)
    )
    exports.export_warehouse(warehouse)
    old_manifest = read_manifest()
    before = collect_table_contents(
        warehouse, [SNAPSHOTS, INQUIRIES, CLASSIFICATIONS, ARTICLES]
    )
    for folder, finished in [(SNAPSHOTS.name, True), ("example_tickets", False)]:
        with stopping_at(folder, finished=finished):
            run_update()
        assert read_manifest() == old_manifest
    assert run_update()["export_warehouse"] == {
        name: export["records"] for name, export in read_manifest().items()
    }
    assert {export["path"] for export in old_manifest.values()} <= set(
        warehouse.superseded()
    )
    after = collect_table_contents(
        warehouse, [SNAPSHOTS, INQUIRIES, CLASSIFICATIONS, ARTICLES]
    )
    assert all(before[name] < after[name] for name in before)
    staged_count = (after[SNAPSHOTS.name] - before[SNAPSHOTS.name]).total()
    assert (
        staged_count + warehouse[QUARANTINE].count()
        == warehouse[INCOMING_TICKETS].count()
    )


def test_constraint_violations_report_offending_keys(warehouse_of, now):
    warehouse = warehouse_of(
        {CLASSIFICATIONS: [("i1", "c1", now), ("i1", "c1", None)], INQUIRIES: []}
    )
    assert monitoring.audit_constraints(warehouse) == {"violations": 6}
    violations_df = warehouse.report("constraint_breaches")
    assert set(to_sorted_tuples(violations_df.select("table_name", "key"))) == {
        ("classifications", '{"inquiry_id":"i1"}')
    }
    with pytest.raises(full_run.ConstraintsBroken):
        full_run.check_tables(warehouse)


def _files(warehouse, area, name, pattern):
    return sorted(
        Path(warehouse.folder(area, name).newest().removeprefix("file:")).glob(pattern)
    )


def test_documents_preserve_order_nulls_and_unicode(warehouse):
    publishing.build_kb_catalog(warehouse)
    publishing.build_agent_scorecards(warehouse)
    catalog = "".join(
        file.read_text("utf-8")
        for file in _files(warehouse, "documents", "kb_catalog", "*.json")
    )
    class_ids = [
        json.loads(line)["class_id"] for line in catalog.rstrip("\n").split("\n")
    ]
    assert (
        class_ids == sorted(class_ids)
        and "café_voucher" in catalog
        and '"body":null' in catalog
    )

    scorecard_files = _files(warehouse, "documents", "agent_scorecards", "*.json")
    scorecards = [
        json.loads(line)
        for file in scorecard_files
        for line in file.read_bytes().splitlines()
    ]
    assert [section["derived"] for section in scorecards[0]["criteria"]] == [
        False,
        True,
        False,
        False,
        False,
    ]
    examples = [
        example
        for card in scorecards
        for cell in card["criteria"][0]["by_category"]
        for example in cell["examples"]
    ]
    tickets = {
        row.inquiry_id: (row.client_name, row.topic_text)
        for row in warehouse[INQUIRIES].collect()
    }
    assert examples and all(
        tickets[example["inquiry_id"]] == (example["client"], example["topic"])
        for example in examples
    )


def test_copilot_queue_is_partitioned_by_class(warehouse):
    publishing.route_tickets_to_copilot(warehouse)
    class_count = (
        publishing.read_copilot_queue(warehouse).select("class_id").distinct().count()
    )
    assert (
        len(_files(warehouse, "exports", "copilot_queue", "class=*")) == class_count > 1
    )


def test_repeatedly_resumed_build_matches_uninterrupted_build(
    spark, awkward_dir, tmp_path, now
):
    def run_build(name):
        return full_run.build_warehouse(spark, awkward_dir, str(tmp_path / name), now)

    def read_tables(name):
        return collect_table_contents(
            Warehouse.open(spark, str(tmp_path / name)), WAREHOUSE_TABLES
        )

    metrics = run_build("unbroken")
    failure_points = [
        ("categories", False),
        ("raw_inquiry_snapshots", True),
        ("articles", True),
        ("promotion_totals", False),
        ("agent_category_scores", False),
        ("example_tickets", False),
    ]
    for folder, finished in failure_points:
        with stopping_at(folder, finished=finished):
            run_build("resumed")
    assert run_build("resumed")["export_warehouse"] == metrics["export_warehouse"]
    assert read_tables("resumed") == read_tables("unbroken")
    assert run_build("unbroken") == metrics
    assert (
        spark.sql("SELECT * FROM overall_score_rollup").count()
        == metrics["store_overall_rollup"]["agents"]
    )

    with pytest.raises(FileExistsError, match="in use"):
        full_run.build_warehouse(
            spark, awkward_dir, str(tmp_path / "resumed"), now.replace(day=2)
        )
    assert read_tables("resumed") == read_tables("unbroken")


def test_build_fails_when_inputs_are_missing(spark, tmp_path, now):
    with pytest.raises(FileNotFoundError, match="corpus"):
        full_run.build_warehouse(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "warehouse"), now
        )
