"""Check that table writes are atomic and that scratch paths follow the session config."""

import os
from dataclasses import replace
from unittest import mock

import pytest

from tests.helpers import create_df, stopping_at, to_sorted_tuples
from ticketloom.operators.keyed import merge
from ticketloom.plans.monitoring import compact_tables
from ticketloom.scratch import new_scratch_path
from ticketloom.sources import files
from ticketloom.sources.tables import QUARANTINE, Table, TableFolder
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming.articles import ARTICLE_VERSIONS
from ticketloom.streaming.monitors import TICKET_HOURS

NOTES = Table(
    "notes", "id int, title string, body string", key=("id",), required=("title",)
)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, NOTES, rows)


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of({NOTES: [(1, "base", "text")]})


def test_append_with_token_is_idempotent_after_compaction(warehouse, notes):
    assert warehouse.append(NOTES, notes((2, "new")), token="monday").count == 1
    warehouse.compact(NOTES)
    retry_result = warehouse.append(NOTES, notes((3, "other")), token="monday")
    assert (retry_result.count, to_sorted_tuples(retry_result.rows)) == (
        0,
        [(2, "new", None)],
    )
    assert to_sorted_tuples(warehouse[NOTES]) == [(1, "base", "text"), (2, "new", None)]


def test_insert_missing_keeps_existing_rows_and_upsert_overwrites_them(
    warehouse, notes
):
    warehouse.insert_missing(NOTES, notes((1, "ignored"), (2, "inserted")))
    warehouse.upsert(NOTES, notes((1, "first"), (3, "first")))
    warehouse.insert_missing(NOTES, notes((3, "ignored"), (4, "inserted")))
    warehouse.upsert(NOTES, notes((1, "again")))
    assert to_sorted_tuples(warehouse[NOTES]) == [
        (1, "again", None),
        (2, "inserted", None),
        (3, "first", None),
        (4, "inserted", None),
    ]
    assert to_sorted_tuples(warehouse.base[NOTES]) == [(1, "base", "text")]


def test_upserts_are_merged_without_rewriting_table_or_deleting_files(warehouse, notes):
    warehouse = replace(warehouse, writes_per_merge=2)
    for title in "abc":
        warehouse.upsert(NOTES, notes((2, title)))
    merged_commit, _ = warehouse.folder("tables", "notes").live()
    assert to_sorted_tuples(warehouse.spark.read.parquet(merged_commit.path)) == [
        (2, "b", None)
    ]
    assert to_sorted_tuples(warehouse[NOTES]) == [(1, "base", "text"), (2, "c", None)]
    assert [
        os.path.isdir(path.removeprefix("file:")) for path in warehouse.superseded()
    ] == [True, True]


def test_multilevel_merges_preserve_rows_and_tokens(warehouse, notes):
    warehouse = replace(warehouse, writes_per_merge=2)
    expected = {1: (1, "base", "text")}
    for step, note_id in enumerate([2, 3, 2, 4, 1, 5, 6, 3, 7, 7]):
        write = warehouse.upsert if note_id in expected else warehouse.append
        expected[note_id] = (note_id, str(step), None)
        write(NOTES, notes(expected[note_id]), token=str(step))
    assert warehouse.append(NOTES, notes((9, "again")), token="0").count == 0
    assert to_sorted_tuples(warehouse[NOTES]) == sorted(expected.values())
    assert len(warehouse.folder("tables", "notes").live()) == 3


def test_commit_listing_stays_bounded_as_history_grows(warehouse, notes):
    def count_listed_commits(token):
        listed_paths = []
        original_matching = files.matching

        def record_matches(*args):
            listed_paths.extend(matches := original_matching(*args))
            return matches

        with mock.patch.object(files, "matching", record_matches):
            warehouse.append(
                NOTES, warehouse[NOTES].unionByName(notes((2, "new"))), token
            )
        return sum(path.endswith("_SUCCESS") for path in listed_paths)

    warehouse.truncate(NOTES)
    baseline_count = count_listed_commits("early")
    for _ in range(99):
        warehouse.truncate(NOTES)
    assert count_listed_commits("late") <= 2 * baseline_count < 20


def test_folder_without_pages_raises_instead_of_reading_as_empty(warehouse):
    files.create(
        warehouse.spark,
        f"{warehouse.root}/tables/notes/0000000001-append-none-0/_SUCCESS",
    )
    with pytest.raises(ValueError, match="no pages"):
        warehouse[NOTES]


def test_stream_tables_are_compacted_by_default(warehouse):
    for table in (QUARANTINE, TICKET_HOURS, ARTICLE_VERSIONS):
        warehouse.append(table, table.empty(warehouse.spark))
    assert compact_tables(warehouse, max_writes=0)["compacted"] == 3


def test_only_fragmented_tables_are_compacted(warehouse, notes):
    for note_id in (2, 3):
        warehouse.append(NOTES, notes((note_id, "new")))
    assert compact_tables(warehouse, [NOTES], max_writes=2) == {
        "compacted": 0,
        "superseded_folders": 0,
    }
    assert compact_tables(warehouse, [NOTES], max_writes=1) == {
        "compacted": 1,
        "superseded_folders": 2,
    }
    assert warehouse[NOTES].count() == 3


def test_uncommitted_write_is_not_visible(warehouse, notes):
    original_df = warehouse[NOTES]
    with stopping_at("notes"):
        warehouse.replace(NOTES, notes((2, "lost")))
    assert to_sorted_tuples(warehouse[NOTES]) == [(1, "base", "text")]
    warehouse.replace(NOTES, notes((3, "kept")))
    assert to_sorted_tuples(warehouse[NOTES]) == [(3, "kept", None)]
    assert to_sorted_tuples(original_df) == [(1, "base", "text")]


def test_warehouse_persists_base_and_rejects_different_base(
    spark, warehouse, awkward_dir
):
    Warehouse.open(spark, warehouse.root, warehouse.base)
    assert to_sorted_tuples(Warehouse.open(spark, warehouse.root)[NOTES]) == [
        (1, "base", "text")
    ]
    with pytest.raises(ValueError, match="not started from"):
        Warehouse.open(spark, warehouse.root, TableFolder(spark, awkward_dir))


def test_truncate_hides_base_table_rows(warehouse):
    warehouse.truncate(NOTES)
    assert warehouse[NOTES].columns == NOTES.columns
    assert warehouse[NOTES].isEmpty()


def test_append_rejects_missing_required_column(warehouse, notes):
    with pytest.raises(ValueError, match="title"):
        warehouse.append(NOTES, notes((2, "x")).drop("title"))


def test_merge_updates_only_listed_columns_including_nulls(notes):
    merged = merge(
        notes((1, "old", "old"), (2, "old", "old")),
        notes((2, "new"), (3, "new")),
        ["id"],
        ["body"],
    )
    assert to_sorted_tuples(merged) == [
        (1, "old", "old", "kept"),
        (2, "old", None, "updated"),
        (3, "new", None, "inserted"),
    ]


def _make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(_make_session("yarn", "hdfs:///shared"), "rows").startswith(
        "hdfs:///shared/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(_make_session(master, None), "rows")
