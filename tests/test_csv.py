"""CSV import and export, checked against Python's csv module. The malformed records are synthetic test data."""

import csv
import gzip
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import upper

from tests.helpers import connect_duckdb, settings, to_sorted_tuples
from ticketloom.plans import exports, intake
from ticketloom.queries.exports import EXAMPLES_EXPORT_SQL
from ticketloom.sources.csv_files import csv_writer
from ticketloom.sources.tables import CORPUS, SCORES

CORPUS_HEADER = "instruction,response,intent,category"
SCORES_HEADER = "agent_id,category_id,accuracy_pct,n,autofail"
EDGE_CASE_FIELDS = [
    "a\rb",
    "a\r\nb",
    "\n\n",
    " a\t",
    '"',
    '""',
    'a,"\n',
    "a\\",
    '\\"',
    "#x",
    "NULL",
    "",
    "\x00",
    "\ufeff",
    "é🙂",
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\r\n", "\n"]])
def test_corpus_import_preserves_exact_content_and_file_order(
    warehouse, inbox, line_ends
):
    records = [
        (field, "x" * 30_000, str(i), field) for i, field in enumerate(EDGE_CASE_FIELDS)
    ]
    records += [("", "", "", ""), tuple(CORPUS_HEADER.split(","))]
    records_by_file = {
        "c[1].csv": records[9:],
        "b.csv": [],
        "a.csv": records[:2],
        "aa.csv": records[2:9],
    }
    for (name, file_records), line_end in zip(records_by_file.items(), line_ends * 4):
        with open(inbox / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [CORPUS_HEADER.split(","), *file_records]
            )
    assert intake.land_corpus_csv(warehouse, str(inbox)) == {
        "records": len(records),
        "malformed": 0,
    }
    assert to_sorted_tuples(warehouse[CORPUS]) == [
        (row_number, *(field or None for field in record))
        for row_number, record in enumerate(records, 1)
    ]


def test_malformed_records_are_reported_with_their_position(warehouse, inbox):
    (inbox / "a.csv.gz").write_bytes(
        gzip.compress(f"{CORPUS_HEADER}\nq,a\nq,a,i,C\nq,a,i,C,extra\n".encode())
    )
    assert intake.land_corpus_csv(warehouse, str(inbox)) == {
        "records": 1,
        "malformed": 2,
    }
    assert to_sorted_tuples(warehouse[CORPUS]) == [(2, "q", "a", "i", "C")]
    assert to_sorted_tuples(warehouse.report("malformed_corpus_records")) == [
        (1, "q,a"),
        (3, "q,a,i,C,extra"),
    ]


@pytest.mark.parametrize("odd_file", ["a.csv", "c.csv"])
def test_rejects_file_with_mismatched_header(warehouse, inbox, odd_file):
    (inbox / "b.csv").write_text(f"{CORPUS_HEADER}\nq,a,i,C\n")
    (inbox / odd_file).write_text("response,instruction,intent,category\na,q,i,C\n")
    with pytest.raises(Exception, match="CSV header"):
        intake.land_corpus_csv(warehouse, str(inbox))
    assert not warehouse.folder("tables", CORPUS.name).commits()


def test_score_import_distinguishes_null_from_zero_and_reports_invalid_numbers(
    warehouse, inbox
):
    lines = ["a,c1,,1,True", "a,c2,0.0,2,t", ",c3,70.5,3,true", "b,c1,1,4,yes"]
    lines += ["b,c2,high,5,f", "b,c3,1,x,f", "b,c4,1,,f"]
    (inbox / "scores.csv").write_text("\n".join([SCORES_HEADER, *lines]))
    assert intake.import_scores(warehouse, str(inbox / "scores.csv")) == {
        "records": 4,
        "malformed": 3,
    }
    assert to_sorted_tuples(warehouse[SCORES]) == [
        ("", "c3", Decimal("70.5"), 3, True),
        ("a", "c1", None, 1, True),
        ("a", "c2", 0, 2, True),
        ("b", "c1", 1, 4, False),
    ]
    malformed_records = to_sorted_tuples(warehouse.report("malformed_score_records"))
    assert malformed_records == [
        ("b", "c2", "b,c2,high,5,f"),
        ("b", "c3", "b,c3,1,x,f"),
        ("b", "c4", "b,c4,1,,f"),
    ]


def _read_exported_records(warehouse, export):
    part_files = sorted(
        Path(exports.export_path(warehouse, export).removeprefix("file:")).glob("*.csv")
    )
    records = []
    for part_file in part_files:
        with open(part_file, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == export.layout.columns
        records += rows
    return part_files, records


def test_export_preserves_order_across_files_and_overwrites_previous_output(
    spark, warehouse, awkward_dir
):
    exports.write_export(warehouse, exports.EXAMPLES_EXPORT)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exports.write_export(warehouse, exports.EXAMPLES_EXPORT)
    part_files, records = _read_exported_records(warehouse, exports.EXAMPLES_EXPORT)
    expected = sorted(connect_duckdb(awkward_dir).sql(EXAMPLES_EXPORT_SQL).fetchall())
    assert len(part_files) > 1
    assert [tuple(record[:4]) for record in records] == [row[1:5] for row in expected]
    assert (
        to_sorted_tuples(
            exports.read_export(warehouse, exports.EXAMPLES_EXPORT, numbered=True)
        )
        == expected
    )


def test_scores_are_exported_with_empty_nulls_and_capitalised_booleans(warehouse_of):
    warehouse = warehouse_of(
        {SCORES: [("b", "c", Decimal(0), 2, False), ("a", "c", None, 1, True)]}
    )
    exports.write_export(warehouse, exports.SCORES_EXPORT)
    _, records = _read_exported_records(warehouse, exports.SCORES_EXPORT)
    assert records == [["a", "c", "", "1", "True"], ["b", "c", "0.0", "2", "False"]]


def test_round_trip_mismatch_fails_export_without_writing_manifest(warehouse):
    def lossy_writer(df):
        return csv_writer(df.withColumn(df.columns[0], upper(df.columns[0])))

    with mock.patch.object(exports, "csv_writer", lossy_writer), pytest.raises(
        exports.ExportMismatchError
    ):
        exports.export_warehouse(warehouse)
    assert not warehouse.folder("reports", "export_manifest").commits()
