"""A warehouse build compresses its output in formats that standard tools can read."""

import csv
import gzip
import json

import pyarrow.parquet as pq

from ticketloom.plans.full_run import build_warehouse


def test_build_compresses_tables_exports_and_documents(
    spark, awkward_dir, tmp_path, now
):
    def count_records(subdir, parse):
        records = []
        for part_file in (tmp_path / "built" / subdir).rglob("part-*"):
            with gzip.open(part_file, "rt", encoding="utf-8", newline="") as file:
                records += parse(file)
        return len(records)

    metrics = build_warehouse(spark, awkward_dir, str(tmp_path / "built"), now)
    export_counts = metrics["export_warehouse"]
    assert {
        name: count_records(f"exports/{name}", csv.DictReader) for name in export_counts
    } == export_counts
    scorecard_count = count_records(
        "documents/agent_scorecards", lambda file: map(json.loads, file)
    )
    assert scorecard_count == metrics["build_agent_scorecards"]["scorecards"] > 0
    footers = [
        pq.read_metadata(part_file)
        for part_file in (tmp_path / "built" / "tables").rglob("part-*")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
