import json
import os
import shutil

import pytest

from ticketloom.cli import JOBS, main
from ticketloom.plans.reports import REPORTS


def test_list_describes_jobs_streams_and_queries(capsys):
    main(["list"])
    names = {line.partition(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"job load_inquiries", "stream ticket_intake", "query top_clients"} <= names


def test_jobs_streams_and_sql_share_a_warehouse(spark, awkward_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    batch_path = os.path.join(awkward_dir, "incoming_tickets.parquet")
    (tmp_path / "inbox").mkdir()
    shutil.copy(batch_path, tmp_path / "inbox")
    main(["stream", "ticket_intake", str(tmp_path / "inbox"), *warehouse_args])
    main(["job", "append_snapshot_batch", "--delivery", batch_path, *warehouse_args])
    metrics = json.loads(capsys.readouterr().out)
    main(
        [
            "sql",
            "SELECT count(*) AS n FROM raw_inquiry_snapshots",
            "--output",
            str(tmp_path / "count"),
            *warehouse_args,
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "count")).first().n
        == metrics["snapshots"]
        > metrics["appended"]
        > 0
    )


def test_each_input_file_is_ingested_exactly_once(spark, awkward_dir, tmp_path, capsys):
    path = os.path.join(awkward_dir, "judgments.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("first", "second"):
        shutil.copy(path, inbox / f"{name}.parquet")
        for expected in (spark.read.parquet(path).count(), 0):
            main(
                [
                    "job",
                    "receive_input",
                    "--table",
                    "judgments",
                    "--path",
                    str(inbox),
                    "--warehouse",
                    str(tmp_path),
                ]
            )
            assert json.loads(capsys.readouterr().out) == {"received": expected}


def test_set_option_overrides_job_parameters(spark, awkward_dir, tmp_path, capsys):
    def run_job(*args):
        main(
            [
                "job",
                *args,
                "--input",
                awkward_dir,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        return json.loads(capsys.readouterr().out)

    assert run_job("summarize_staging", "--set", "since", "2026-08-01") == {"days": 1}
    assert (
        run_job(
            "compact_tables",
            "--set",
            "tables",
            "daily_summaries",
            "--set",
            "max_writes",
            "0",
        )["compacted"]
        == 1
    )
    (tmp_path / "new.json").write_text(
        '{"category_id": "unused", "title": "T", "body": "B", "source": "internal"}'
    )
    assert (
        run_job(
            "import_curated_articles", "--set", "curated", str(tmp_path / "new.json")
        )["changed"]
        == 1
    )
    with pytest.raises(SystemExit, match="no parameter until"):
        run_job("summarize_staging", "--set", "until", "2026-08-01")


def test_model_header_is_read_from_environment(spark, tmp_path, monkeypatch, capsys):
    def show(model, parallel_calls: int | None = None):
        return {**model.headers, "calls": parallel_calls}

    # The URL and API key are dummy values.
    monkeypatch.setenv("MODEL_KEY", "Bearer made-up")
    monkeypatch.setitem(JOBS, "show", show)
    model_args = [
        "--model",
        "https://models.example/",
        "small",
        "--model-header",
        "Authorization",
        "MODEL_KEY",
    ]
    main(
        [
            "job",
            "show",
            *model_args,
            "--set",
            "parallel_calls",
            "3",
            "--warehouse",
            str(tmp_path),
        ]
    )
    assert json.loads(capsys.readouterr().out) == {
        "Authorization": "Bearer made-up",
        "calls": 3,
    }


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_without_modifying_warehouse_tables(
    spark, awkward_dir, tmp_path, name, capsys
):
    main(["report", name, "--input", awkward_dir, "--warehouse", str(tmp_path)])
    assert "+--" in capsys.readouterr().out
    assert (tmp_path / "reports" / name).is_dir() and not (tmp_path / "tables").exists()


def test_query_prints_result_rows(spark, awkward_dir, capsys):
    main(["query", "backlog_digest", "--input", awkward_dir])
    assert "formal_claim" in capsys.readouterr().out


def test_job_reports_missing_required_argument(spark, tmp_path):
    with pytest.raises(SystemExit, match="delivery"):
        main(["job", "append_snapshot_batch", "--warehouse", str(tmp_path)])
