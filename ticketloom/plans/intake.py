"""Ingestion jobs: load CSV files into tables, deliveries into staging, and staging into the inquiries table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ticketloom import policy
from ticketloom.operators import corpus, snapshots
from ticketloom.operators.keyed import find_new_rows
from ticketloom.operators.labels import backlog
from ticketloom.plans.job import Metrics, job
from ticketloom.scratch import materialize, materialize_with_metrics, observe_metrics
from ticketloom.session import run_concurrently
from ticketloom.sources.csv_files import MALFORMED_COLUMN, read_csv, read_numbered_csv
from ticketloom.sources.inbox import read_new_batches
from ticketloom.sources.tables import (
    ANSWER_PAIRS,
    ARTICLE_EVENTS,
    CATEGORIES,
    CLASSIFICATIONS,
    CLEAN_CORPUS,
    CORPUS,
    CORPUS_TICKETS,
    INCOMING_TICKETS,
    INQUIRIES,
    JUDGMENTS,
    PROMPT_TEMPLATES,
    QUARANTINE,
    ROSTER,
    SCORES,
    SNAPSHOTS,
    Table,
)
from ticketloom.sources.warehouse import Warehouse, WriteResult

CORPUS_FILE = Table(
    "corpus_file", "instruction string, response string, intent string, category string"
)

# Input tables that are loaded as is.
INGESTIBLE_TABLES = (JUDGMENTS, ARTICLE_EVENTS, ANSWER_PAIRS, PROMPT_TEMPLATES, ROSTER)


def _load_csv_records(
    warehouse: Warehouse, table: Table, records: DataFrame, report_name: str
) -> Metrics:
    """Overwrite a table with the well-formed CSV records and report the malformed ones by key."""
    is_malformed = col(MALFORMED_COLUMN).isNotNull()
    table_result, report_result = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(table, records.filter(~is_malformed)),
        lambda: warehouse.write_report(
            report_name,
            records.filter(is_malformed).select(*table.key, MALFORMED_COLUMN),
        ),
    )
    return {"records": table_result.count, "malformed": report_result.count}


@job
def land_corpus_csv(warehouse: Warehouse, path: str) -> Metrics:
    """Load the source CSV files into the corpus table, storing each record's position as ``row_pos``.

    The taxonomy and articles depend on record order, which is only available from the source files.
    Malformed records keep their positions and are written to the ``malformed_corpus_records`` report.
    """
    records = read_numbered_csv(warehouse.spark, path, CORPUS_FILE).withColumnRenamed(
        "record_no", "row_pos"
    )
    return _load_csv_records(warehouse, CORPUS, records, "malformed_corpus_records")


@job
def import_scores(warehouse: Warehouse, path: str) -> Metrics:
    """Overwrite the scores table from a CSV export, reporting malformed records in ``malformed_score_records``."""
    return _load_csv_records(
        warehouse,
        SCORES,
        materialize(read_csv(warehouse.spark, path, SCORES)),
        "malformed_score_records",
    )


@job
def receive_input(warehouse: Warehouse, table: Table, path: str) -> Metrics:
    """Idempotently load Parquet files of judgments, edit events, answer pairs, templates or agents."""
    if table not in INGESTIBLE_TABLES:
        raise ValueError(
            f"Rows for {table.name} must come in through the job that checks them."
        )
    write = warehouse.upsert if table.key else warehouse.append
    return {
        "received": sum(
            write(table, batch, token).count
            for batch, token in read_new_batches(warehouse, path, table)
        )
    }


@job
def screen_corpus(warehouse: Warehouse) -> Metrics:
    """Write the records that pass the profanity filter to the ``clean_corpus`` table."""
    records = warehouse[CORPUS]
    result = warehouse.replace(CLEAN_CORPUS, corpus.drop_profane(records))
    return {"kept": result.count, "dropped": records.count() - result.count}


@job
def stage_corpus_tickets(
    warehouse: Warehouse, per_intent: int = 200, seed: int = 7
) -> Metrics:
    """Overwrite the staged corpus tickets with a deterministic sample of clean records, stratified by intent."""
    records = warehouse[CORPUS]
    # Sampling only needs row positions; the text is joined back afterwards for just the sampled records.
    candidates, candidate_metrics = materialize_with_metrics(
        corpus.filter_ticket_candidates(records).select("row_pos", "intent")
    )
    sampled = corpus.sample_per_intent(candidates, per_intent, seed)
    sampled_with_ids = materialize(
        corpus.assign_ticket_ids(sampled, drawn_from=candidates)
    )
    tickets = sampled_with_ids.join(records.select("row_pos", "instruction"), "row_pos")
    staged = warehouse.replace(
        CORPUS_TICKETS,
        tickets.withColumnsRenamed(
            {"intent": "category_hint", "instruction": "topic_text"}
        ),
    )
    input_count = records.count()
    return {
        "read": input_count,
        "dropped": input_count - candidate_metrics["rows"],
        "staged": staged.count,
    }


def _get_max_snapshot_id(warehouse: Warehouse) -> int:
    """Return the maximum snapshot ID. IDs increase across writes, so a full scan runs only if the last one is empty."""
    if (max_id := warehouse.measured(SNAPSHOTS).get("highest_id")) is not None:
        return max_id
    for staged in (warehouse.last_written(SNAPSHOTS), warehouse[SNAPSHOTS]):
        if (max_id := staged.agg(F.max("snapshot_id")).first()[0]) is not None:
            return max_id
    return 0


def stage_delivery(
    warehouse: Warehouse, accepted: DataFrame, rejected: DataFrame, delivery_id: str
) -> list[WriteResult]:
    """Append accepted rows to staging and rejected rows to quarantine, each at most once per ``delivery_id``."""
    accepted_with_ids = snapshots.with_snapshot_ids(
        accepted, _get_max_snapshot_id(warehouse)
    )
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(SNAPSHOTS, accepted_with_ids, token=delivery_id),
        lambda: warehouse.append(QUARANTINE, rejected, token=delivery_id),
    )


@job
def append_snapshot_batch(
    warehouse: Warehouse, delivery: DataFrame, delivery_id: str, run_time: datetime
) -> Metrics:
    """Append a delivery to staging without deduplicating, and quarantine rows missing a required field."""
    accepted, rejected = snapshots.split_delivery(
        delivery, snapshots.missing_field_reason(), run_time
    )
    staged, quarantined = stage_delivery(
        warehouse, accepted, rejected, f"deliveries/{delivery_id}"
    )
    totals = snapshots.compute_inflation(warehouse[SNAPSHOTS]).first()
    return {
        "appended": staged.count,
        "quarantined": quarantined.count,
        "snapshots": totals.snapshots,
        "tickets": totals.tickets,
    }


@job
def stage_new_files(
    warehouse: Warehouse, path: str, run_time: datetime, uncategorized: bool = False
) -> Metrics:
    """Stage incoming tickets from the Parquet files at ``path`` that have not been processed yet.

    Each batch is loaded by :func:`append_snapshot_batch`, or by :func:`load_uncategorized_backlog`
    if ``uncategorized`` is set.
    """
    stage_batch = load_uncategorized_backlog if uncategorized else append_snapshot_batch
    metrics = {"appended": 0, "quarantined": 0}
    for batch, token in read_new_batches(warehouse, path, INCOMING_TICKETS):
        batch_metrics = stage_batch(warehouse, batch, token, run_time)
        additive_keys = batch_metrics.keys() & {"appended", "quarantined", "inserted"}
        metrics = batch_metrics | {
            key: metrics.get(key, 0) + batch_metrics[key] for key in additive_keys
        }
    return metrics


@job
def load_inquiries(warehouse: Warehouse, staged: DataFrame | None = None) -> Metrics:
    """Insert each new staged ticket from its latest snapshot. Existing tickets are never updated.

    ``staged`` restricts the job to a subset of snapshots, such as one delivery; it defaults to all of staging.
    Deduplication reads only IDs and timestamps, and the text is then fetched for the selected snapshots.
    """
    table_stats = warehouse.measured(SNAPSHOTS) if staged is None else {}
    staged = warehouse[SNAPSHOTS] if staged is None else staged
    snapshot_keys, scan_observation = observe_metrics(
        staged.select("inquiry_id", "captured_at", "snapshot_id"),
        highest=F.max("snapshot_id"),
    )
    latest_ids = snapshots.get_latest_snapshot_ids(snapshot_keys)
    latest_ids, dedup_observation = observe_metrics(
        latest_ids, snapshots=F.sum("snapshots"), most_per_ticket=F.max("snapshots")
    )
    new_ids = find_new_rows(latest_ids, warehouse[INQUIRIES], INQUIRIES.key).select(
        "snapshot_id"
    )
    new_ids, id_metrics = materialize_with_metrics(new_ids, lowest=F.min("snapshot_id"))
    if dedup_observation.get["rows"]:
        table_stats.update(
            most_per_ticket=dedup_observation.get["most_per_ticket"],
            highest_id=scan_observation.get["highest"],
        )
    new_snapshots = snapshots.get_snapshots_by_id(staged, new_ids, id_metrics["lowest"])
    inserted = warehouse.append(INQUIRIES, snapshots.as_inquiries(new_snapshots))
    return {
        "snapshots": dedup_observation.get["snapshots"] or 0,
        "tickets": dedup_observation.get["rows"],
        "inserted": inserted.count,
    }


@job
def load_uncategorized_backlog(
    warehouse: Warehouse, delivery: DataFrame, delivery_id: str, run_time: datetime
) -> Metrics:
    """Stage a delivery as uncategorized and insert each new ticket from its earliest snapshot."""
    accepted, rejected = snapshots.split_delivery(
        delivery, snapshots.intake_rejection_reason(), run_time
    )
    accepted = accepted.withColumn("category_hint", lit(policy.UNCATEGORIZED))
    staged, quarantined = stage_delivery(
        warehouse, accepted, rejected, f"deliveries/{delivery_id}"
    )
    inserted = warehouse.insert_missing(
        INQUIRIES, snapshots.as_inquiries(snapshots.get_earliest_snapshots(staged.rows))
    )
    return {
        "appended": staged.count,
        "quarantined": quarantined.count,
        "inserted": inserted.count,
        "backlog": backlog(warehouse[INQUIRIES], warehouse[CLASSIFICATIONS]).count(),
    }


@job
def replay_daily_loads(warehouse: Warehouse) -> Metrics:
    """Rebuild tickets and labels by simulating daily loads from staging, overwriting both tables.

    The ``replayed_loads`` report combines both, along with the late-arriving snapshots that were ignored.
    """
    replayed = snapshots.simulate_daily_loads(
        warehouse[SNAPSHOTS], warehouse[CATEGORIES]
    )
    replayed = warehouse.write_report("replayed_loads", replayed).rows
    labels = replayed.filter(col("category_id").isNotNull()).withColumnRenamed(
        "classified_on", "classified_at"
    )
    warehouse.truncate(CLASSIFICATIONS)
    tickets_result = warehouse.replace(INQUIRIES, replayed)
    return {
        "tickets": tickets_result.count,
        "labels": warehouse.replace(CLASSIFICATIONS, labels).count,
    }
