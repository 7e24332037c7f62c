"""Warehouse maintenance jobs: constraint audits, file compaction and staging growth monitoring."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticketloom.functions.times import timestamp_ntz_literal
from ticketloom.operators import constraints, sketches
from ticketloom.plans.assistant import MODEL_ANSWERS
from ticketloom.plans.intake import INGESTIBLE_TABLES
from ticketloom.plans.job import Metrics, job
from ticketloom.scratch import observe_metrics
from ticketloom.sources.tables import QUARANTINE, SNAPSHOTS, WAREHOUSE_TABLES, Table
from ticketloom.sources.warehouse import Warehouse
from ticketloom.streaming import articles, monitors, tickets
from ticketloom.streaming.runner import get_checkpoint_record

DAILY_SUMMARIES = Table(
    "daily_summaries",
    "capture_day date, snapshots bigint, ticket_sketch binary, client_sketch binary",
    key=("capture_day",),
)

# All tables that are written incrementally.
GROWING_TABLES = (
    *WAREHOUSE_TABLES,
    *INGESTIBLE_TABLES,
    QUARANTINE,
    MODEL_ANSWERS,
    DAILY_SUMMARIES,
    tickets.LATEST_SNAPSHOTS,
    articles.ARTICLE_STATE,
    articles.ARTICLE_VERSIONS,
    monitors.TICKET_HOURS,
    monitors.HOURLY_INFLATION,
    monitors.PAIRING_ROWS,
    monitors.CELL_VOLUMES,
    monitors.CLIENT_CATEGORY_COUNTS,
    monitors.LIVE_PROFILES,
    monitors.JUDGED_ACCURACIES,
)


@job
def audit_constraints(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> Metrics:
    """Write the keys that violate a declared constraint to the ``constraint_breaches`` report."""
    violations = constraints.find_violations(
        {table: warehouse[table] for table in tables}
    )
    violations, observation = observe_metrics(
        violations, violations=F.sum("violations")
    )
    warehouse.write_report("constraint_breaches", violations)
    return {"violations": observation.get["violations"] or 0}


@job
def compact_tables(
    warehouse: Warehouse, tables: Sequence[Table] = GROWING_TABLES, max_writes: int = 10
) -> Metrics:
    """Compact tables that streams or daily loads have fragmented across more than ``max_writes`` writes."""
    fragmented_tables = [
        table
        for table in tables
        if len(warehouse.folder("tables", table.name).live()) > max_writes
    ]
    for table in fragmented_tables:
        warehouse.compact(table)
    return {
        "compacted": len(fragmented_tables),
        "superseded_folders": len(warehouse.superseded()),
    }


@job
def reset_stream(warehouse: Warehouse, stream: str) -> Metrics:
    """Allow a stream whose checkpoint was lost to restart with a new one.

    The stream will treat every source file as new, so first point it at a directory of unprocessed files only.
    """
    get_checkpoint_record(warehouse, stream).write_json({})
    return {}


@job
def summarize_staging(warehouse: Warehouse, since: date | None = None) -> Metrics:
    """Store sketches per capture day for estimating distinct counts over any set of days.

    If ``since`` is set, earlier days keep their existing summaries and are not rescanned.
    """
    staged = warehouse[SNAPSHOTS]
    if since is None:
        return {
            "days": warehouse.replace(
                DAILY_SUMMARIES, sketches.daily_summaries(staged)
            ).count
        }
    recent_snapshots = staged.filter(
        col("captured_at") >= timestamp_ntz_literal(datetime.combine(since, time.min))
    )
    return {
        "days": warehouse.upsert(
            DAILY_SUMMARIES, sketches.daily_summaries(recent_snapshots)
        ).count
    }
