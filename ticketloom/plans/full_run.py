"""End-to-end pipelines: the initial warehouse build and incremental updates for later deliveries."""

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from ticketloom.plans import (
    exports,
    intake,
    knowledge,
    labelling,
    monitoring,
    profiles,
    publishing,
    scoring,
    taxonomy,
)
from ticketloom.plans.job import Metrics
from ticketloom.session import run_concurrently
from ticketloom.sources import files
from ticketloom.sources.tables import (
    CORPUS,
    INCOMING_TICKETS,
    INPUT_TABLES,
    JUDGMENTS,
    PROMPT_TEMPLATES,
    ROSTER,
    SNAPSHOTS,
    WAREHOUSE_TABLES,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse

REQUIRED_INPUTS = (CORPUS, SNAPSHOTS, INCOMING_TICKETS, JUDGMENTS, ROSTER)

# Compress output by default, since every run exports the full history and earlier exports are retained.
COMPRESSION = "gzip"


class ConstraintsBroken(RuntimeError):
    """Raised when the written tables violate a primary key, not-null or foreign key constraint."""


def create_tables(warehouse: Warehouse) -> Metrics:
    """Create any missing warehouse tables as empty tables."""
    missing_tables = [table for table in WAREHOUSE_TABLES if not warehouse.has(table)]
    for table in missing_tables:
        warehouse.truncate(table)
    return {"created": len(missing_tables)}


def check_tables(warehouse: Warehouse) -> Metrics:
    """Fail the run before anything is exported if a constraint is violated."""
    metrics = monitoring.audit_constraints(warehouse)
    if metrics["violations"]:
        report_path = warehouse.folder("reports", "constraint_breaches").newest()
        raise ConstraintsBroken(
            f"{metrics['violations']} rows break a constraint; their keys are in {report_path}."
        )
    return metrics


@dataclass(frozen=True)
class _PipelineRun:
    """Job runner for one pipeline run. Completed jobs save their metrics under ``runs/`` and are skipped on resume."""

    warehouse: Warehouse
    run_time: datetime
    kind: str
    figures: dict[str, Metrics] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"runs/{self.run_time:%Y%m%dT%H%M%S.%f}-{self.kind}"

    def once(
        self, job: Callable[..., Metrics], *args: object, **kwargs: object
    ) -> None:
        job_log = self.warehouse.folder(self.name, job.__name__)
        if not job_log.last():
            job_log.write_json(job(self.warehouse, *args, **kwargs))
        self.figures[job.__name__] = job_log.read_json()

    def together(self, *jobs: Callable[..., Metrics], **kwargs: object) -> None:
        run_concurrently(
            self.warehouse.spark, *[partial(self.once, job, **kwargs) for job in jobs]
        )

    def score_and_profile(self) -> None:
        self.once(labelling.promote_backlog_categories, self.run_time, keep_join=True)
        self.once(labelling.join_tickets_to_labels)
        self.together(
            scoring.score_agents_by_category, profiles.refresh_client_profiles
        )


def check_ready_to_build(warehouse: Warehouse) -> Metrics:
    """Fail if a required input is missing, or if tables already exist, since the build would truncate some of them."""
    if missing_inputs := [
        table.name for table in REQUIRED_INPUTS if not warehouse.has(table)
    ]:
        raise FileNotFoundError(f"The run lacks its inputs {missing_inputs}.")
    has_existing_tables = any(
        warehouse.has(table) for table in WAREHOUSE_TABLES if table is not SNAPSHOTS
    )
    if has_existing_tables or files.exists(
        warehouse.spark, os.path.join(warehouse.root, "tables")
    ):
        raise FileExistsError(
            f"{warehouse.root} is in use. Update it, or repeat the run time of a stopped build."
        )
    return {}


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    compression: str = COMPRESSION,
) -> dict[str, Metrics]:
    """Build a warehouse in an unused directory and return each job's metrics.

    Only the input tables and staged snapshots are read from ``input_dir``. Rerunning with the same
    ``run_time`` resumes from the interrupted job. Jobs that share no tables run concurrently.
    Set ``compression`` to ``none`` to write uncompressed exports and documents.
    """
    inputs = TableFolder(
        spark,
        input_dir,
        only=[table.name for table in (*INPUT_TABLES, PROMPT_TEMPLATES, SNAPSHOTS)],
    )
    run = _PipelineRun(Warehouse.open(spark, warehouse_dir, inputs), run_time, "build")

    def write_articles() -> None:
        run.once(taxonomy.route_category_prompts)
        run.once(knowledge.create_article_slots, run_time)
        run.once(knowledge.fill_article_bodies, run_time)

    def label_tickets() -> None:
        run.once(labelling.classify_new_inquiries, run_time)
        run.once(
            intake.stage_new_files,
            inputs.location(INCOMING_TICKETS),
            run_time,
            uncategorized=True,
        )

    run.once(check_ready_to_build)
    run.once(create_tables)
    run.together(taxonomy.seed_taxonomy, intake.load_inquiries)
    run_concurrently(spark, write_articles, label_tickets)
    run.score_and_profile()
    run.together(scoring.store_class_rollup, scoring.store_overall_rollup, check_tables)
    export_jobs = (
        exports.export_warehouse,
        publishing.build_class_tree,
        publishing.build_agent_scorecards,
    )
    run.together(*export_jobs, compression=compression)
    scoring.register_views(run.warehouse)
    return run.figures


def update_warehouse(
    spark: SparkSession,
    delivery: str,
    warehouse_dir: str,
    run_time: datetime,
    compression: str = COMPRESSION,
) -> dict[str, Metrics]:
    """Load the new files at ``delivery`` into an existing warehouse, export it, and return each job's metrics.

    Existing tickets, labels and articles are never modified. Rerunning with the same ``run_time`` resumes
    from the interrupted job. Set ``compression`` to ``none`` to write uncompressed exports.
    """
    if not files.exists(spark, warehouse_dir):
        raise FileNotFoundError(f"There is no warehouse at {warehouse_dir}.")
    run = _PipelineRun(Warehouse.open(spark, warehouse_dir), run_time, "update")

    def backfill_routes_and_articles() -> None:
        run.once(taxonomy.route_category_prompts)
        run.once(knowledge.create_article_slots, run_time)

    def ingest_tickets() -> None:
        run.once(intake.stage_new_files, delivery, run_time)
        run.once(intake.load_inquiries)
        run.once(labelling.classify_new_inquiries, run_time)

    run_concurrently(spark, backfill_routes_and_articles, ingest_tickets)
    run.score_and_profile()
    run.once(exports.export_warehouse, compression)
    return run.figures
