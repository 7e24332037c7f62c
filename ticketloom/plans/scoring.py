"""Jobs that write agent-category scores, and the SQL views over them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ticketloom.operators import scoring
from ticketloom.plans.job import Metrics, job
from ticketloom.plans.labelling import labelled_tickets
from ticketloom.sources.tables import (
    CATEGORIES,
    JUDGMENTS,
    SCORES,
    WAREHOUSE_TABLES,
    Table,
    TableFolder,
)
from ticketloom.sources.warehouse import Warehouse


def _compute_current_cells(warehouse: Warehouse) -> DataFrame:
    return scoring.score_cells(
        labelled_tickets(warehouse).dropna(subset="category_id"), warehouse[JUDGMENTS]
    )


@job
def score_agents_by_category(warehouse: Warehouse) -> Metrics:
    """Overwrite all agent-category scores, and report each agent's coverage and critical failures."""
    cells = warehouse.replace(SCORES, _compute_current_cells(warehouse))
    coverage = warehouse.write_report(
        "agent_coverage", scoring.agent_coverage(cells.rows)
    )
    return {"cells": cells.count, "agents": coverage.count}


@job
def upsert_agent_scores(warehouse: Warehouse) -> Metrics:
    """Upsert scores for agent-category pairs that currently have tickets, even if the new accuracy is null."""
    return {"cells": warehouse.upsert(SCORES, _compute_current_cells(warehouse)).count}


@job
def store_class_rollup(warehouse: Warehouse) -> Metrics:
    """Write this run's class scores to the ``class_score_rollup`` report."""
    rollup = scoring.compute_class_rollup(warehouse[SCORES], warehouse[CATEGORIES])
    return {"class_scores": warehouse.write_report("class_score_rollup", rollup).count}


@job
def store_overall_rollup(warehouse: Warehouse) -> Metrics:
    """Keep the overall scores of this run, with ticket volumes, as the ``overall_score_rollup`` report."""
    standings = scoring.compute_agent_standings(
        warehouse[SCORES], warehouse[CATEGORIES]
    ).orderBy("agent_id")
    return {"agents": warehouse.write_report("overall_score_rollup", standings).count}


def register_views(
    store: Warehouse | TableFolder, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> dict[str, DataFrame]:
    """Register the current state of ``tables`` and both score rollups as temp views, and return them by name."""
    views = {table.name: store[table] for table in tables}
    views["class_score_rollup"] = scoring.compute_class_rollup(
        store[SCORES], store[CATEGORIES]
    )
    views["overall_score_rollup"] = scoring.compute_overall_rollup(
        views["class_score_rollup"]
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
