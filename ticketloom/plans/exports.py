"""Write the five CSV exports and verify each against its source."""

import json
import os
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, xxhash64

from ticketloom.operators.ordering import sort_for_write
from ticketloom.plans.job import Metrics, job
from ticketloom.plans.labelling import labelled_tickets
from ticketloom.plans.profiles import current_profiles
from ticketloom.scratch import create_literal_table, observe_metrics
from ticketloom.session import run_concurrently
from ticketloom.sources import files
from ticketloom.sources.csv_files import (
    MALFORMED_COLUMN,
    OUTPUT_LINE_ENDING,
    csv_writer,
    read_header_line,
    read_csv,
    read_numbered_csv,
)
from ticketloom.sources.tables import (
    ARTICLES,
    CATEGORIES,
    CLASSIFICATIONS,
    CLIENT_PROFILES,
    SCORES,
    Table,
)
from ticketloom.sources.warehouse import Warehouse

# Manifest that external consumers read to find the current exports, relative to the warehouse root.
CURRENT_EXPORTS_PATH = "exports/current.json"


class Export(NamedTuple):
    """A CSV export's schema, source and sort order. A leading minus sorts a column in descending order."""

    layout: Table
    source: Callable[[Warehouse], DataFrame]
    order: tuple[str, ...] = ()


class ExportMismatchError(RuntimeError):
    """Raised when the rows read back from an export do not match the rows written."""


ARTICLES_EXPORT = Export(
    Table(
        "articles",
        "class_id string, class_name string, category_id string, category_name string, title string, body string",
        key=("category_id",),
        required=("class_id", "class_name", "category_name", "title", "body"),
    ),
    lambda warehouse: warehouse[ARTICLES].join(warehouse[CATEGORIES], "category_id"),
    order=("class_name", "category_name", "category_id"),
)
CLASSIFICATION_EXPORT = Export(
    Table(
        "classification",
        "inquiry_id string, category_id string",
        key=("inquiry_id",),
        required=("category_id",),
    ),
    lambda warehouse: warehouse[CLASSIFICATIONS],
    order=("inquiry_id",),
)
SCORES_EXPORT = Export(
    SCORES, lambda warehouse: warehouse[SCORES], order=("agent_id", "category_id")
)
PROFILES_EXPORT = Export(CLIENT_PROFILES, current_profiles)
EXAMPLES_EXPORT = Export(
    Table(
        "example_tickets",
        "inquiry_id string, category_id string, client_name string, topic_text string, agent_id string, "
        "opened_at timestamp_ntz",
        key=("inquiry_id",),
        required=("category_id", "client_name", "topic_text", "opened_at"),
    ),
    lambda warehouse: labelled_tickets(warehouse).dropna(subset="category_id"),
    order=("category_id", "-opened_at", "inquiry_id"),
)
EXPORTS = (
    ARTICLES_EXPORT,
    CLASSIFICATION_EXPORT,
    SCORES_EXPORT,
    PROFILES_EXPORT,
    EXAMPLES_EXPORT,
)


def _checksum(table: Table) -> Column:
    """Return an order-independent checksum aggregate. As in CSV, nulls and empty strings are equivalent."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in table.columns]
    return F.sum(xxhash64(*fields).cast("decimal(19,0)")).cast("string")


def write_export(
    warehouse: Warehouse, export: Export, compression: str = "none"
) -> dict:
    """Replace one export and return the ``rows`` count and ``checksum`` of the data written."""
    df = export.layout.conform(export.source(warehouse))
    if export.order:
        df = sort_for_write(
            df, [desc(name[1:]) if name[0] == "-" else name for name in export.order]
        )
    df, observation = observe_metrics(df, checksum=_checksum(export.layout))
    warehouse.folder("exports", export.layout.name).write(
        csv_writer(df).option("compression", compression)
    )
    return observation.get


def export_path(warehouse: Warehouse, export: Export) -> str:
    """Return the directory that holds an export's current CSV files."""
    return warehouse.folder("exports", export.layout.name).newest()


def read_export(
    warehouse: Warehouse, export: Export, numbered: bool = False
) -> DataFrame:
    """Read an export using its schema, adding ``record_no`` if ``numbered`` is set."""
    reader = read_numbered_csv if numbered else read_csv
    return reader(
        warehouse.spark,
        export_path(warehouse, export),
        export.layout,
        OUTPUT_LINE_ENDING,
    ).drop(MALFORMED_COLUMN)


def read_current_export(
    spark: SparkSession, warehouse_dir: str, export: Export
) -> DataFrame:
    """Read an export through the published manifest, as an external consumer would."""
    manifest = json.loads(
        files.first_line(spark, os.path.join(warehouse_dir, CURRENT_EXPORTS_PATH))
    )
    return read_csv(
        spark, manifest[export.layout.name]["path"], export.layout, OUTPUT_LINE_ENDING
    ).drop(MALFORMED_COLUMN)


def _write_and_verify(
    warehouse: Warehouse, export: Export, compression: str
) -> tuple[str, str, int, str]:
    write_metrics = write_export(warehouse, export, compression)
    num_records, checksum = (
        read_export(warehouse, export).agg(count("*"), _checksum(export.layout)).first()
    )
    path = export_path(warehouse, export)
    if (num_records, checksum) != (write_metrics["rows"], write_metrics["checksum"]):
        raise ExportMismatchError(
            f"The {num_records} records in {path} are not the {write_metrics['rows']} rows written there."
        )
    return (
        export.layout.name,
        read_header_line(warehouse.spark, path).rstrip("\n"),
        num_records,
        path,
    )


@job
def export_warehouse(warehouse: Warehouse, compression: str = "none") -> Metrics:
    """Write every export and verify it by reading it back. Once all pass, publish them together.

    ``exports/current.json`` then lists the directory, header and record count of each, as does the
    ``export_manifest`` report. If the job is interrupted, both still describe the complete previous set.
    With a ``compression`` codec such as ``gzip``, each file contains the same CSV, compressed.
    """
    write_tasks = [
        partial(_write_and_verify, warehouse, export, compression) for export in EXPORTS
    ]
    entries = run_concurrently(warehouse.spark, *write_tasks)
    manifest_df = create_literal_table(
        warehouse.spark,
        entries,
        "export_name string, header string, records bigint, path string",
    )
    warehouse.write_report("export_manifest", manifest_df)
    manifest = {
        name: {"path": path, "header": header, "records": num_records}
        for name, header, num_records, path in entries
    }
    files.publish(
        warehouse.spark,
        os.path.join(warehouse.root, CURRENT_EXPORTS_PATH),
        json.dumps(manifest) + "\n",
    )
    return {name: num_records for name, _, num_records, _ in entries}
