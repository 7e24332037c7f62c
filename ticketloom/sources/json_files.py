"""JSON Lines I/O for nested documents, preserving null fields and non-ASCII text."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.ordering import sort_for_write
from ticketloom.scratch import observe_metrics
from ticketloom.sources.tables import Table
from ticketloom.sources.warehouse import Warehouse

# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_documents(
    warehouse: Warehouse,
    table: Table,
    documents_df: DataFrame,
    ordered: bool = False,
    compression: str = "none",
) -> int:
    """Overwrite a document set, sorted by key if ``ordered``, and return the number of documents written."""
    documents_df = table.conform(documents_df)
    documents_df, observation = observe_metrics(
        sort_for_write(documents_df, table.key) if ordered else documents_df
    )
    writer = documents_df.write.format("json").options(
        **_WRITE_OPTIONS, compression=compression
    )
    warehouse.folder("documents", table.name).write(writer)
    return observation.get["rows"]


def read_json(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read documents from a file or directory, failing on any that do not match the declared schema."""
    return spark.read.schema(table.ddl).option("mode", "FAILFAST").json(path)


def read_documents(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the latest version of a document set."""
    return read_json(
        warehouse.spark, warehouse.folder("documents", table.name).newest(), table
    )
