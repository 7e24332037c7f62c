"""Test helpers for building small tables and comparing results against DuckDB."""

import glob
import io
import itertools
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from ticketloom.sources.commits import CommitFolder
from ticketloom.sources.tables import Table


def to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema order. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in rows], to_arrow_schema(table.schema)
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write_tables(
    folder: os.PathLike, tables: Mapping[Table, Iterable[Sequence]]
) -> str:
    os.makedirs(folder, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            to_arrow_table(table, rows), os.path.join(folder, f"{table.name}.parquet")
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.sql(
            f"CREATE VIEW {os.path.basename(path).removesuffix('.parquet')} AS SELECT * FROM '{files}'"
        )
    return connection


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Collect rows into a multiset of tuples, converting arrays and structs to tuples as well."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(map(_to_hashable, table.to_pylist()))


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sorted(
        to_multiset(df).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at(folder: str, write: int = 1, finished: bool = False) -> Iterator[None]:
    """Inject and expect a crash on the n-th write to a table or report: after it if ``finished``, else mid-write."""
    original_write = CommitFolder.write
    write_counter = itertools.count(1)

    def write_or_crash(self: CommitFolder, *args: object) -> str:
        path = original_write(self, *args)
        if os.path.basename(self.path) != folder or next(write_counter) != write:
            return path
        if not finished:
            os.remove(os.path.join(path, "_SUCCESS"))
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(CommitFolder, "write", write_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
