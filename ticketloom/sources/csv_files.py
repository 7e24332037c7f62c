"""CSV I/O that preserves text exactly: UTF-8, a header row, doubled inner quotes and literal backslashes."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    initcap,
    isnotnull,
    lit,
    struct,
    to_csv,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField

from ticketloom.operators.ordering import number_rows_by_run
from ticketloom.sources import files
from ticketloom.sources.tables import Table

MALFORMED_COLUMN = "malformed_record"
OUTPUT_LINE_ENDING = "\n"

_MAX_CONCURRENT_HEADER_READS = 16

# Representations of boolean true used by different tools. Anything else parses as false.
_TRUE_VALUES = ("True", "t", "true")

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _serialize_field(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, BooleanType):
        return initcap(value.cast("string"))
    if isinstance(field.dataType, ArrayType):
        return to_json(value)
    return value.cast("string")


def _parse_field(field: StructField, is_required: bool) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, BooleanType):
        return raw_value.isNotNull() & raw_value.isin(*_TRUE_VALUES)
    if isinstance(field.dataType, ArrayType):
        return from_json(raw_value, field.dataType)
    if isinstance(field.dataType, StringType):
        return coalesce(raw_value, lit("")) if is_required else raw_value
    return raw_value.try_cast(field.dataType)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return an order-preserving CSV writer. Booleans become True/False, arrays JSON, and nulls empty fields."""
    serialized_df = df.select(
        *[_serialize_field(field).alias(field.name) for field in df.schema]
    )
    return serialized_df.write.format("csv").options(
        **_CSV_OPTIONS, lineSep=OUTPUT_LINE_ENDING, emptyValue="", maxRecordsPerFile=0
    )


def read_header_line(spark: SparkSession, path: str) -> str:
    """Return the first line of the first non-empty file at ``path``, including its line ending."""
    lines = (
        files.first_line(spark, unquote(file))
        for file in sorted(spark.read.text(path).inputFiles())
    )
    return next(filter(None, lines), "")


def _group_files_by_line_ending(
    spark: SparkSession, path: str, layout: Table
) -> dict[str, list[str]]:
    """Validate each file's header and group the files by the header's line ending."""
    paths = [unquote(file) for file in spark.read.text(path).inputFiles()]
    expected_header = ",".join(layout.columns)
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        headers = list(pool.map(partial(files.first_line, spark), paths))
    paths_by_ending = defaultdict(list)
    for file, header in zip(paths, headers):
        if header and header.rstrip("\r\n").replace('"', "") != expected_header:
            raise ValueError(
                f"The CSV header of {file} is {header!r}, but {expected_header!r} was expected."
            )
        paths_by_ending["\r\n" if header.endswith("\r\n") else "\n"].append(
            files.escape_glob(file)
        )
    return (
        paths_by_ending
        if len(paths_by_ending) > 1
        else {next(iter(paths_by_ending), "\n"): [path]}
    )


def _read_fields(
    spark: SparkSession, path: str, layout: Table, line_end: str | None
) -> DataFrame:
    """Read all fields as strings and add a ``file`` column with each record's source path.

    Files are read in groups by line ending, because auto-detection would also rewrite newlines in quoted fields.
    """
    reader = spark.read.schema(
        ", ".join(f"`{name}` string" for name in [*layout.columns, MALFORMED_COLUMN])
    )
    reader = reader.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=MALFORMED_COLUMN,
    )
    paths_by_ending = (
        {line_end: [path]}
        if line_end
        else _group_files_by_line_ending(spark, path, layout)
    )
    dfs = [
        reader.csv(paths, lineSep=line_sep)
        for line_sep, paths in paths_by_ending.items()
    ]
    return reduce(
        DataFrame.union,
        [df.withColumn("file", col("_metadata.file_path")) for df in dfs],
    )


def _cast_to_schema(raw_df: DataFrame, layout: Table) -> DataFrame:
    required_columns = {*layout.key, *layout.required}
    parsed_columns = {
        field.name: _parse_field(field, field.name in required_columns)
        for field in layout.schema
    }
    is_malformed = lit(False)
    for name, value in parsed_columns.items():
        is_malformed |= value.isNull() & (
            isnotnull(name) | lit(name in required_columns)
        )
    raw_record = to_csv(struct(*layout.columns), {"escape": '"'})
    return raw_df.withColumns(
        {
            **parsed_columns,
            MALFORMED_COLUMN: coalesce(
                col(MALFORMED_COLUMN), when(is_malformed, raw_record)
            ),
        }
    )


def read_csv(
    spark: SparkSession, path: str, layout: Table, line_end: str | None = None
) -> DataFrame:
    """Read a CSV file or directory using ``layout``'s schema, plus a ``malformed_record`` column.

    That column holds the text of any record with the wrong field count, an unparseable value or a
    missing required value, and is null otherwise. Files with a mismatched header are rejected. Empty
    fields become null, except in required string columns, where they become empty strings.

    Multiline CSV is not splittable, so large inputs should be spread across many files. Each file may use
    LF or CRLF. If all use the same one, pass ``line_end`` to avoid opening every file to detect it.
    """
    return _cast_to_schema(
        _read_fields(spark, path, layout, line_end).drop("file"), layout
    )


def read_numbered_csv(
    spark: SparkSession, path: str, layout: Table, line_end: str | None = None
) -> DataFrame:
    """Read like :func:`read_csv` and add a 1-based ``record_no``, with files ordered by name."""
    return number_rows_by_run(
        _cast_to_schema(_read_fields(spark, path, layout, line_end), layout),
        "file",
        "record_no",
    )
