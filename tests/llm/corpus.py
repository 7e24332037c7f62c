"""Small edge-case corpus tables and a reference implementation of connected components. All texts are synthetic."""

import os

import pyarrow.parquet as pq

from ticketloom.scratch import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size label node bytes shard score pieces copies vector terms payload address row_key".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces\u00a0and\u2003wide ones \x1c\x85 ",
    "12 345 !!! ...",
    "Café cafe\u0301 \u0301 İSTANBUL ΟΔΟΣ ǅ ﬁne ①½ ㍿",
    "请问 🙂👍🏽 \U0001f9ff \x00 \ufffd ▁ a▁b ▁",
    "it's <|endoftext|> <s> <unk> <0x41> #tag # don'T",
    "x" * 5000,
    "a long text, with words that come again. " * 60_000,
]


def documents(spark, rows):
    """Create a DataFrame with ``DOCUMENTS_SCHEMA``. Omitted trailing columns are null."""
    return create_literal_table(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "map('a', 1) AS `odd.name`")


def read_rows(data_dir, table_name):
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
