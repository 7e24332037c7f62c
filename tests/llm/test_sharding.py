"""Sharding respects the size limit, splits only oversized buckets and preserves every row."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.helpers import to_multiset, get_physical_plan, to_sorted_tuples
from tests.llm.corpus import documents, read_rows, with_conflicting_columns
from ticketloom.llm.queries import read_table, shard_documents
from ticketloom.llm.sharding import assign_shards, document_bytes, write_shards


def reference_shards(rows, max_bytes, prefix=""):
    """Assign shards by recursively splitting oversized buckets. Rows are (id, hash bits, size in bytes)."""
    if len(rows) < 2 or sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, *_ in rows}
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return reference_shards(buckets["0"], max_bytes, prefix + "0") | reference_shards(
        buckets["1"], max_bytes, prefix + "1"
    )


def test_shards_match_reference_without_python_udfs(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    hashed_rows = to_sorted_tuples(
        docs.select("doc_id", xxhash64("doc_id"), document_bytes())
    )
    expected = reference_shards(
        [
            (doc_id, f"{value % 2**64:064b}", size)
            for doc_id, value, size in hashed_rows
        ],
        20_000,
    )
    sharded_df = assign_shards(docs, 20_000)
    assert dict(to_sorted_tuples(sharded_df.select("doc_id", "shard"))) == expected
    assert len({len(shard) for shard in expected.values()}) > 3
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_handles_hot_keys_duplicates_and_oversized_rows(spark, tmp_path):
    rows = (
        [(n, "text") for n in range(40)]
        + [(7, f"version {n}") for n in range(40)]
        + [(8, "same")] * 50
    )
    rows += [(None, None)] * 30 + [(None, ""), (9, "x" * 500), (9, "x" * 500)]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 100)
    assert sharded_df.columns == [*docs.columns, "shard_"]
    assert to_multiset(sharded_df.drop("shard_")) == to_multiset(docs)
    shard_stats = to_sorted_tuples(
        sharded_df.groupBy("shard_").agg(F.sum(document_bytes()), F.count("*"))
    )
    assert all(size <= 100 or count == 1 for _, size, count in shard_stats)
    assert len(list((tmp_path / "shards").glob("*/*.parquet"))) == len(shard_stats)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 100).isEmpty()


def test_each_sample_document_is_read_back_exactly_once(spark, sample_dir):
    assignments = to_sorted_tuples(shard_documents(spark, sample_dir))
    shard_bytes = Counter()
    expected_sizes = sorted(
        (row["doc_id"], len(row["text"].encode()) + 8)
        for row in read_rows(sample_dir, "documents")
    )
    assert [(doc_id, size) for doc_id, _, size, _ in assignments] == expected_sizes
    for _, shard, size, _ in assignments:
        shard_bytes[shard] += size
    assert {(shard, total) for _, shard, _, total in assignments} == set(
        shard_bytes.items()
    )
