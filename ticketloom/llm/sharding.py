"""Size-bounded sharding using extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

Each row gets a 63-bit address: 32 bits from a hash of its key, then 31 from a hash of the whole row. A bucket
holds the rows that share an address prefix, and is split on the next bit only if it exceeds the byte limit.
Rows with the same key are therefore co-located unless they alone exceed the limit, and as a corpus grows,
rows in buckets that still fit keep their shard. Only built-in Spark functions are used.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from ticketloom.llm.rows import freeing_shuffles
from ticketloom.operators.joins import salted_join
from ticketloom.scratch import materialize, materialize_with_metrics
from ticketloom.session import get_shuffle_partitions

ADDRESS_BITS = 63
KEY_BITS = 32

# Maximum number of additional split levels resolved in one pass over the rows of oversized buckets.
_BITS_PER_PASS = 8


def _leading_bits(
    col_name: str, depth: Column | int, bit_width: Column | int = ADDRESS_BITS
) -> Column:
    """Return the first ``depth`` bits of a ``bit_width``-bit integer column."""
    return call_function(
        "shiftright", col(col_name), (lit(bit_width) - lit(depth)).cast("int")
    )


def _with_hash_address(df: DataFrame, key: str, size: Column) -> DataFrame:
    row_bits = ADDRESS_BITS - KEY_BITS
    key_hash = shiftleft(shiftrightunsigned(xxhash64(key), 64 - KEY_BITS), row_bits)
    row_hash = shiftrightunsigned(xxhash64(col("row").cast("string")), 64 - row_bits)
    with_size = df.select(
        struct("*").alias("row"),
        key_hash.alias("address"),
        size.cast("long").alias("bytes"),
    )
    return with_size.withColumns(
        {"address": col("address") + row_hash, "bytes": coalesce("bytes", lit(0))}
    )


def _bucket_aggregates() -> list[Column]:
    agg_funcs = {"bytes": F.sum, "rows": F.sum, "low": F.min, "high": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _split_buckets(
    row_stats: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets from ``min_depth`` to ``max_depth`` and return the leaves, flagging those that are final."""

    def is_final(size: Column, min_address: Column, max_address: Column) -> Column:
        return (size <= max_bytes) | (min_address == max_address)

    slot_stats = row_stats.groupBy(_leading_bits("low", max_depth).alias("slot")).agg(
        *_bucket_aggregates()
    )
    levels = slot_stats.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = levels.groupBy(
        "depth", _leading_bits("slot", col("depth"), max_depth).alias("prefix")
    ).agg(*_bucket_aggregates())
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_is_final = is_final(
        *(
            agg.over(sibling_window)
            for agg in (F.sum("bytes"), F.min("low"), F.max("high"))
        )
    )
    reachable = buckets.withColumn(
        "reached", (col("depth") == min_depth) | ~parent_is_final
    ).filter("reached")
    final = is_final(col("bytes"), col("low"), col("high")).alias("final")
    overflows = ((col("bytes") > max_bytes) & (col("rows") > 1)).alias("overflows")
    return reachable.select("depth", "prefix", final, overflows).filter(
        col("final") | (col("depth") == max_depth)
    )


def _slots(buckets: DataFrame, depth: int) -> DataFrame:
    """Build one directory level, mapping each ``depth``-bit prefix covered by ``buckets`` to its bucket."""
    suffix_bits = (depth - col("depth")).cast("int")
    first_slot, num_slots = (
        call_function("shiftleft", bits, suffix_bits)
        for bits in (col("prefix"), lit(1).cast("long"))
    )
    shard_name = concat(lit("b"), lpad(F.bin("prefix"), col("depth"), lit("0")))
    bucket = struct(shard_name.alias("shard"), "overflows").alias("found")
    return materialize(
        buckets.select(
            explode(sequence(first_slot, first_slot + (num_slots - 1))).alias("slot"),
            bucket,
        )
    )


def _build_directory(
    with_address: DataFrame, max_bytes: int
) -> tuple[dict[int, DataFrame], bool]:
    """Return the hash directory's levels keyed by depth, and whether any bucket needs overflow shards.

    The first level is deep enough for uniformly distributed rows. Deeper levels cover only the slots that are
    still oversized, so a single skewed bucket does not repeatedly double the whole directory.
    """
    address = col("address")
    row_stats = with_address.select(
        "bytes", lit(1).alias("rows"), address.alias("low"), address.alias("high")
    )
    row_stats, totals = materialize_with_metrics(row_stats, bytes=F.sum("bytes"))
    min_depth = 0
    max_depth = min(((totals["bytes"] or 0) // max_bytes).bit_length() + 2, KEY_BITS)
    levels, num_overflowing = {}, 0
    while True:
        buckets, metrics = materialize_with_metrics(
            _split_buckets(row_stats, min_depth, max_depth, max_bytes),
            oversized=count_if(~col("final")),
            overflowing=count_if(col("final") & col("overflows")),
        )
        if metrics["rows"] > metrics["oversized"]:
            levels[max_depth] = _slots(buckets.filter("final"), max_depth)
        num_overflowing += metrics["overflowing"]
        if not metrics["oversized"]:
            return levels, num_overflowing > 0
        row_stats = row_stats.join(
            buckets.filter("NOT final"),
            _leading_bits("low", max_depth) == col("prefix"),
            "left_semi",
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, ADDRESS_BITS)


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign duplicate rows, which hashing cannot split, to numbered shards. They shuffle as one row plus a count."""
    row_counts = df.groupBy("shard", "row", "bytes").count()
    rows_per_page = greatest(floor(max_bytes / greatest("bytes", lit(1))), lit(1))
    num_pages = ceil(col("count") / rows_per_page)
    cumulative_window = (
        Window.partitionBy("shard")
        .orderBy(to_json("row"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offset = row_counts.withColumn(
        "before", F.sum(num_pages).over(cumulative_window) - num_pages
    )
    pages = with_offset.withColumn("page", explode(sequence(lit(0), num_pages - 1)))
    repartitioned = pages.repartition(
        get_shuffle_partitions(df.sparkSession), "shard", "page"
    )
    copies = sequence(
        lit(1), least(rows_per_page, col("count") - col("page") * rows_per_page)
    )
    shard_name = concat_ws("-", "shard", col("before") + col("page"))
    return repartitioned.withColumn("copy", explode(copies)).select(
        "row", shard_name.alias("shard")
    )


def document_bytes() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus eight bytes for its id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 8


def assign_shards(
    df: DataFrame, max_bytes: int, key: str = "doc_id", size: Column | None = None
) -> DataFrame:
    """Append a ``shard`` column containing the letter ``b`` followed by the bit prefix of the row's bucket.

    The total ``size`` (default :func:`document_bytes`) of a shard is at most ``max_bytes``, except that a
    row over the limit gets its own shard. Duplicate rows that together exceed the limit go to overflow
    shards with a numeric suffix. Null keys are treated like any other key, and a null size counts as 0. If
    the input already has a ``shard`` column, underscores are appended to the new column's name.
    """
    with_address = _with_hash_address(
        df, key, document_bytes() if size is None else size
    )
    levels, has_overflow = _build_directory(with_address, max_bytes)
    assigned = with_address.withColumn(
        "bucket", lit(None).cast("struct<shard: string, overflows: boolean>")
    )
    for depth, slots in levels.items():
        with_slot = assigned.withColumn("slot", _leading_bits("address", depth))
        # Salt only the first level. A deeper one is either small, or large because it already splits the skewed rows.
        join = (
            partial(salted_join, spread_by="address")
            if depth == min(levels)
            else DataFrame.join
        )
        joined = join(with_slot, slots, "slot", how="left")
        assigned = joined.withColumn("bucket", coalesce("bucket", "found")).drop(
            "found"
        )
    assigned = assigned.select("row", "bytes", "bucket.*")
    if has_overflow:
        overflow_rows = _assign_overflow_shards(assigned.filter("overflows"), max_bytes)
        assigned = (
            assigned.filter("NOT overflows")
            .select("row", "shard")
            .unionByName(overflow_rows)
        )
    shard_col = "shard"
    while shard_col in map(str.lower, df.columns):
        shard_col += "_"
    return assigned.select("row.*", col("shard").alias(shard_col))


def write_shards(
    df: DataFrame,
    folder: str,
    max_bytes: int,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Write one Parquet file per shard from :func:`assign_shards` under a new directory, then read them back."""
    spark = df.sparkSession
    assigned = assign_shards(df, max_bytes, key, size)
    shard_col = assigned.columns[-1]
    with freeing_shuffles(spark):
        repartitioned = assigned.repartition(get_shuffle_partitions(spark), shard_col)
        repartitioned.write.partitionBy(shard_col).parquet(folder, compression="zstd")
    return spark.read.schema(assigned.schema).parquet(folder)
