"""Join helpers for small batches against large tables and for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    getbit,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from ticketloom.operators.sizing import estimate_size_bytes, fits_broadcast
from ticketloom.scratch import materialize_with_metrics
from ticketloom.session import get_shuffle_partitions

# A key with more rows than this is spread over several tasks.
HOT_KEY_ROWS = 50_000

# Prefiltering reads the smaller side twice, so it only pays off if the other side is this many times as large.
_SIZE_RATIO_THRESHOLD = 4

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Maximum number of bitmap blocks to broadcast. Each covers 4,096 ids; the total is about 70 MB for 500 million ids.
MAX_ID_BLOCKS = 1 << 17


def prefilter_for_join(
    stored: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter ``stored`` to the keys in ``rows`` before an anti or left join, if that avoids a shuffle.

    Spark cannot broadcast the preserved side (``rows``) of such a join, so looking up one small batch would
    shuffle the whole stored table. A broadcast semi join with the batch's keys first reduces that to a scan.
    """
    keys = rows.select(*key)
    if fits_broadcast(stored) or estimate_size_bytes(
        stored
    ) < _SIZE_RATIO_THRESHOLD * estimate_size_bytes(keys):
        return stored
    return (
        stored.join(broadcast(keys.distinct()), list(key), "left_semi")
        if fits_broadcast(keys)
        else stored
    )


def in_range_of(rows: DataFrame, column: str) -> Column:
    """Build a predicate that bounds ``column`` by its min and max in ``rows``, so scans can skip files."""
    min_value, max_value = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return col(column).between(
        *(
            lit(bound).cast(rows.schema[column].dataType)
            for bound in (min_value, max_value)
        )
    )


def filter_by_matching_keys(
    stored: DataFrame, rows: DataFrame, column: str
) -> DataFrame:
    """Return the stored rows whose ``column`` value occurs in ``rows``."""
    return stored.filter(in_range_of(rows, column)).join(
        rows.select(column).distinct(), column, "left_semi"
    )


def _bitmap_word_index(column: str) -> Column:
    return shiftright(column, 6).alias("word")


def _bitmap_word_agg(column: str) -> Column:
    """Aggregate the ids that share a :func:`_bitmap_word_index` into a 64-bit word with one bit per id."""
    return bit_or(expr(f"shiftleft(1L, CAST(`{column}` & 63 AS int))"))


def semi_join_by_bitmap(
    rows: DataFrame, lookup_ids: DataFrame, column: str, max_blocks: int = MAX_ID_BLOCKS
) -> DataFrame:
    """Semi join on an integer id, broadcasting a bitmap of ``lookup_ids`` to avoid shuffling ``rows``.

    Falls back to a regular semi join if the ids are too many or too sparse to fit in ``max_blocks``.
    """
    words = (
        lookup_ids.filter(isnotnull(column))
        .groupBy(_bitmap_word_index(column))
        .agg(_bitmap_word_agg(column).alias("bits"))
    )
    words_by_offset = map_from_entries(collect_list(struct(pmod("word", 64), "bits")))
    blocks = words.groupBy(shiftright("word", 6).alias("id_block")).agg(
        words_by_offset.alias("by_place")
    )
    dense_words = transform(
        sequence(lit(0), lit(63)),
        lambda offset: zeroifnull(try_element_at("by_place", offset)),
    )
    blocks, metrics = materialize_with_metrics(
        blocks.select("id_block", dense_words.alias("id_words"))
    )
    if metrics["rows"] > max_blocks:
        return rows.join(lookup_ids, column, "left_semi").select(rows.columns)
    is_set = (
        getbit(
            get("id_words", pmod(_bitmap_word_index(column), 64).cast("int")),
            pmod(column, 64).cast("int"),
        )
        == 1
    )
    return rows.join(
        broadcast(blocks),
        (shiftright(column, 12) == col("id_block")) & is_set,
        "left_semi",
    )


def has_duplicate_ids(rows: DataFrame, column: str) -> bool:
    """Check a non-null integer id column for duplicates, packing up to 64 ids into each shuffled row."""
    words = rows.groupBy(_bitmap_word_index(column)).agg(
        (count("*") > bit_count(_bitmap_word_agg(column))).alias("repeats")
    )
    return bool(words.agg(F.max("repeats")).first()[0])


def is_hot(
    rows: DataFrame,
    key: str,
    hot_rows: int = HOT_KEY_ROWS,
    most_rows: int | None = None,
) -> Column:
    """Build a non-null predicate for keys with more than about ``hot_rows`` rows, at most one per shuffle partition.

    Hot keys are estimated from a sample, so use this only to choose between plans with the same result.
    ``most_rows`` is an optional upper bound on rows per key; if it rules out hot keys, no data is read.
    """
    if most_rows is not None and most_rows <= hot_rows:
        return lit(False)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    counts = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
        .filter(col("count") > fraction * hot_rows)
    )
    hot_keys = [
        row[key]
        for row in counts.orderBy(desc("count"), key).take(
            get_shuffle_partitions(rows.sparkSession)
        )
    ]
    return when(isnull(key), None in hot_keys).otherwise(
        col(key).isin([value for value in hot_keys if value is not None])
    )


def salted_join(
    rows: DataFrame,
    unique: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner or left join ``rows`` to a table with one row per ``key``, salting hot keys to handle skew.

    A hot key's rows are salted with a hash of ``spread_by``, and its row in ``unique`` is replicated for each
    salt. The number of salted keys is capped at the partition count, since any further key is smaller than an
    average partition. The cap also bounds the size of the broadcast hot-key list.
    """
    if fits_broadcast(unique):
        return rows.join(unique, key, how)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    counts = (
        rows.groupBy(col(key).alias("hot_key")).count().filter(col("count") > hot_rows)
    )
    salt_count = least(ceil(col("count") / hot_rows), lit(num_partitions)).alias(
        "pieces"
    )
    hot_keys = broadcast(
        counts.orderBy(desc("count"), "hot_key")
        .limit(num_partitions)
        .select("hot_key", salt_count)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, col(key).eqNullSafe(col("hot_key")), "left").fillna(
            1, ["pieces"]
        )

    salted = with_salt_count(rows).select(
        *rows.columns, pmod(xxhash64(spread_by), "pieces").alias("salt")
    )
    salts = explode(sequence(lit(0), col("pieces") - 1)).alias("salt")
    return salted.join(
        with_salt_count(unique).select(*unique.columns, salts), [key, "salt"], how
    ).drop("salt")
