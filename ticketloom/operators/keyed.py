"""Operations on keyed rows: deduplication, new-row detection and upserts."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from ticketloom.operators.joins import prefilter_for_join
from ticketloom.scratch import create_literal_table


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*order_by, *other_cols)).alias("picked")
    )
    return deduplicated.select(
        *[name if name in key else f"picked.{name}" for name in df.columns]
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the highest ``order_by``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, key, order_by, F.max)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, nulls first."""
    return _deduplicate_by_key(df, key, order_by, F.min)


def find_new_rows(df: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``stored``."""
    return df.join(
        prefilter_for_join(stored.select(*key), df, key), list(key), "left_anti"
    )


def union_with_new_flag(stored: DataFrame, inserted: DataFrame) -> DataFrame:
    """Union the stored and inserted rows, flagging the inserted ones with ``is_new``."""
    return stored.withColumn("is_new", lit(False)).unionByName(
        inserted.withColumn("is_new", lit(True))
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``target`` with ``source`` upserted, and each row's ``outcome``: inserted, updated or kept.

    A matched row takes the ``update`` columns from ``source``, including nulls; by default, all shared
    columns are updated. An inserted row is null in the columns missing from ``source``.
    """
    value_cols = [name for name in target.columns if name not in key]
    source_cols = [name for name in value_cols if name in source.columns]
    joined = target.select(*key, struct(*value_cols).alias("old")).join(
        source.select(*key, struct(*source_cols).alias("new")), list(key), "full"
    )
    old, new = col("old"), col("new")

    def merge_column(name: str) -> Column:
        if name not in source_cols:
            return old[name]
        use_new_value = (
            new.isNotNull() if update is None or name in update else old.isNull()
        )
        return when(use_new_value, new[name]).otherwise(old[name])

    outcome = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return joined.select(
        *key,
        *[merge_column(name).alias(name) for name in value_cols],
        outcome.alias("outcome"),
    )


def count_by(df: DataFrame, key: str | Sequence[str], count_col: str) -> DataFrame:
    """Return the row count per key as ``count_col``."""
    return df.groupBy(*([key] if isinstance(key, str) else key)).agg(
        count("*").alias(count_col)
    )


def with_count(df: DataFrame, other: DataFrame, key: str, count_col: str) -> DataFrame:
    """Add the number of rows in ``other`` matching each row's key, or 0 if none. Aggregates before the join."""
    return df.join(count_by(other, key, count_col), key, "left").fillna(0, [count_col])


def fill_missing_labels(
    totals: DataFrame, column: str, labels: Iterable[str]
) -> DataFrame:
    """Return one row of ``totals`` per label, filling numeric columns with zero for missing labels."""
    expected = create_literal_table(
        totals.sparkSession,
        [(label,) for label in dict.fromkeys(labels)],
        f"{column} string",
    )
    return expected.join(totals, column, "left").fillna(0)
