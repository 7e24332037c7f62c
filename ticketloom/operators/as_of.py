"""As-of (point-in-time) joins that tolerate data skew on the key or the timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnotnull, struct

from ticketloom.functions.times import hour_start
from ticketloom.operators.joins import salted_join
from ticketloom.scratch import materialize


def with_highest_as_of(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    ts_col: str,
    value_col: str,
    row_id: str,
) -> DataFrame:
    """Add the maximum ``value_col`` in ``changes`` for each row's ``key`` at or before its timestamp, or null.

    Both inputs must contain ``key`` and ``ts_col``. The running maximum is computed over distinct timestamps within
    each hour, and separately across hours, so no window partition holds all input rows for a key.
    """
    combined = df.select(key, ts_col).unionByName(
        changes.select(key, ts_col, value_col), allowMissingColumns=True
    )
    max_per_ts = materialize(
        combined.groupBy(key, ts_col, hour_start(col(ts_col)).alias("hour")).agg(
            F.max(value_col).alias(value_col)
        )
    )
    prior_hours_window = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max = max_per_ts.groupBy(key, "hour").agg(
        F.max(F.max(value_col)).over(prior_hours_window).alias(value_col)
    )
    # The maximum carried forward from prior hours has a null timestamp, so it sorts first within each hour.
    running_window = Window.partitionBy(key, "hour").orderBy(asc_nulls_first(ts_col))
    running_max = max_per_ts.unionByName(
        prior_max, allowMissingColumns=True
    ).withColumn(value_col, F.max(value_col).over(running_window))
    join_key = struct(key, ts_col).alias("moment")
    as_of_values = running_max.filter(isnotnull(ts_col) & isnotnull(value_col)).select(
        join_key, value_col
    )
    return salted_join(
        df.select("*", join_key), as_of_values, "moment", row_id, "left"
    ).select(*df.columns, value_col)
