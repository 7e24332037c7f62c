"""Check that retrying tasks that fail partway does not change results or metrics."""

from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from tests.helpers import to_sorted_tuples
from ticketloom.operators.ordering import number_rows_by_run
from ticketloom.plans.intake import append_snapshot_batch
from ticketloom.sources.tables import SNAPSHOTS


def fail_first_attempt(df):
    """Return the same rows, making each task's first attempt fail after emitting all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_delivery_is_staged_and_counted_once_after_retry(spark, warehouse_of, now):
    delivery = fail_first_attempt(spark.range(0, 60_000, 1, 2)).selectExpr(
        "string(id) AS inquiry_id",
        "'client' AS client_name",
        "'text' AS topic_text",
        "NULL AS captured_at",
    )
    warehouse = warehouse_of({})
    metrics = append_snapshot_batch(warehouse, delivery, "monday", now)
    assert metrics == {
        "appended": 60_000,
        "quarantined": 0,
        "snapshots": 60_000,
        "tickets": 60_000,
    }
    assert warehouse[SNAPSHOTS].select("snapshot_id").distinct().count() == 60_000


def test_row_numbers_are_consecutive_after_retry(spark):
    df = fail_first_attempt(spark.range(0, 1000, 1, 4)).withColumn(
        "run", spark_partition_id()
    )
    assert to_sorted_tuples(number_rows_by_run(df, "run", "place")) == [
        (value + 1, value) for value in range(1000)
    ]
