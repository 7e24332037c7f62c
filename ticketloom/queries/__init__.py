"""Entry points that expose each job and report as ``query(spark, data_dir)`` over a directory of Parquet tables.

The input directory is never modified. A query that writes runs its job in a trial warehouse in scratch space
and returns the job's output. Where a result can be expressed in SQL, a ``*_SQL`` constant follows the query. It
is written for DuckDB, independently of the Spark code, and the tests compare the two.
"""

from datetime import datetime

# Fixed timestamp that trial runs use as the current time, so their results are reproducible.
RUN_TIME = datetime(2026, 9, 1)
