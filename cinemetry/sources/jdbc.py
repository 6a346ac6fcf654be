"""Operational database access over JDBC.

Reads split one table into ``partitions`` range queries on a numeric key, so
executors fetch in parallel; writes append in batches. Credentials come from
the caller in ``properties`` (user, password, driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_ROWS = 5_000
BATCH_ROWS = 5_000


def read_database_table(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                        properties: dict[str, str], bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a whole table in parallel fetches of ``FETCH_ROWS`` rows, with lower-cased column names.

    ``bounds`` are the smallest and largest key; when omitted they are asked
    from the database in one small query. Rows outside the bounds are still
    read (by the first and last partitions).
    """
    if bounds is None:
        query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, query, properties=properties).first()
        bounds = (int(row[0] or 0), int(row[1] or 0))
    df = spark.read.jdbc(url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                         numPartitions=partitions, properties={**properties, "fetchsize": str(FETCH_ROWS)})
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def append_database_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows in batches of ``BATCH_ROWS`` per statement batch, one connection per task."""
    df.write.mode("append").jdbc(url, table, properties={**properties, "batchsize": str(BATCH_ROWS)})
