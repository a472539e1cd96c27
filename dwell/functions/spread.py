"""How finely rows are dealt out before a step that sorts them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, number: int) -> int:
    """Tasks for ``number`` rows: the session's number of shuffle partitions, or more if those would overfill."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-number // ROWS_PER_TASK))


def deal_out(rows: DataFrame, number: int, *keys: str) -> DataFrame:
    """``rows`` by ``keys``, over more tasks than usual where ``number`` rows would overfill those.

    A task's memory then stays the same however long a table grows. Smaller tables are left to
    the session's own number of shuffle partitions. Spark may join those up until there are only as
    many as tasks run at once, so rows that would overfill that many are dealt out too.
    """
    spark = rows.sparkSession
    fewest = min(tasks_for(spark, 0), spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks_for(spark, number), *keys) if number > fewest * ROWS_PER_TASK else rows
