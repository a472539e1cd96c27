"""Erase users from published tables, so that no stored file holds their rows any more.

Published tables keep older versions (see ``versioned``), and hiding rows from readers is not
enough here. An erasure looks for the users in every version, writes the partitions that hold
them anew without their rows, and removes the old ones. Only partitions written by the same
``ErasableTable`` are removed. Those of earlier runs are returned instead, for the table's
owner to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.functions.timecols import utc_date
from dwell.operators import sessions as S
from dwell.plans import versioned as V


PARTS = 32


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` but those of ``users``. Each user's rows are dealt into parts, so that no task gets all of a heavy account."""
    parts = users.select("userId", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS))
    return rows.withColumn("part", part).join(parts, ["userId", "part"], "left_anti").select(*rows.columns)


class ErasableTable:
    """A published table, partitioned by ``partition_col``, that users can be erased from."""

    def __init__(self, spark: SparkSession, table_dir: str, partition_col: str):
        self.spark, self.table_dir, self.partition_col = spark, table_dir, partition_col
        self._made: set[str] = set()  # versions written here, which may be removed again

    def publish(self, rows: DataFrame) -> None:
        """Write ``rows`` as the table's new content."""
        self._made.add(V.write_version(rows, self.table_dir, [self.partition_col], tag=V.FULL))

    def read(self) -> DataFrame | None:
        """The rows of the newest version of each partition, or None if there are none."""
        return V.read_latest_partitions(self.spark, self.table_dir, self.partition_col)

    def _holding(self, users: DataFrame) -> list[str]:
        """The stored partitions, of any version, with a row of ``users``: at most one path for each version and day."""
        versions = [f"{self.table_dir}/{v}" for v in V.committed_versions(self.spark, self.table_dir)]
        if not versions:
            return []
        rows = self.spark.read.option("basePath", self.table_dir).parquet(*versions).select("userId", F.input_file_name().alias("file")).distinct()
        files = rows.join(users, "userId", "left_semi").select(F.regexp_extract("file", r"(v=[^/]+/[^/]+)/[^/]+$", 1).alias("part")).distinct()
        return sorted(r["part"] for r in files.collect())

    def erase(self, users: DataFrame) -> list[str]:
        """Remove all rows of ``users`` (column ``userId``); returns stored partitions that still hold some.

        Everybody else's rows stay as they are, those without a user too. Partitions without rows of
        ``users`` are not touched. After a stop, the same call takes up where it was left.
        """
        users = users.select("userId").where(F.col("userId").isNotNull()).distinct()
        holding = self._holding(users)
        newest = V.newest_partitions(self.spark, self.table_dir, self.partition_col)
        stale = [p for p in holding if newest.get(p.split("/", 1)[1]) == p.split("/", 1)[0]]
        if stale:
            rows = V.read_partitions(self.spark, self.table_dir, stale)
            self._made.add(V.write_version(without_users(rows, users), self.table_dir, [self.partition_col]))
        left = []
        for part in holding:
            version = f"{self.table_dir}/{part.split('/', 1)[0]}"
            if version in self._made:
                V.remove(self.spark, f"{self.table_dir}/{part}")
            else:
                left.append(part)
        return left


def publish_and_erase(events: DataFrame, requests: DataFrame, table_dir: str) -> tuple[ErasableTable, ErasableTable]:
    """Publish the events by day and their sessions by start day, then erase the users in ``requests`` from both.

    Sessions of other users are not computed again, so they keep their ids.
    """
    spark = events.sparkSession
    stored = ErasableTable(spark, f"{table_dir}/events", "eventDate")
    sessions = ErasableTable(spark, f"{table_dir}/sessions", "startDate")
    stored.publish(events.withColumn("eventDate", utc_date("eventTime")))
    sessions.publish(S.session_table(events))
    for table in (stored, sessions):
        if left := table.erase(requests):
            raise RuntimeError(f"{table.table_dir} still holds erased users in partitions of earlier runs: {left}")
    return stored, sessions
