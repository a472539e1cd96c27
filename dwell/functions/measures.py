"""Column expressions shared by the reports: rounding, buckets, ids and ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwell.functions.timecols import col_

# Report types: whole seconds and minutes with two decimals, rounded half up.
SECONDS_DECIMAL = "decimal(32,0)"
MINUTES_DECIMAL = "decimal(32,2)"

# Default bucket edges in minutes: under 1, from 1 to 5 (both included), over 5.
LOW_MINUTES = 1
HIGH_MINUTES = 5


def rounded_seconds(x: str | Column) -> Column:
    """A double number of seconds as ``decimal(32,0)``; halves round up."""
    return col_(x).cast(SECONDS_DECIMAL)


def seconds_to_minutes(total_seconds: str | Column) -> Column:
    """Seconds divided by 60 as ``decimal(32,2)``; halves round up (301 s is 5.02)."""
    return (col_(total_seconds) / 60).cast(MINUTES_DECIMAL)


def time_bucket(minutes: str | Column, low: float = LOW_MINUTES, high: float = HIGH_MINUTES) -> Column:
    """1 below ``low``, 2 from ``low`` to ``high`` with both edges, 3 above ``high``.

    A null input gives null: there is deliberately no ``otherwise``.
    """
    m = col_(minutes)
    return (
        F.when(m < F.lit(low), F.lit(1))
        .when(m <= F.lit(high), F.lit(2))
        .when(m > F.lit(high), F.lit(3))
    )


def register_time_bucket(spark: SparkSession, name: str = "bucketing") -> None:
    """Make ``time_bucket`` callable from SQL in this session, as ``name(minutes)`` or ``name(minutes, low, high)``."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(
        minutes DOUBLE, low DOUBLE DEFAULT {LOW_MINUTES}, high DOUBLE DEFAULT {HIGH_MINUTES}) RETURNS INT
        RETURN CASE WHEN minutes < low THEN 1 WHEN minutes <= high THEN 2 WHEN minutes > high THEN 3 END""")


def bucket_counts(usage: DataFrame, by: list[str], bucket_col: str = "bucket",
                  user_col: str = "userId") -> DataFrame:
    """Count non-null users per bucket code; an empty bucket is 0."""
    def count_in(code: int) -> Column:
        return F.count(F.when(F.col(bucket_col) == code, F.col(user_col)))

    return usage.groupBy(*by).agg(
        count_in(1).alias("less_than_1"),
        count_in(2).alias("from_1_to_5"),
        count_in(3).alias("more_than_5"),
    )


def stable_id(*parts: str | Column) -> Column:
    """A 32-character hex id from the given values, nulls included.

    The values are encoded as a JSON array of strings before hashing, so a null
    and the text ``"null"`` give different ids, and so do different splits of
    the same characters. 128 bits make collisions negligible at any row count.
    """
    return F.md5(F.to_json(F.array(*[col_(p).cast("string") for p in parts])))


def rank_desc(value: str | Column, by: list[str]) -> Column:
    """Rank by ``value`` descending within ``by``; ties share a rank and leave
    gaps; nulls rank after every non-null value."""
    w = Window.partitionBy(*by).orderBy(col_(value).desc_nulls_last())
    return F.rank().over(w)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null matches null; the key columns appear once,
    taken from ``left``. Supports inner, left, left_semi and left_anti joins."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__r_{k}" for k in keys])
