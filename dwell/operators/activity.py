"""User and shop activity: load curve, user spans, heavy keys, retention, overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.measures import rank_desc
from dwell.functions.timecols import utc_date, utc_hour

HEAVY_SHARE = 0.01


def hourly_active_users(events: DataFrame) -> DataFrame:
    """``hour, events, users`` per UTC hour with timed rows."""
    return (events.where(F.col("eventTime").isNotNull())
            .groupBy(utc_hour("eventTime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users")))


def user_activity_span(events: DataFrame) -> DataFrame:
    """Per non-null user: rows, first and last event, active UTC days, categories."""
    return (events.where(F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.min("eventTime").alias("firstEvent"),
                 F.max("eventTime").alias("lastEvent"),
                 F.countDistinct(utc_date("eventTime")).alias("activeDays"),
                 F.countDistinct("category").alias("categories")))


def heavy_users(events: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Users with at least ``min_share`` of all rows: the keys that skew per-user jobs.

    The table's row count enters as a scalar subquery, so nothing is collected.
    """
    total = events.select(F.count(F.lit(1))).scalar()
    per_user = events.groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("category").alias("categories"))
    return (per_user.where(F.col("userId").isNotNull() & (F.col("events") >= F.lit(min_share) * total))
            .select("userId", "events", (F.col("events") / total).alias("share"), "categories"))


def category_cross_visits(events: DataFrame) -> DataFrame:
    """``categoryA, categoryB, users``: distinct users active in both categories.

    Users are first reduced to their set of categories, and identical sets are
    counted together; pairs are only formed per distinct set, never per user,
    so the work does not grow with the users of a category.
    """
    sets = (events.where(F.col("userId").isNotNull() & F.col("category").isNotNull())
            .groupBy("userId").agg(F.array_sort(F.collect_set("category")).alias("cats"))
            .groupBy("cats").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("n", F.posexplode("cats").alias("i", "a"), "cats")
             .select("n", "i", "a", F.posexplode("cats").alias("j", "b"))
             .where(F.col("i") < F.col("j")))
    return (pairs.groupBy(F.col("a").alias("categoryA"), F.col("b").alias("categoryB"))
            .agg(F.sum("n").cast("bigint").alias("users")))


def returning_users(sessions: DataFrame) -> DataFrame:
    """Per category: users with a timed session, those with sessions on 2+ UTC days, the rate."""
    per_user = (sessions.where(F.col("userId").isNotNull() & F.col("startDate").isNotNull())
                .groupBy("category", "userId")
                .agg(F.countDistinct("startDate").alias("days")))
    return (per_user.groupBy("category")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count(F.when(F.col("days") >= 2, 1)).alias("returningUsers"))
            .withColumn("returningRate", F.col("returningUsers") / F.col("users")))


def sessions_per_user(sessions: DataFrame) -> DataFrame:
    """Per (category, userId): sessions, events, total seconds, first start, last end."""
    return sessions.groupBy("category", "userId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("sessionDurationSec").alias("totalSec"),
        F.min("sessionStartTime").alias("firstStart"),
        F.max("sessionEndTime").alias("lastEnd"))


def top_users_by_time(usage: DataFrame, top: int = 10) -> DataFrame:
    """Per category, users ranked ``top`` or better by minutes spent (ties kept)."""
    return (usage.where(F.col("userId").isNotNull() & F.col("userSpentMin").isNotNull())
            .withColumn("rank", rank_desc("userSpentMin", ["category"]))
            .where(F.col("rank") <= top))
