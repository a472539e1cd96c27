"""Distributions of session length and time between events, per category and period.

All inputs are per-session tables from ``sessions.session_table`` or the
per-second timeline, so no report reorders raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.measures import (HIGH_MINUTES, LOW_MINUTES, bucket_counts,
                                      rounded_seconds, seconds_to_minutes, time_bucket)
from dwell.functions.timecols import week_start
from dwell.operators.sessions import SESSION_GAP_SECONDS, SESSION_KEYS, second_timeline

PERCENTILES = [0.5, 0.9, 0.99]
GAP_CANDIDATES = [60, 300, 900, 1800, 3600]
HISTOGRAM_OPEN_BIN = 60


def duration_percentiles(sessions: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 of non-null durations per category, interpolated at p(n-1).

    Spark's exact ``percentile`` keeps one counter per distinct value, and
    durations are whole seconds within the data's time span, so memory per
    category stays bounded however many sessions there are.
    """
    p = F.percentile("sessionDurationSec", F.array(*[F.lit(x) for x in PERCENTILES]))
    return (sessions.where(F.col("sessionDurationSec").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("sessions"), p.alias("__p"))
            .select("category", "sessions", *[F.col("__p")[i].alias(n) for i, n in
                                              enumerate(["p50", "p90", "p99"])]))


def product_dwell_percentiles(runs: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 of how long users stay on each product, per category; every run counts.

    Expects one row per run, as ``product_run_durations`` gives with ``count_repeats``. Runs are counted
    per length first, so memory per product is one counter for each different length.
    """
    counts = (runs.where(F.col("sessionDurationSec").isNotNull())
              .groupBy("category", "product", "sessionDurationSec").agg(F.count(F.lit(1)).alias("__n")))
    p = F.percentile("sessionDurationSec", F.array(*[F.lit(x) for x in PERCENTILES]), F.col("__n"))
    return (counts.groupBy("category", "product")
            .agg(F.sum("__n").alias("runs"), p.alias("__p"))
            .select("category", "product", "runs", *[F.col("__p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """p50, p90, p99 per category as durations that occur: those at the whole positions nearest p(n-1).

    Sessions are counted per distinct duration first. A category has no more of those
    than seconds in its time span, so its sessions are never sorted as a whole.
    """
    counts = (sessions.where(F.col("sessionDurationSec").isNotNull())
              .groupBy("category", "sessionDurationSec").agg(F.count(F.lit(1)).alias("__n")))
    upto = Window.partitionBy("category").orderBy("sessionDurationSec").rowsBetween(Window.unboundedPreceding, 0)
    placed = (counts.withColumn("__upto", F.sum("__n").over(upto))
              .withColumn("sessions", F.sum("__n").over(Window.partitionBy("category"))))
    return placed.groupBy("category", "sessions").agg(*[
        F.min(F.when(F.col("__upto") > F.round((F.col("sessions") - 1) * p), F.col("sessionDurationSec"))).alias(n)
        for p, n in zip(PERCENTILES, ["p50", "p90", "p99"])])


def duration_histogram(sessions: DataFrame, open_bin: int = HISTOGRAM_OPEN_BIN) -> DataFrame:
    """Sessions per category and whole-minute bin; bin ``open_bin`` holds the rest."""
    b = F.least(F.floor(F.col("sessionDurationSec") / 60), F.lit(open_bin)).cast("int")
    return (sessions.where(F.col("sessionDurationSec").isNotNull())
            .groupBy("category", b.alias("bin")).agg(F.count(F.lit(1)).alias("sessions")))


def inter_event_gaps(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Gaps between a user's consecutive timed events per category.

    ``gaps``, ``underGap`` (below ``gap_seconds``) and interpolated p50, p90 and
    p99. Built from the per-second timeline: a second with k rows adds k-1 gaps
    of 0, and each later second one gap to the second before. Percentiles take
    those as weighted values, so no user's rows are ever sorted as a whole.
    """
    timeline = second_timeline(events, None, SESSION_KEYS)
    w = Window.partitionBy(*SESSION_KEYS).orderBy("sec")
    weighted = timeline.select(
        "category", "events", (F.col("sec") - F.lag("sec").over(w)).alias("step"))
    gaps = (weighted.where(F.col("events") > 1)
            .select("category", F.lit(0).cast("bigint").alias("gap"), (F.col("events") - 1).alias("w"))
            .unionByName(weighted.where(F.col("step").isNotNull())
                         .select("category", F.col("step").alias("gap"), F.lit(1).cast("bigint").alias("w"))))
    p = F.percentile("gap", F.array(*[F.lit(x) for x in PERCENTILES]), F.col("w"))
    return (gaps.groupBy("category")
            .agg(F.sum("w").cast("bigint").alias("gaps"),
                 F.sum(F.when(F.col("gap") < gap_seconds, F.col("w")).otherwise(0)).cast("bigint")
                 .alias("underGap"),
                 p.alias("__p"))
            .select("category", "gaps", "underGap",
                    *[F.col("__p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def gap_sensitivity(events: DataFrame, gaps: list[int] | None = None) -> DataFrame:
    """Sessions and mean duration per category for several inactivity gaps.

    A session starts at every step of the per-second timeline that reaches the gap,
    and the other steps add up to the time inside sessions, so one pass over the steps
    answers every gap. Rows without time are one session each under every gap.
    """
    gaps = gaps or GAP_CANDIDATES
    w = Window.partitionBy(*SESSION_KEYS).orderBy("sec")
    steps = second_timeline(events, None, SESSION_KEYS).select(
        "category", (F.col("sec") - F.lag("sec").over(w)).alias("step"))
    inside = {g: F.coalesce(F.col("step") < g, F.lit(False)) for g in gaps}
    per_category = steps.groupBy("category").agg(
        *[F.count(F.when(~inside[g], 1)).alias(f"n{g}") for g in gaps],
        *[F.sum(F.when(inside[g], F.col("step")).otherwise(0)).alias(f"d{g}") for g in gaps])
    timed = (per_category.select("category", F.explode(F.array(*[
        F.struct(F.lit(g).alias("gapSec"), F.col(f"n{g}").alias("sessions"), F.col(f"d{g}").alias("dsum"))
        for g in gaps])).alias("g"))
        .select("g.gapSec", "category", "g.sessions", "g.dsum", F.col("g.sessions").alias("dn")))
    untimed = (events.where(F.col("eventTime").isNull()).groupBy("category")
               .agg(F.count(F.lit(1)).alias("sessions"))
               .select(F.explode(F.array(*[F.lit(g) for g in gaps])).alias("gapSec"), "category",
                       "sessions", F.lit(None).cast("bigint").alias("dsum"),
                       F.lit(0).cast("bigint").alias("dn")))
    return (timed.unionByName(untimed)
            .groupBy("gapSec", "category")
            .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                 (F.sum("dsum") / F.sum("dn")).alias("meanDurationSec"))
            .select(F.col("gapSec").cast("int"), "category", "sessions", "meanDurationSec"))


def bounce_rate(sessions: DataFrame) -> DataFrame:
    """Per category: timed sessions, those lasting 0 s, and their share."""
    return (sessions.where(F.col("sessionDurationSec").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("sessionDurationSec") == 0, 1)).alias("bounces"))
            .withColumn("bounceRate", F.col("bounces") / F.col("sessions")))


def purchase_share(sessions_with_purchases: DataFrame) -> DataFrame:
    """Per category: sessions, sessions with a purchase row, and their share.

    Expects a ``purchases`` column counting the session's purchase rows.
    """
    return (sessions_with_purchases.groupBy("category")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("purchases") > 0, 1)).alias("purchaseSessions"))
            .withColumn("purchaseRate", F.col("purchaseSessions") / F.col("sessions")))


def entry_exit_products(sessions_with_edges: DataFrame) -> DataFrame:
    """Per (category, product): sessions that start on it and sessions that end on it.

    Expects ``entry`` and ``exit`` structs whose ``product`` field is the first
    and last row's product in (eventTime, product) order.
    """
    ends = (sessions_with_edges.select("category", F.col("entry.product").alias("product"),
                                       F.lit(1).alias("en"), F.lit(0).alias("ex"))
            .unionByName(sessions_with_edges.select("category", F.col("exit.product").alias("product"),
                                                    F.lit(0).alias("en"), F.lit(1).alias("ex"))))
    return ends.groupBy("category", "product").agg(
        F.sum("en").cast("bigint").alias("entries"), F.sum("ex").cast("bigint").alias("exits"))


def daily_mean_duration(sessions: DataFrame) -> DataFrame:
    """Per (start date, category): mean timed session duration, rounded half up."""
    return (sessions.where(F.col("startDate").isNotNull())
            .groupBy("startDate", "category")
            .agg(rounded_seconds(F.avg("sessionDurationSec")).alias("medianDurationSec")))


def daily_rollup(sessions: DataFrame) -> DataFrame:
    """Per (start date, category): sessions, distinct users, total and mean duration."""
    return (sessions.where(F.col("startDate").isNotNull())
            .groupBy("startDate", "category")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.countDistinct("userId").alias("users"),
                 F.sum("sessionDurationSec").alias("totalDurationSec"),
                 rounded_seconds(F.avg("sessionDurationSec")).alias("meanDurationSec")))


def weekly_bucket_counts(sessions: DataFrame, low: float = LOW_MINUTES,
                         high: float = HIGH_MINUTES) -> DataFrame:
    """User bucket counts per (Monday of the start week, category)."""
    usage = (sessions.where(F.col("startDate").isNotNull())
             .groupBy(week_start("startDate").alias("weekStart"), "category", "userId")
             .agg(seconds_to_minutes(F.sum("sessionDurationSec")).alias("m"))
             .withColumn("bucket", time_bucket("m", low, high)))
    return bucket_counts(usage, ["weekStart", "category"])


def approx_distinct_users(events: DataFrame, by: list[str], log2_size: int = 14) -> DataFrame:
    """Distinct non-null users per group, from one mergeable sketch of ``2 ** log2_size`` cells each.

    Small groups come out exact and large ones within a few percent, in a single scan.
    """
    return (events.where(F.col("userId").isNotNull()).groupBy(*by)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(log2_size))).cast("double").alias("approxUsers")))


def sample_users(sessions: DataFrame, fraction: float = 0.01, seed: str = "dwell") -> DataFrame:
    """Sessions of a deterministic random sample of non-null users.

    Each user is kept when a 64-bit hash of (seed, userId) falls below
    ``fraction`` of the hash range, so a user's text alone decides, the sample
    is the same on every run, and all of a user's sessions stay together.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("userId")), F.lit(1_000_000_007))
    return sessions.where(F.col("userId").isNotNull() & (h < F.lit(fraction * 1_000_000_007)))


# Funnel steps of a shop visit, as event types exactly as the tracker sends them.
FUNNEL_STEPS = ["view", "click", "add_to_cart", "purchase"]


def funnel_extras() -> dict:
    """Per-session counters of each funnel step, for ``session_table(extra=...)``."""
    return {f"n_{s}": (F.when(F.col("eventType") == s, 1).otherwise(0), "sum") for s in FUNNEL_STEPS}


def category_funnel(sessions_with_steps: DataFrame) -> DataFrame:
    """Per category: sessions, and sessions holding each funnel step at least once."""
    names = {"view": "withView", "click": "withClick", "add_to_cart": "withCart", "purchase": "withPurchase"}
    return sessions_with_steps.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(F.when(F.col(f"n_{s}") > 0, 1)).alias(names[s]) for s in FUNNEL_STEPS])
