"""What users do on the way to a purchase: steps in order, carts left behind, and who comes back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.timecols import epoch_seconds, utc_date
from dwell.operators.distributions import FUNNEL_STEPS
from dwell.operators.sessions import SESSION_GAP_SECONDS, SESSION_KEYS, second_timeline

STEP_COUNTS = ["viewSessions", "clickSessions", "cartSessions", "purchaseSessions"]


def _step() -> Column:
    """The number of the funnel step that a row is, from 1; null for other event types."""
    return F.coalesce(*[F.when(F.col("eventType") == name, F.lit(i)) for i, name in enumerate(FUNNEL_STEPS, 1)])


def session_funnel(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per category: sessions, and how many of them take the first one, two, three and four steps in order.

    Steps at equal times count as in order, and other rows may lie between. A session's rows are
    never sorted as a whole: each second is reduced to what it adds, that is, the step reached
    at its end for each step reached before it, and the seconds are then read in order.
    """
    steps = F.array_sort(F.collect_set(F.when(_step().isNotNull(), F.struct("eventTime", _step().alias("step")))))
    seconds = second_timeline(events, gap_seconds, extra={"steps": steps})
    for before in range(len(FUNNEL_STEPS)):
        seconds = seconds.withColumn(f"from{before}", F.aggregate(
            "steps", F.lit(before), lambda at, s: F.when(s.step == at + 1, s.step).otherwise(at)))
    earlier = Window.partitionBy(*SESSION_KEYS, "startSec").orderBy("sec").rowsBetween(Window.unboundedPreceding, -1)
    for step in range(1, len(FUNNEL_STEPS) + 1):
        reached = F.col("from0") >= step
        for before in range(1, step):
            reached = reached | (F.coalesce(F.max(f"reached{before}").over(earlier), F.lit(False)) & (F.col(f"from{before}") >= step))
        seconds = seconds.withColumn(f"reached{step}", reached)
    names = [f"reached{i}" for i in range(1, len(FUNNEL_STEPS) + 1)]
    timed = seconds.groupBy(*SESSION_KEYS, "startSec").agg(*[F.max(c).alias(c) for c in names]).select("category", *names)
    untimed = events.where(F.col("eventTime").isNull()).select(
        "category", F.coalesce(_step() == 1, F.lit(False)).alias(names[0]), *[F.lit(False).alias(c) for c in names[1:]])
    return timed.unionByName(untimed).groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count(F.when(F.col(c), 1)).alias(n) for c, n in zip(names, STEP_COUNTS)])


def abandoned_carts(events: DataFrame) -> DataFrame:
    """``(userId, category, product, addedTime)`` of products put into the cart and neither removed nor bought since.

    A removal or purchase in the same microsecond counts as later. Rows without user, product or time are left out.
    """
    last = lambda *kinds: F.max(F.when(F.col("eventType").isin(*kinds), F.col("eventTime")))
    known = F.col("userId").isNotNull() & F.col("product").isNotNull() & F.col("eventTime").isNotNull()
    return (events.where(known & F.col("eventType").isin("add_to_cart", "remove_from_cart", "purchase"))
            .groupBy("userId", "category", "product")
            .agg(last("add_to_cart").alias("addedTime"), last("remove_from_cart", "purchase").alias("closedTime"))
            .where("addedTime > closedTime or (addedTime is not null and closedTime is null)").drop("closedTime"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen on a day (UTC), how many are active on each day since.

    A user is reduced to their set of active days before anything is counted.
    """
    days = (events.where(F.col("userId").isNotNull() & F.col("eventTime").isNotNull())
            .groupBy("userId").agg(F.collect_set(utc_date("eventTime")).alias("days")))
    active = (days.select(F.array_min("days").alias("cohortDate"), F.explode("days").alias("day"))
              .groupBy("cohortDate", F.date_diff("day", "cohortDate").alias("dayNumber")).agg(F.count(F.lit(1)).alias("activeUsers")))
    cohort = F.max(F.when(F.col("dayNumber") == 0, F.col("activeUsers"))).over(Window.partitionBy("cohortDate"))
    return (active.withColumn("cohortUsers", cohort)
            .select("cohortDate", "dayNumber", "cohortUsers", "activeUsers", (F.col("activeUsers") / F.col("cohortUsers")).alias("retentionRate")))


def purchase_journeys(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, category and product bought: when it was first seen and first bought, and the visits until then.

    A visit is a session, as the user's whole timeline in the category gives it, with an event on
    the product no later than the purchase. Rows are joined with sessions second by second, and
    each product keeps one row per second, so no user's history is gathered in one place.
    """
    known = events.where(F.col("userId").isNotNull() & F.col("eventTime").isNotNull())
    keys = ["userId", "category", "product"]
    seen = (known.where(F.col("product").isNotNull()).groupBy(*keys, epoch_seconds("eventTime").alias("sec"))
            .agg(F.min("eventTime").alias("firstTime"), F.min(F.when(F.col("eventType") == "purchase", F.col("eventTime"))).alias("bought")))
    bought = Window.partitionBy(*keys)
    seen = seen.withColumn("purchaseTime", F.min("bought").over(bought)).where("firstTime <= purchaseTime")
    sessions = second_timeline(known, gap_seconds).select(F.col("userId").alias("u"), F.col("category").alias("c"), F.col("sec").alias("s"), "startSec")
    at = (F.col("userId") == F.col("u")) & (F.col("sec") == F.col("s")) & F.col("category").eqNullSafe(F.col("c"))
    return (seen.join(sessions, at).groupBy(*keys)
            .agg(F.min("firstTime").alias("firstSeenTime"), F.min("purchaseTime").alias("purchaseTime"), F.countDistinct("startSec").alias("visits"))
            .select(*keys, "firstSeenTime", "purchaseTime",
                    (epoch_seconds("purchaseTime") - epoch_seconds("firstSeenTime")).alias("decisionSec"), "visits"))
