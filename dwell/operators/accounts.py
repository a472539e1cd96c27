"""User accounts as such: which belong together, and which a program drives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.operators.sessions import SESSION_GAP_SECONDS, second_timeline
from dwell.plans.storage import cut_lineage


def connected_by(links: DataFrame, item: str, over: str) -> DataFrame:
    """``(item, node)`` for all items of ``links``; items joined by a chain of shared ``over`` values have one node.

    Each round draws a new random order of the nodes and merges every node into the first
    of those it shares a value with, itself included. A fixed part of the nodes goes in each
    round on average, and one of each open group at least, so long chains end as well. Values
    that one node holds alone are done. Only minima are taken, so pairs are never listed.
    """
    links = links.select(item, over).distinct()
    nodes = cut_lineage(links.select(item).distinct().withColumn("node", F.col(item)))
    links = cut_lineage(links.where(F.col(over).isNotNull()).withColumnRenamed(item, "node"))
    rounds = 0
    while True:
        place = F.struct(F.xxhash64(F.lit(rounds), "node").alias("at"), F.col("node").alias("to"))
        first = (links.groupBy(over).agg(F.min(place).alias("first"), F.min("node").alias("low"), F.max("node").alias("high"))
                 .where("low < high").select(over, "first"))
        links = cut_lineage(links.join(first, over))
        if links.isEmpty():
            return nodes
        merged = cut_lineage(links.groupBy("node").agg(F.min("first").getField("to").alias("to")))
        nodes = cut_lineage(nodes.join(merged, "node", "left").select(item, F.coalesce("to", "node").alias("node")))
        links = links.join(merged, "node").select(F.col("to").alias("node"), over).distinct()
        rounds += 1


def account_groups(app_events: DataFrame) -> DataFrame:
    """Every user with its group: all users connected by shared devices, directly or through others.

    A group is named by its least user. Rows without a user are left out; a user without any
    device is a group alone.
    """
    seen = app_events.where(F.col("userId").isNotNull()).select("userId", "deviceId").distinct()
    nodes = connected_by(seen, "userId", "deviceId")
    # all users of a device are in one group, so any of them tells where the device belongs
    devices = (seen.where(F.col("deviceId").isNotNull()).groupBy("deviceId").agg(F.min("userId").alias("userId"))
               .join(nodes, "userId").groupBy("node").agg(F.count(F.lit(1)).alias("devices")))
    groups = nodes.groupBy("node").agg(F.min("userId").alias("groupId"), F.count(F.lit(1)).alias("users"))
    return (nodes.join(groups, "node").join(devices, "node", "left")
            .select("userId", "groupId", "users", F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))


MIN_PAUSES = 30  # pauses within visits that it takes to judge how an account clicks
OUTLIER = 3.5  # usual limit for distances from the median, in robust standard deviations


def clicking_habits(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user: seconds with a click, visits, clicks of the longest visit, and the pauses within visits.

    Visits end after ``gap_seconds`` without any click, whatever the category. ``pauseVariation`` is
    the standard deviation of the pauses over their mean: about 1 for people, 0 for a clockwork.
    """
    seconds = second_timeline(events.where(F.col("userId").isNotNull()), gap_seconds, ["userId"])
    pause = F.col("sec") - F.lag("sec").over(Window.partitionBy("userId").orderBy("sec"))
    visits = (seconds.withColumn("pause", F.when(F.col("sec") > F.col("startSec"), pause)).groupBy("userId", "startSec")
              .agg(F.count(F.lit(1)).alias("clicks"), F.count("pause").alias("n"), F.sum("pause").alias("s"),
                   F.sum(F.col("pause") * F.col("pause")).alias("squares")))
    mean = F.sum("s") / F.nullif(F.sum("n"), F.lit(0))
    spread = F.sqrt(F.greatest(F.sum("squares") / F.nullif(F.sum("n"), F.lit(0)) - mean * mean, F.lit(0.0)))
    return visits.groupBy("userId").agg(
        F.sum("clicks").alias("clickSeconds"), F.count(F.lit(1)).alias("visits"), F.max("clicks").alias("longestVisit"),
        F.sum("n").alias("pauses"), mean.alias("meanPauseSec"), (spread / mean).alias("pauseVariation"))


def automated_accounts(events: DataFrame, min_pauses: int = MIN_PAUSES, limit: float = OUTLIER) -> DataFrame:
    """Every user's clicking habits, how far they lie from those of most users, and whether a program clicks.

    Programs stay longer, click faster and pause more evenly. Each of the three is measured from
    the median of all accounts with ``min_pauses`` or more, by their quartiles and on a log scale;
    ``score`` is the smallest distance, so all signs have to agree. How much an account clicks
    in all doesn't count: a busy customer isn't a program. Accounts with fewer pauses have
    no score and count as people, as do all rows of a table whose accounts are all alike.
    """
    habits = cut_lineage(clicking_habits(events))
    enough = F.col("pauses") >= min_pauses
    signs = [F.log("longestVisit"), -F.log("meanPauseSec"), -F.log(F.greatest("pauseVariation", F.lit(0.01)))]
    usual = habits.where(enough).agg(F.array(*[F.percentile_approx(s, [0.25, 0.5, 0.75], 10000) for s in signs])).scalar()

    def distance(i: int, sign: Column) -> Column:
        quartiles = usual[i]
        return (sign - quartiles[1]) / F.nullif((quartiles[2] - quartiles[0]) / 1.349, F.lit(0.0))

    return (habits.withColumn("score", F.when(enough, F.array_min(F.array(*[distance(i, s) for i, s in enumerate(signs)]))))
            .withColumn("automated", F.coalesce(F.col("score") >= limit, F.lit(False))))
