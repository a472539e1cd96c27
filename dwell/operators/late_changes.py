"""How much each batch of late rows changes the sessions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.spread import deal_out
from dwell.functions.timecols import utc_date
from dwell.operators.sessions import SESSION_GAP_SECONDS, SESSION_KEYS, joined_intervals, stretch_intervals

CHANGES = ["created", "extended", "filled", "bridged"]


def late_session_changes(events: DataFrame, since: date, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per arrival day from ``since`` on, how many sessions its rows created, extended, filled or bridged.

    A session that holds new rows is compared with those that its older rows formed: none
    (created), two or more (bridged), or one, whose first or last time moved (extended) or not
    (filled). Rows are first reduced to intervals, the sessions of one arrival day's rows within
    an hour. All intervals together form groups, and whatever a day changes stays inside one group.
    So all days are answered at once: a group is laid out for each day that brought it new rows.
    """
    arrived = F.when(utc_date("ingestTime") >= F.lit(since), utc_date("ingestTime"))  # null: before all batches
    size = events.count()
    parts = stretch_intervals(events.withColumn("arrived", arrived), gap_seconds, [*SESSION_KEYS, "arrived"], size)
    group = [*SESSION_KEYS, "groupSec"]
    groups = joined_intervals(deal_out(parts.drop("events"), size // 2, *SESSION_KEYS), gap_seconds)
    known = (groups.withColumn("days", F.collect_set("arrived").over(Window.partitionBy(*group)))
             .withColumn("batchDate", F.explode("days"))
             .where(F.col("arrived").isNull() | (F.col("arrived") <= F.col("batchDate")))
             .withColumn("isNew", F.col("arrived").eqNullSafe(F.col("batchDate"))))
    order = Window.partitionBy("batchDate", *group).orderBy("startSec", "endSec")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    if_old = lambda c: F.when(~F.col("isNew"), F.col(c))
    opens = lambda furthest: furthest.isNull() | (F.col("startSec") - furthest >= gap_seconds)
    sessions = (known.withColumns({"furthest": F.max("endSec").over(before), "oldFurthest": F.max(if_old("endSec")).over(before)})
                .withColumn("sessionSec", F.max(F.when(opens(F.col("furthest")), F.col("startSec"))).over(so_far))
                .groupBy("batchDate", *group, "sessionSec")
                .agg(F.max("isNew").alias("isNew"), F.count(F.when(~F.col("isNew") & opens(F.col("oldFurthest")), 1)).alias("olds"),
                     ((F.min("firstTime") < F.min(if_old("firstTime"))) | (F.max("lastTime") > F.max(if_old("lastTime")))).alias("moved"))
                .where("isNew"))
    change = (F.when(F.col("olds") == 0, "created").when(F.col("olds") > 1, "bridged").when(F.col("moved"), "extended").otherwise("filled"))
    untimed = events.where(F.col("eventTime").isNull() & arrived.isNotNull()).select(arrived.alias("batchDate"), F.lit("created").alias("change"))
    return sessions.select("batchDate", change.alias("change")).unionByName(untimed).groupBy("batchDate").agg(
        *[F.count(F.when(F.col("change") == c, 1)).alias(c) for c in CHANGES])
