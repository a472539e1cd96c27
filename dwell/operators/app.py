"""The app's events: who the visitors are before they log in, and their sessions beside those of the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.operators import quality as Q
from dwell.operators.sessions import SESSION_GAP_SECONDS, SESSION_KEYS, second_timeline, session_table
from dwell.sources.events import LANDED_COLUMNS


def identify_anonymous(app_events: DataFrame) -> DataFrame:
    """One row per event of the app, with ``resolvedUserId``: its user or, before a login, who logs in next.

    Without a later login in the client session, the last user before counts. Of several users at
    one time, the least id does. Events without user and time stay anonymous.
    """
    once = app_events.dropDuplicates(["eventId"])
    session = Window.partitionBy("clientSessionId")
    user_then = F.min("userId").over(Window.partitionBy("clientSessionId", "eventTime"))
    login = F.when(F.col("userThen").isNotNull() & F.col("eventTime").isNotNull(), F.struct("eventTime", "userThen"))
    upto = (Window.unboundedPreceding, Window.currentRow)  # both frames only grow, so each takes one pass
    after = F.min(login).over(session.orderBy(F.desc_nulls_last("eventTime")).rangeBetween(*upto))
    before = F.max(login).over(session.orderBy(F.asc_nulls_last("eventTime")).rangeBetween(*upto))
    return (once.withColumn("userThen", user_then).withColumn("after", after).withColumn("before", before)
            .withColumn("resolvedUserId", F.when(F.col("userId").isNotNull(), F.col("userId"))
                        .when(F.col("eventTime").isNotNull(), F.coalesce("after.userThen", "before.userThen")))
            .drop("userThen", "after", "before"))


def cross_channel_sessions(shop_events: DataFrame, app_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions over web shop and app together, with how many events each channel has in them.

    Deliveries that landed twice count once, and anonymous app events count for the user who logs in.
    """
    app = (identify_anonymous(app_events).withColumn("userId", F.col("resolvedUserId"))
           .withColumn("ingestTime", F.lit(None).cast("timestamp")).select(*LANDED_COLUMNS))
    web = F.col("ingestTime").isNotNull().cast("long")  # every row of the web shop has one
    both = session_table(Q.dedupe_events(shop_events).unionByName(app), gap_seconds, extra={"webEvents": (web, "sum")})
    return both.select(*SESSION_KEYS, "sessionStartTime", "sessionEndTime", "sessionDurationSec", "webEvents",
                       (F.col("events") - F.col("webEvents")).alias("appEvents"), "startDate")


def session_rule_check(app_events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per category, where the inactivity rule and the app's own sessions agree, and where one splits the other.

    Both only meet in the seconds of a user's timeline, so rows are never joined.
    """
    known = app_events.where(F.col("userId").isNotNull() & F.col("eventTime").isNotNull())
    seconds = second_timeline(known, gap_seconds, extra={"clients": F.collect_set("clientSessionId")})
    meet = seconds.select(*SESSION_KEYS, "startSec", F.explode("clients").alias("client")).distinct()
    per_rule, per_client = Window.partitionBy(*SESSION_KEYS, "startSec"), Window.partitionBy(*SESSION_KEYS, "client")
    one = F.lit(1)
    meet = (meet.withColumn("clients", F.count(one).over(per_rule)).withColumn("rules", F.count(one).over(per_client))
            .withColumn("firstOfRule", F.min("client").over(per_rule) == F.col("client"))
            .withColumn("firstOfClient", F.min("startSec").over(per_client) == F.col("startSec")))
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    return meet.groupBy("category").agg(
        count("firstOfRule").alias("ruleSessions"), count("firstOfClient").alias("trackerSessions"),
        count("clients = 1 and rules = 1").alias("equalSessions"), count("firstOfClient and rules > 1").alias("splitSessions"),
        count("firstOfRule and clients > 1").alias("mergedSessions"))
