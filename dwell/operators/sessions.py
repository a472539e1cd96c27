"""Inactivity sessions per (category, userId).

A session starts at a group's first event and at every event whose whole-second
time is ``gap_seconds`` or more after the previous event's whole-second time
(so exactly 300 s splits, and 0.9 s and 300.1 s split although only 299.2 s
passed). Sessions have no length cap and other categories do not interrupt
them. A row without ``eventTime`` is a session of its own.

How it scales
-------------
A per-key window over raw rows sorts each user's whole history in one task, and
one automated account can hold a large share of all rows. Whether a session
splits depends only on the *distinct whole seconds* of a key, so the rows are
first reduced to a timeline of one row per (category, userId, second). That
aggregate combines map-side, and a key's timeline is bounded by the time span in
seconds, not by its number of rows. The gap window then runs over the timeline,
and rows get their session back through an equi-join on (category, userId,
second), which spreads even the heaviest key over its many seconds.

``sessionize_events`` and ``stretch_intervals`` sort rows within an hour of a key instead,
over more tasks the more rows there are, and link these stretches by one summary each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dwell.functions.measures import stable_id
from dwell.functions.spread import deal_out
from dwell.functions.timecols import epoch_seconds, utc_date

SESSION_GAP_SECONDS = 300
SESSION_KEYS = ["category", "userId"]
STRETCH_SECONDS = 3600


def second_timeline(events: DataFrame, gap_seconds: int | None = SESSION_GAP_SECONDS,
                    keys: list[str] | None = None, time_col: str = "eventTime",
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (keys, whole second) with events, and the session it opens into.

    Columns: keys, ``sec``, ``firstTime``/``lastTime`` (full-precision bounds of
    the second), ``events`` (rows in the second) and ``startSec``, the first
    second of the session holding this second (left out when ``gap_seconds``
    is None). ``extra`` adds aggregate columns computed per second.
    """
    keys = keys or SESSION_KEYS
    per_second = (
        events.where(F.col(time_col).isNotNull())
        .groupBy(*keys, epoch_seconds(time_col).alias("sec"))
        .agg(F.min(time_col).alias("firstTime"),
             F.max(time_col).alias("lastTime"),
             F.count(F.lit(1)).alias("events"),
             *[agg.alias(name) for name, agg in (extra or {}).items()])
    )
    if gap_seconds is None:
        return per_second
    w = Window.partitionBy(*keys).orderBy("sec")
    prev = F.lag("sec").over(w)
    opens = prev.isNull() | ((F.col("sec") - prev) >= gap_seconds)
    start = F.max(F.when(opens, F.col("sec"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return per_second.withColumn("startSec", start)


def stretch_intervals(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, keys: list[str] | None = None,
                      size: int | None = None) -> DataFrame:
    """The sessions of timed rows within stretches of an hour, for ``joined_intervals`` to put together.

    Columns: keys, ``startSec``, ``endSec``, ``firstTime``, ``lastTime``, ``events``. Rows move once,
    by key and stretch, and a key's intervals are far fewer than its seconds. ``size`` is the
    number of rows, where it is known.
    """
    keys = keys or SESSION_KEYS
    of_stretch = Window.partitionBy(*keys, "stretch").orderBy("sec")
    prev = F.lag("sec").over(of_stretch)
    opens = prev.isNull() | (F.col("sec") - prev >= gap_seconds)
    timed = (events.where(F.col("eventTime").isNotNull())
             .select(*keys, "eventTime", F.floor(epoch_seconds("eventTime") / STRETCH_SECONDS).alias("stretch")))
    return (deal_out(timed, events.count() if size is None else size, *keys, "stretch")
            .withColumn("sec", epoch_seconds("eventTime")).withColumn("opens", opens)
            .withColumn("startSec", F.max(F.when(F.col("opens"), F.col("sec"))).over(of_stretch.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "stretch", "startSec")
            .agg(F.max("sec").alias("endSec"), F.min("eventTime").alias("firstTime"), F.max("eventTime").alias("lastTime"),
                 F.count(F.lit(1)).alias("events")).drop("stretch"))


def joined_intervals(intervals: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                     keys: list[str] | None = None) -> DataFrame:
    """Intervals ``startSec`` to ``endSec`` with ``groupSec``, the first second of the session they form.

    An interval joins the session before it unless it starts ``gap_seconds`` or more
    after the furthest end so far.
    """
    w = Window.partitionBy(*(keys or SESSION_KEYS)).orderBy("startSec", "endSec")
    furthest = F.max("endSec").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("furthest").isNull() | (F.col("startSec") - F.col("furthest") >= gap_seconds)
    start = F.max(F.when(opens, F.col("startSec"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return intervals.withColumn("furthest", furthest).withColumn("groupSec", start).drop("furthest")


def timed_session_id(keys: list[str], start_sec: str | Column = "startSec") -> Column:
    """Id of a timed session: its keys and its first whole second."""
    return stable_id(*keys, F.lit("t"), start_sec)


def untimed_session_id(keys: list[str]) -> Column:
    """Id of a row without time: its own values plus its copy number among equal rows."""
    others = [c for c in ("product", "eventType") if c not in keys]
    return stable_id(*keys, F.lit("u"), *others,
                     F.unix_micros(F.col("ingestTime")), F.col("__copy"))


def untimed_rows(events: DataFrame, keys: list[str]) -> DataFrame:
    """Rows without ``eventTime``, numbered within sets of equal rows.

    Equal rows are separate sessions, so each needs its own id; numbering them
    within their set keeps the ids the same however the input is partitioned.
    """
    cols = [*keys, *[c for c in ("product", "eventType", "eventTime", "ingestTime") if c not in keys]]
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    return (events.where(F.col("eventTime").isNull())
            .withColumn("__copy", F.row_number().over(w)))


def _sessions_by_stretch(timed: DataFrame, size: int, gap_seconds: int, keys: list[str]) -> DataFrame:
    """Rows that have a time, with ``sessionStartTime`` and ``sessionEndTime``.

    Rows are sorted within an hour of a key. One summary row for each of these stretches tells
    which session comes in from earlier ones and where the last one ends.
    """
    plain = [f"__k{i}" for i in range(len(keys))]  # keys that are never null, one-to-one, for an equi-join
    of_stretch = [*plain, "__at"]
    in_order = Window.partitionBy(*of_stretch).orderBy("eventTime")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    apart = lambda later, earlier: epoch_seconds(later) - epoch_seconds(earlier) >= gap_seconds
    keyed = timed.withColumns({
        **{p: F.when(F.col(k).isNull(), "N").otherwise(F.concat(F.lit("V"), F.col(k).cast("string"))) for p, k in zip(plain, keys)},
        "__at": F.floor(epoch_seconds("eventTime") / STRETCH_SECONDS)})
    rows = (deal_out(keyed, size, *of_stretch)
            .withColumn("__opens", F.coalesce(apart("eventTime", F.lag("eventTime").over(in_order)), F.lit(False)))
            .withColumn("__nth", F.count(F.when(F.col("__opens"), 1)).over(so_far)))
    # of each session within a stretch, and of each stretch
    parts = rows.groupBy(*of_stretch, "__nth").agg(F.min("eventTime").alias("start"), F.max("eventTime").alias("end"))
    stretches = parts.groupBy(*of_stretch).agg(
        F.min("start").alias("first"), F.max("start").alias("lastStart"), F.min("end").alias("leadEnd"),
        F.max("end").alias("last"), F.max("__nth").alias("inner"))
    by_key = Window.partitionBy(*plain).orderBy("__at")
    after = Window.partitionBy(*plain).orderBy(F.col("__at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    has_start = F.col("opensFirst") | (F.col("inner") > 0)
    next_end = F.when(has_start, F.when(F.col("opensFirst"), F.col("before")).otherwise(F.col("leadEnd")))
    timeline = (deal_out(stretches, size // 4, *plain)
                .withColumn("before", F.lag("last").over(by_key))
                .withColumn("opensFirst", F.coalesce(apart("first", "before"), F.lit(True)))
                .withColumn("leadStart", F.when(F.col("opensFirst"), F.col("first")).otherwise(
                    F.max(F.when(has_start, F.when(F.col("inner") > 0, F.col("lastStart")).otherwise(F.col("first"))))
                    .over(by_key.rowsBetween(Window.unboundedPreceding, -1))))
                .withColumn("openEnd", F.coalesce(F.last(next_end, ignorenulls=True).over(after), F.max("last").over(after), F.col("last")))
                .select(*[F.col(c).alias(f"{c}t") for c in of_stretch], "leadStart", "openEnd", "inner"))
    of_part = Window.partitionBy(*of_stretch, "__nth")
    # text keys are read back from the plain ones, so that rows need not carry both
    as_given = {k: F.when(F.col(p).startswith("V"), F.expr(f"substring({p}, 2)")).alias(k)
                for k, p in zip(keys, plain) if timed.schema[k].dataType == StringType()}
    return (rows.withColumn("__start", F.min("eventTime").over(of_part)).withColumn("__end", F.max("eventTime").over(of_part))
            .join(timeline, on=[F.col(c) == F.col(f"{c}t") for c in of_stretch])
            .select(*[as_given.get(c, F.col(c)) for c in timed.columns],
                    F.when(F.col("__nth") == 0, F.col("leadStart")).otherwise(F.col("__start")).alias("sessionStartTime"),
                    F.when(F.col("__nth") == F.col("inner"), F.col("openEnd")).otherwise(F.col("__end")).alias("sessionEndTime")))


def sessionize_events(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                      keys: list[str] | None = None) -> DataFrame:
    """Every input row with ``sessionId``, ``sessionStartTime`` and ``sessionEndTime``.

    Repeated rows stay repeated. Rows with equal whole-second time in one group
    always share a session. Null keys form a group of their own.
    """
    keys = keys or SESSION_KEYS
    cols = events.columns
    timed = (
        _sessions_by_stretch(events.where(F.col("eventTime").isNotNull()), events.count(), gap_seconds, keys)
        .withColumn("sessionId", timed_session_id(keys, epoch_seconds("sessionStartTime")))
        .select(*cols, "sessionId", "sessionStartTime", "sessionEndTime")
    )
    untimed = (
        untimed_rows(events, keys)
        .withColumn("sessionId", untimed_session_id(keys))
        .withColumn("sessionStartTime", F.lit(None).cast("timestamp"))
        .withColumn("sessionEndTime", F.lit(None).cast("timestamp"))
        .select(*cols, "sessionId", "sessionStartTime", "sessionEndTime")
    )
    return timed.unionByName(untimed)


def assign_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                    keys: list[str] | None = None) -> DataFrame:
    """Every input row with its ``sessionId`` only."""
    out = sessionize_events(events, gap_seconds, keys)
    return out.select(*events.columns, "sessionId")


def add_session_bounds(sessions: DataFrame, ordered: bool = False,
                       keys: list[str] | None = None) -> DataFrame:
    """Rows that carry a ``sessionId`` plus the session's first and last event time.

    The window partitions by the session keys *and* the id, so a partitioning
    by the keys upstream is reused and an id shared by two users never merges
    their bounds. ``ordered=True`` sorts by session start, id and event time.
    """
    keys = keys or SESSION_KEYS
    w = Window.partitionBy(*keys, "sessionId")
    out = (sessions.withColumn("sessionStartTime", F.min("eventTime").over(w))
           .withColumn("sessionEndTime", F.max("eventTime").over(w)))
    return order_sessionized(out) if ordered else out


def order_sessionized(sessionized: DataFrame) -> DataFrame:
    """The display order of sessionized events: session start, id, event time."""
    return sessionized.orderBy(F.col("sessionStartTime").asc_nulls_first(),
                               F.col("sessionId"), F.col("eventTime").asc_nulls_first())


def session_table(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                  keys: list[str] | None = None,
                  extra: dict[str, tuple[Column, str]] | None = None) -> DataFrame:
    """One row per session: keys, sessionId, bounds, duration, event count, start date.

    Works from the timeline alone; rows are never joined back. ``extra`` adds
    per-session columns: ``name -> (row expression, "sum" | "min" | "max")``,
    combined over the session's rows in two steps (per second, then per
    session), so they stay partial aggregates.
    """
    keys = keys or SESSION_KEYS
    extra = extra or {}
    combine = {"sum": F.sum, "min": F.min, "max": F.max}
    timeline = second_timeline(events, gap_seconds, keys,
                               extra={n: combine[how](e) for n, (e, how) in extra.items()})
    timed = (
        timeline.groupBy(*keys, "startSec")
        .agg(F.min("firstTime").alias("sessionStartTime"),
             F.max("lastTime").alias("sessionEndTime"),
             (F.max("sec") - F.col("startSec")).alias("sessionDurationSec"),
             F.sum("events").alias("events"),
             *[combine[how](n).alias(n) for n, (_, how) in extra.items()])
        .withColumn("sessionId", timed_session_id(keys))
        .withColumn("startDate", utc_date("sessionStartTime"))
    )
    untimed = (
        untimed_rows(events.select(*keys, *[c for c in ("product", "eventType", "eventTime", "ingestTime")
                                              if c not in keys]), keys)
        .select(*keys, untimed_session_id(keys).alias("sessionId"),
                F.lit(None).cast("timestamp").alias("sessionStartTime"),
                F.lit(None).cast("timestamp").alias("sessionEndTime"),
                F.lit(None).cast("bigint").alias("sessionDurationSec"),
                F.lit(1).cast("bigint").alias("events"),
                F.lit(None).cast("date").alias("startDate"),
                *[e.alias(n) for n, (e, _) in extra.items()])
    )
    out_cols = [*keys, "sessionId", "sessionStartTime", "sessionEndTime",
                "sessionDurationSec", "events", "startDate", *extra]
    return timed.select(*out_cols).unionByName(untimed.select(*out_cols))


def session_durations(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                      keys: list[str] | None = None) -> DataFrame:
    """One row per session: keys, sessionId and sessionDurationSec (null without time).

    Rows move once, by key and hour; after that only the intervals of each hour do.
    """
    keys = keys or SESSION_KEYS
    size = events.count()
    intervals = deal_out(stretch_intervals(events, gap_seconds, keys, size), size // 2, *keys)
    timed = (joined_intervals(intervals, gap_seconds, keys).groupBy(*keys, "groupSec")
             .agg((F.max("endSec") - F.col("groupSec")).alias("sessionDurationSec"))
             .select(*keys, timed_session_id(keys, "groupSec").alias("sessionId"), "sessionDurationSec"))
    untimed = untimed_rows(events, keys).select(*keys, untimed_session_id(keys).alias("sessionId"),
                                                F.lit(None).cast("bigint").alias("sessionDurationSec"))
    return timed.unionByName(untimed)
