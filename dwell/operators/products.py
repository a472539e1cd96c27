"""Product runs and the time users spend on products.

A *run* is a user's uninterrupted stretch of events on one product. Per user,
events are ordered by ``eventTime`` (nulls first), ties by product, category and
eventType (nulls first). A run starts at the user's first event and wherever
the product differs from the previous event's product, or either is null.
Category is ignored and runs have no timeout.

``sessionStart`` is the run's first time in whole epoch seconds; a run that
begins with a null time (those rows come first) has a null start.
``sessionEnd`` is the latest whole second among the user's rows with the same
``sessionStart``, so runs that start in one second share the later end.

How it scales
-------------
Ordering one user's rows in a single task breaks on a heavy account, so the
work is split into stretches of an hour (userId, stretch), dealt out over more
tasks the more rows there are:

1. A window over a stretch orders its rows and marks the run starts inside it.
2. Each stretch is reduced to a summary row: first and last product, and where
   its runs start and end. A user has 24 summaries a day at most.
3. A window over a user's summaries links each stretch to the previous one:
   whether its first row starts a run, the start carried in from earlier
   stretches, and where the run ends.
4. Rows get their start and end through an equi-join on (userId, stretch), whose
   row side is already partitioned by step 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.measures import rank_desc
from dwell.functions.spread import deal_out
from dwell.functions.timecols import epoch_seconds

DEFAULT_TOP = 10


def _order(tie_break) -> list[str]:
    return ["eventTime", *tie_break]


def _differs(a: Column, b: Column) -> Column:
    """True when either value is null or they differ: the run-start test."""
    return a.isNull() | b.isNull() | (a != b)


# Non-null stand-ins for the grouping keys, so that the window, the summaries and the
# join back all partition on the same plain columns (a null-safe join would hash other
# expressions and shuffle the rows again). The user key prefixes a null flag to the text,
# which keeps it one-to-one; rows without time are a stretch of their own before all others.
NO_SECOND = -(2 ** 63)
STRETCH_SECONDS = 3600
STRETCH = ("__uk", "__at")  # the columns by which rows are dealt out


def user_key() -> Column:
    """``userId`` as text that is never null, different for every user and for none."""
    return F.concat(F.when(F.col("userId").isNull(), F.lit("N")).otherwise(F.lit("V")),
                    F.coalesce(F.col("userId"), F.lit("")))


def _user_of(key: str) -> Column:
    """The ``userId`` that ``user_key`` was made from, so that rows need not carry both."""
    return F.when(F.col(key).startswith("V"), F.expr(f"substring({key}, 2)"))


def run_rows(events: DataFrame, tie_break: tuple[str, ...] = ("product",), size: int | None = None,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with their run data, for the run-based reports.

    Adds ``sessionStart``, ``sessionEnd``, ``prevProduct`` (product of the
    previous row in the user's order, null for the first row), ``isStart``
    (the row opens a run) and ``run`` (the number of the row's run among the user's).

    ``tie_break`` orders events with equal ``eventTime`` within a user. Rows of equal time
    and product belong to the same run in any order, so further columns need no sorting.
    ``size`` is the number of rows, or a bound of it, where counting them would cost a join.
    ``keep`` names further columns of this step to return, such as those of ``STRETCH``.
    """
    size = events.count() if size is None else size
    in_order = Window.partitionBy("__uk", "__at").orderBy(*[F.col(c).asc_nulls_first() for c in _order(tie_break)])
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    first_row, leading = F.col("__nth") == 1, F.col("__starts") == 0
    keyed = (
        events.withColumn("__uk", user_key())
        .withColumn("__at", F.coalesce(F.floor(epoch_seconds("eventTime") / STRETCH_SECONDS).cast("bigint"), F.lit(NO_SECOND).cast("bigint")))
    )
    rows = (
        deal_out(keyed, size, "__uk", "__at")
        .withColumn("__sec", epoch_seconds("eventTime"))
        .withColumn("__nth", F.row_number().over(in_order))
        .withColumn("__prev", F.lag("product").over(in_order))
        .withColumn("__isLast", F.lead(F.lit(1)).over(in_order).isNull())
        .withColumn("__inner", ~first_row & _differs(F.col("product"), F.col("__prev")))
        .withColumn("__starts", F.count(F.when(F.col("__inner"), 1)).over(so_far))
        # the second in which the row's run starts, if that is in this stretch
        .withColumn("__start", F.coalesce(F.max(F.when(F.col("__inner"), F.col("__sec"))).over(so_far), F.min("__sec").over(so_far)))
    )
    stretches = rows.groupBy("__uk", "__at").agg(
        F.max(F.when(first_row, F.col("product"))).alias("firstProduct"),
        F.max(F.when(F.col("__isLast"), F.col("product"))).alias("lastProduct"),
        F.max("__starts").alias("inner"),
        F.max("__start").alias("lastStart"),
        F.max("__sec").alias("lastSec"),
        F.max(F.when(leading, F.col("__sec"))).alias("leadEnd"),
    )
    by_user = Window.partitionBy("__uk").orderBy("__at")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    has_start = F.col("startsFirst") | (F.col("inner") > 0)
    # The next stretch holding a run start, found with a growing frame over the stretches in
    # descending order: Spark updates such a frame row by row.
    after = Window.partitionBy("__uk").orderBy(F.col("__at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_start = F.last(F.when(has_start, F.struct(F.when(F.col("startsFirst"), F.col("prevSec")).otherwise(F.col("leadEnd")).alias("end"))),
                        ignorenulls=True).over(after)
    timeline = (
        deal_out(stretches, size // 4, "__uk")
        .withColumn("prevLast", F.lag("lastProduct").over(by_user))
        .withColumn("prevSec", F.lag("lastSec").over(by_user))
        .withColumn("startsFirst", _differs(F.col("firstProduct"), F.col("prevLast")))
        .withColumn("leadStart", F.max(F.when(has_start, F.col("lastStart"))).over(before))
        .withColumn("runsBefore", F.coalesce(F.sum(F.col("inner") + F.col("startsFirst").cast("int")).over(before), F.lit(0)))
        .withColumn("next", next_start)
        # end of the runs that are open at the end of this stretch
        .withColumn("openEnd", F.when(F.col("next").isNull(), F.greatest("lastSec", F.max("lastSec").over(after))).otherwise(F.col("next.end")))
        .select(F.col("__uk").alias("__tu"), F.col("__at").alias("__ta"), "startsFirst", "inner", "lastStart", "leadEnd",
                "prevLast", "leadStart", "runsBefore", "openEnd")
    )
    joined = (rows.withColumn("__end", F.max("__sec").over(Window.partitionBy("__uk", "__at", "__start")))
              .join(timeline, on=[F.col("__uk") == F.col("__tu"), F.col("__at") == F.col("__ta")]))
    carried = leading & ~F.col("startsFirst")
    return joined.select(
        *[_user_of("__uk").alias(c) if c == "userId" else F.col(c) for c in events.columns],
        F.when(carried, F.col("leadStart")).otherwise(F.col("__start")).alias("sessionStart"),
        F.when(carried & (F.col("inner") > 0), F.col("leadEnd"))
        .when(F.col("__start").eqNullSafe(F.col("lastStart")), F.col("openEnd"))
        .otherwise(F.col("__end")).alias("sessionEnd"),
        F.when(first_row, F.col("prevLast")).otherwise(F.col("__prev")).alias("prevProduct"),
        (F.col("__inner") | (first_row & F.col("startsFirst"))).alias("isStart"),
        (F.col("runsBefore") + F.col("startsFirst").cast("int") + F.col("__starts")).alias("run"),
        *keep,
    )


def product_runs(events: DataFrame, tie_break: tuple[str, ...] = ("product",), size: int | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Every input row plus ``sessionStart`` and ``sessionEnd`` (bigint epoch seconds).

    ``tie_break`` orders events with equal ``eventTime`` within a user. Rows of equal time
    and product have the same bounds in any order, so further columns need no sorting.
    ``size`` and ``keep`` are as in ``run_rows``.
    """
    return run_rows(events, tie_break, size, keep).select(
        *events.columns, "sessionStart", "sessionEnd", *keep)


def distinct_values(runs: DataFrame, columns: list, size: int | None = None) -> DataFrame:
    """The different values of ``columns`` among the rows of ``runs``.

    With ``size``, the number of rows, ``runs`` must have kept ``STRETCH``. Repeats within a
    stretch then go before anything is moved, and the rest takes more tasks the more rows there are.
    """
    if size is None:
        return runs.select(*columns).distinct()
    values = runs.select(*STRETCH, *columns).distinct().drop(*STRETCH)
    return deal_out(values, size // 2, *values.columns).distinct()


def product_run_durations(runs: DataFrame, count_repeats: bool = False, size: int | None = None) -> DataFrame:
    """Distinct run lengths per (category, product, userId).

    By default two runs of one user on one product with equal length count once
    (the combination is distinct on the length only). ``count_repeats=True``
    keeps ``sessionStart`` in the key, so every run start counts.
    ``size`` is as in ``distinct_values``.
    """
    dur = (F.col("sessionEnd") - F.col("sessionStart")).alias("sessionDurationSec")
    return distinct_values(runs, ["category", "product", "userId", *["sessionStart"] * count_repeats, dur], size)


def durations_of(events: DataFrame, count_repeats: bool = False) -> DataFrame:
    """``product_run_durations`` of the runs of ``events``, which are counted once for both steps."""
    size = events.count()
    return product_run_durations(product_runs(events, size=size, keep=STRETCH), count_repeats, size)


def product_time_spent(durations: DataFrame) -> DataFrame:
    """``category, product, totalTimeSpent``: summed run lengths; null if all are null."""
    return durations.groupBy("category", "product").agg(
        F.sum("sessionDurationSec").alias("totalTimeSpent"))


def rank_products(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Adds ``rank`` by ``totalTimeSpent`` descending within ``by`` (default the category).

    Ties share a rank and leave gaps; null totals rank last.
    """
    return totals.withColumn("rank", rank_desc("totalTimeSpent", by or ["category"]))


def top_products(ranked: DataFrame, top: int = DEFAULT_TOP) -> DataFrame:
    """``category, product, rank`` for rank at most ``top``; ties can exceed ``top`` rows.

    Filtering a rank window on a literal lets Spark plan a per-group limit
    before the exchange.
    """
    return ranked.where(F.col("rank") <= top).select("category", "product", "rank")


def order_top_products(top: DataFrame) -> DataFrame:
    """Display order: category, then rank."""
    return top.orderBy(F.col("category").asc_nulls_first(), "rank")
