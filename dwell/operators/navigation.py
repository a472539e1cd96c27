"""How users move between products, built on the rows of ``products.run_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.measures import null_safe_join, rank_desc
from dwell.functions.timecols import utc_date_of_seconds
from dwell.operators.products import DEFAULT_TOP, distinct_values, rank_products
from dwell.operators.sessions import SESSION_KEYS, second_timeline

NEXT_TOP = 3


def product_transitions(run_rows: DataFrame) -> DataFrame:
    """``fromProduct, toProduct, transitions, users`` over consecutive runs.

    A run start whose previous row has a non-null product is one move from that
    product; a null-product run breaks the chain. Rows of unknown users are
    left out.
    """
    moves = run_rows.where(
        F.col("userId").isNotNull() & F.col("isStart")
        & F.col("product").isNotNull() & F.col("prevProduct").isNotNull())
    return (moves.groupBy(F.col("prevProduct").alias("fromProduct"), F.col("product").alias("toProduct"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("userId").alias("users")))


def next_products(transitions: DataFrame, top: int = NEXT_TOP) -> DataFrame:
    """For each product, the next products ranked ``top`` or better by moves (ties kept)."""
    return (transitions.withColumn("rank", rank_desc("transitions", ["fromProduct"]))
            .where(F.col("rank") <= top)
            .select("fromProduct", "toProduct", "transitions", "rank"))


def run_sequences(run_rows: DataFrame) -> DataFrame:
    """Per (userId, run date): the user's run products in event order, one per run.

    The list is the output itself, so each (user, day) group is gathered in
    one task; its length is that user's runs in one day.
    """
    starts = run_rows.where(F.col("isStart") & F.col("sessionStart").isNotNull()
                            & F.col("userId").isNotNull())
    seq = (starts.groupBy("userId", utc_date_of_seconds("sessionStart").alias("runDate"))
           .agg(F.array_sort(F.collect_list(F.struct(F.col("run").alias("k"),
                                                     F.col("product").alias("p")))).alias("__s")))
    return seq.select("userId", "runDate", F.transform("__s", lambda s: s["p"]).alias("products"),
                      F.size("__s").cast("bigint").alias("runs"))


def cross_category_runs(run_rows: DataFrame) -> DataFrame:
    """Products whose runs carry two or more non-null categories.

    Per non-null product: ``runs`` (such mixed runs), ``users`` (their distinct
    users, a null user counting once) and ``categories`` (distinct non-null
    categories over them). A run is identified by its user and number.
    """
    labels = (run_rows.where(F.col("product").isNotNull() & F.col("category").isNotNull())
              .select("product", "userId", "run", "category").distinct())
    of_run = Window.partitionBy("userId", "run", "product").orderBy("category")
    # one row for each category of each run; the first one stands for the run
    mixed = (labels.withColumn("nth", F.row_number().over(of_run)).withColumn("more", F.lead(F.lit(1)).over(of_run).isNotNull())
             .where("nth > 1 or more"))
    return (mixed.groupBy("product").agg(
        F.count(F.when(F.col("nth") == 1, 1)).alias("runs"),
        F.count_distinct(F.coalesce(F.col("userId"), F.lit("\u0000null"))).alias("users"),
        F.count_distinct("category").alias("categories")))


def time_by_brand(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product totals per (category, brand) via the catalog's exact (product, category) match."""
    cat = catalog.select("product", "category", "brand", F.lit(True).alias("__hit"))
    joined = totals.join(cat, ["category", "product"], "left")
    return joined.groupBy("category", "brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("totalTimeSpent").alias("totalTimeSpent"),
        F.count(F.when(F.col("__hit").isNull(), 1)).alias("unmatched"))


def daily_top_products(runs: DataFrame, top: int = DEFAULT_TOP, size: int | None = None) -> DataFrame:
    """Top products per (run date, category) by distinct run lengths that start that day.

    ``size`` is as in ``products.distinct_values``.
    """
    dur = (F.col("sessionEnd") - F.col("sessionStart")).alias("d")
    distinct = distinct_values(runs.where(F.col("sessionStart").isNotNull()),
                               [utc_date_of_seconds("sessionStart").alias("runDate"), "category", "product", "userId", dur], size)
    totals = distinct.groupBy("runDate", "category", "product").agg(F.sum("d").alias("totalTimeSpent"))
    return (rank_products(totals, ["runDate", "category"]).where(F.col("rank") <= top)
            .select("runDate", "category", "product", "totalTimeSpent", "rank"))


def approx_top(totals: DataFrame, top: int = DEFAULT_TOP) -> DataFrame:
    """Exactly ``min(top, products)`` products per category with the largest totals.

    Ties at the cut are broken by product text, so the row count is fixed; the
    totals are exact, which lies within any error bound.
    """
    w = Window.partitionBy("category").orderBy(
        F.coalesce(F.col("totalTimeSpent"), F.lit(0)).desc(), F.col("product").asc_nulls_first())
    return (totals.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= top)
            .select("category", "product",
                    F.coalesce(F.col("totalTimeSpent"), F.lit(0)).cast("double").alias("approxTotal")))


def products_viewed_together(events: DataFrame) -> DataFrame:
    """Per category and pair of products: sessions that hold both, and how much more often than by chance.

    Sessions with the same products are counted together before pairs are formed.
    """
    seconds = second_timeline(events, extra={"products": F.collect_set("product")})
    timed = (seconds.where(F.col("userId").isNotNull()).groupBy(*SESSION_KEYS, "startSec")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("products")))).alias("products")).select("category", "products"))
    untimed = events.where(F.col("eventTime").isNull() & F.col("userId").isNotNull() & F.col("product").isNotNull())
    baskets = (timed.unionByName(untimed.select("category", F.array("product").alias("products"))).where(F.size("products") > 0)
               .groupBy("category", "products").agg(F.count(F.lit(1)).alias("n")))
    single = baskets.select("category", "n", F.explode("products").alias("product")).groupBy("category", "product").agg(F.sum("n").alias("n"))
    pairs = (baskets.select("category", "n", "products", F.posexplode("products").alias("i", "productA"))
             .select("category", "n", "productA", F.explode(F.expr("slice(products, i + 2, size(products))")).alias("productB"))
             .groupBy("category", "productA", "productB").agg(F.sum("n").alias("sessionsTogether")))
    total = baskets.groupBy("category").agg(F.sum("n").alias("total"))
    for side in ("A", "B"):
        pairs = null_safe_join(pairs, single.withColumnsRenamed({"product": f"product{side}", "n": f"sessions{side}"}), ["category", f"product{side}"])
    lift = F.col("sessionsTogether") * F.col("total") / (F.col("sessionsA") * F.col("sessionsB"))
    return null_safe_join(pairs, total, ["category"]).select(
        "category", "productA", "productB", "sessionsTogether", "sessionsA", "sessionsB", lift.alias("lift"))
