"""Events against the product catalog: repaired spelling, product ids, and time against sales."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dwell.functions.measures import null_safe_join


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def spelling_key(text: Column) -> Column:
    """What spellings of one name share: composed characters, no spaces at the ends, lower case."""
    return F.lower(F.btrim(_composed(text), F.lit(" ")))


def repaired_spellings(events: DataFrame, catalog: DataFrame, column: str) -> DataFrame:
    """``(column, repaired)`` for each text of ``column`` that is not in the catalog but matches a text there.

    Each different text is looked at once. If it matches several, the first in code-point order counts.
    """
    names = catalog.select(column).distinct()
    right = names.groupBy(spelling_key(F.col(column)).alias("key")).agg(F.min(column).alias("repaired"))
    return (events.select(column).distinct().join(names, column, "left_anti")
            .withColumn("key", spelling_key(F.col(column))).join(right, "key").select(column, "repaired"))


def conform_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row with ``category`` and ``product`` spelled as in the catalog, and its ``productId``.

    Texts without a match stay as they are. Of catalog rows with one name and category, the least id counts.
    The catalog and the spellings to repair are small and go to every task, so the events stay where they are.
    """
    columns, out = events.columns, events
    for column in ("category", "product"):
        out = (out.join(F.broadcast(repaired_spellings(events, catalog, column)), column, "left")
               .withColumn(column, F.coalesce("repaired", column)).drop("repaired"))
    ids = catalog.groupBy("product", "category").agg(F.min("productId").alias("productId"))
    return out.join(F.broadcast(ids), ["product", "category"], "left").select(*columns, "productId")


def time_and_sales(totals: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``totals`` (time per category and product) with the product's purchases and what they are worth at list price.

    Deliveries that landed twice count once. Without a list price, the value is unknown.
    """
    bought = events.where(F.col("eventType") == "purchase").distinct().groupBy("category", "product").agg(F.count(F.lit(1)).alias("purchases"))
    prices = catalog.groupBy("product", "category").agg(F.min_by("listPrice", "productId").alias("listPrice"))
    return (null_safe_join(totals, bought, ["category", "product"], "left").join(prices, ["product", "category"], "left")
            .withColumn("purchases", F.coalesce("purchases", F.lit(0)))
            .select("category", "product", "totalTimeSpent", "purchases", (F.col("purchases") * F.col("listPrice")).alias("listValue")))
