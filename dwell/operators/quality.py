"""Data-quality checks on landed events: copies, nulls, catalog matches, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions.timecols import utc_date

LATE_AFTER_SECONDS = 2 * 3600


def dedupe_events(events: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls, text compared exactly.

    Rows that differ only in ``ingestTime`` are separate clicks and stay. The
    aggregate combines map-side, so a heavy account's copies shrink before the
    shuffle.
    """
    return events.distinct()


def null_audit(events: DataFrame) -> DataFrame:
    """``columnName, totalRows, nullRows, emptyRows`` for every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for f in events.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.length(F.col(f.name)) == 0, 1)).alias(f"e__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e__{f.name}"))
    one_row = events.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(f.name).alias("columnName"),
                 F.col(f"n__{f.name}").alias("nullRows"),
                 F.col(f"e__{f.name}").alias("emptyRows"))
        for f in events.schema.fields
    ])
    return (one_row.select(F.col("__total").alias("totalRows"), F.inline(per_column))
            .select("columnName", "totalRows", "nullRows", "emptyRows"))


def catalog_mismatches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose (product, category) text is not a catalog entry, with ``reason``.

    ``missing_value`` when product or category is null; ``unknown_product`` when
    no catalog row has the product in any category; else ``category_mismatch``.
    Texts compare exactly. The catalog is a fixed, small table.
    """
    pairs = catalog.select("product", "category").distinct().withColumn("__pair", F.lit(True))
    names = catalog.select("product").distinct().withColumn("__known", F.lit(True))
    out = (events.join(pairs, ["product", "category"], "left")
           .join(names, ["product"], "left")
           .where(F.col("__pair").isNull()))
    reason = (F.when(F.col("product").isNull() | F.col("category").isNull(), "missing_value")
              .when(F.col("__known").isNull(), "unknown_product")
              .otherwise("category_mismatch"))
    return out.select(*events.columns, reason.alias("reason"))


def unviewed_catalog_products(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Catalog rows that no event names with exactly the same product and category."""
    seen = events.select("product", "category").where(
        F.col("product").isNotNull() & F.col("category").isNotNull()).distinct()
    return (catalog.join(seen, ["product", "category"], "left_anti")
            .select("productId", "product", "category", "listedOn"))


def late_event_audit(events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per (arrival date, category): rows, rows without time, late rows, largest delay."""
    delay_us = F.unix_micros("ingestTime") - F.unix_micros("eventTime")
    return (
        events.groupBy(utc_date("ingestTime").alias("ingestDate"), "category")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count(F.when(F.col("eventTime").isNull(), 1)).alias("noTimeRows"),
             F.count(F.when(delay_us > late_after_seconds * 1_000_000, 1)).alias("lateRows"),
             F.max(delay_us).alias("__maxDelay"))
        .withColumn("maxDelaySec", F.floor(F.col("__maxDelay") / 1_000_000).cast("bigint"))
        .drop("__maxDelay")
    )
