"""The whole analysis as one job.

Loads events once, sessionizes them, reports the typical session length and
the user time buckets per category, and ranks products per category, showing a
preview of every output. The events are persisted for the four outputs that
share them and released at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dwell.functions.measures import HIGH_MINUTES, LOW_MINUTES
from dwell.operators import engagement as E
from dwell.operators import products as P
from dwell.operators import sessions as S
from dwell.sources.events import read_shop_events

PREVIEW_ROWS = 30


@dataclass
class ReportOutputs:
    """The four outputs and their previews."""

    sessions: DataFrame
    category_duration: DataFrame
    bucket_counts: DataFrame
    top_products: DataFrame
    previews: dict[str, list[Row]] = field(default_factory=dict)


def build_report(events: DataFrame, gap_seconds: int = S.SESSION_GAP_SECONDS,
                 low: float = LOW_MINUTES, high: float = HIGH_MINUTES,
                 top: int = P.DEFAULT_TOP) -> ReportOutputs:
    """Lazy outputs of the analysis over one events DataFrame."""
    return outputs_from(events, S.session_durations(events, gap_seconds), gap_seconds, low, high, top)


def outputs_from(events: DataFrame, durations: DataFrame, gap_seconds: int = S.SESSION_GAP_SECONDS,
                 low: float = LOW_MINUTES, high: float = HIGH_MINUTES, top: int = P.DEFAULT_TOP) -> ReportOutputs:
    """The outputs over events and the durations of their sessions."""
    sessions = S.sessionize_events(events, gap_seconds)
    duration = E.category_session_duration(durations)
    buckets = E.user_bucket_counts(E.user_time_buckets(E.user_time_spent(durations), low, high))
    ranked = P.rank_products(P.product_time_spent(P.durations_of(events)))
    return ReportOutputs(sessions, duration, buckets, P.top_products(ranked, top))


def preview(outputs: ReportOutputs, rows: int = PREVIEW_ROWS) -> dict[str, list[Row]]:
    """First ``rows`` rows of each output in its display order.

    Each is a top-k over the output, so only ``rows`` rows per output reach the
    driver.
    """
    outputs.previews = {
        "sessions": S.order_sessionized(outputs.sessions).limit(rows).collect(),
        "category_duration": outputs.category_duration.orderBy(F.col("category").asc_nulls_first())
        .limit(rows).collect(),
        "bucket_counts": outputs.bucket_counts.orderBy(F.col("category").asc_nulls_first())
        .limit(rows).collect(),
        "top_products": P.order_top_products(outputs.top_products).limit(rows).collect(),
    }
    return outputs.previews


def run_session_report(spark: SparkSession, tables_dir: str, preview_rows: int = PREVIEW_ROWS,
                       **params) -> ReportOutputs:
    """Run the analysis once over the event table and keep the top products.

    The events, and the session durations that two outputs start from, are
    persisted (memory, spilling to disk) while the four outputs are computed,
    and released at the end. The returned
    ``top_products`` is checkpointed first, so it stays valid without the cache.
    """
    gap = params.pop("gap_seconds", S.SESSION_GAP_SECONDS)
    events = read_shop_events(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    durations = S.session_durations(events, gap).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = outputs_from(events, durations, gap, **params)
        outputs.top_products = outputs.top_products.checkpoint(eager=True)
        preview(outputs, preview_rows)
    finally:
        durations.unpersist()
        events.unpersist()
    return outputs


def session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top products per category (category, product, rank) from the full analysis."""
    return run_session_report(spark, tables_dir).top_products
