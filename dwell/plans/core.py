"""Ready-made jobs over a folder of event tables: the four core analyses.

Each job takes a ``SparkSession`` and the folder that holds the Parquet tables
(``shop_events``, ``product_catalog``, ``event_lines``) and returns a lazy
DataFrame. Nothing is collected or cached here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell.operators import engagement as E
from dwell.operators import products as P
from dwell.operators import sessions as S
from dwell.sources.events import read_shop_events


def sessionize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its inactivity session id and the session's first and last time."""
    return S.sessionize_events(read_shop_events(spark, tables_dir))


def assign_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its inactivity session id (300-second rule)."""
    return S.assign_sessions(read_shop_events(spark, tables_dir))


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One duration row per inactivity session."""
    return S.session_durations(read_shop_events(spark, tables_dir))


def session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per inactivity session with bounds, duration, event count and start date."""
    return S.session_table(read_shop_events(spark, tables_dir))


def category_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean session duration per category (reported as ``medianDurationSec``)."""
    return E.category_session_duration(S.session_durations(read_shop_events(spark, tables_dir)))


def category_median_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median session duration per category, rounded half up."""
    return E.category_session_duration(
        S.session_durations(read_shop_events(spark, tables_dir)), stat="median")


def user_time_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes each user spent in each category over their sessions."""
    return E.user_time_spent(S.session_durations(read_shop_events(spark, tables_dir)))


def user_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (category, user) with minutes spent and bucket 1, 2 or 3."""
    return E.user_time_buckets(user_time_spent(spark, tables_dir))


def user_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per time bucket and category."""
    return E.user_bucket_counts(user_time_buckets(spark, tables_dir))


def product_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with the start and end second of its product run."""
    return P.product_runs(read_shop_events(spark, tables_dir))


def product_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct run lengths per (category, product, user)."""
    return P.durations_of(read_shop_events(spark, tables_dir))


def product_run_durations_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run lengths per (category, product, user, run start): every run counts."""
    return P.durations_of(read_shop_events(spark, tables_dir), count_repeats=True)


def product_time_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total run seconds per (category, product)."""
    return P.product_time_spent(product_run_durations(spark, tables_dir))


def product_time_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product ranked within its category by total run time."""
    return P.rank_products(product_time_spent(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, products ranked 10 or better by run time (ties kept)."""
    return P.top_products(product_time_rank(spark, tables_dir))


def top_products_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``top_products``, but totals count every run, also runs of equal length."""
    totals = P.product_time_spent(product_run_durations_repeats(spark, tables_dir))
    return P.top_products(P.rank_products(totals))
