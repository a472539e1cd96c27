"""Ready-made jobs for the wider reports: quality, activity, distributions, navigation.

Same shape as ``dwell.plans.core``: ``job(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.functions.measures import register_time_bucket
from dwell.operators import accounts
from dwell.operators import activity as A
from dwell.operators import app
from dwell.operators import catalog as C
from dwell.operators import distributions as D
from dwell.operators import engagement as E
from dwell.operators import journeys as J
from dwell.operators import navigation as N
from dwell.operators import products as P
from dwell.operators import quality as Q
from dwell.operators import sessions as S
from dwell.plans.storage import job_dir
from dwell.plans.versioned import write_and_read
from dwell.sources.events import read_app_events, read_catalog, read_shop_events

EDGE_ORDER = ["eventTime", "product"]


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shop_events(spark, tables_dir)


def _sessions(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return S.session_table(_events(spark, tables_dir), **kw)


# --- data quality -----------------------------------------------------------

def dedupe_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with deliveries that landed twice removed."""
    return Q.dedupe_events(_events(spark, tables_dir))


def conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with category and product spelled as in the catalog, and the product's id."""
    return C.conform_events(_events(spark, tables_dir), read_catalog(spark, tables_dir))


def event_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and empty-string counts per column of the events table."""
    return Q.null_audit(_events(spark, tables_dir))


def catalog_mismatch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose (product, category) is not in the catalog, with the reason."""
    return Q.catalog_mismatches(_events(spark, tables_dir), read_catalog(spark, tables_dir))


def unviewed_catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows that no event names under their category."""
    return Q.unviewed_catalog_products(read_catalog(spark, tables_dir), _events(spark, tables_dir))


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and time-less rows per arrival day and category."""
    return Q.late_event_audit(_events(spark, tables_dir))


# --- activity ---------------------------------------------------------------

def hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per UTC hour."""
    return A.hourly_active_users(_events(spark, tables_dir))


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first and last activity, active days, rows and categories."""
    return A.user_activity_span(_events(spark, tables_dir))


def heavy_user_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users producing at least one percent of all rows."""
    return A.heavy_users(_events(spark, tables_dir))


def category_cross_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active in both categories of each pair."""
    return A.category_cross_visits(_events(spark, tables_dir))


def returning_users_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with sessions on two or more days, per category."""
    return A.returning_users(_sessions(spark, tables_dir))


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, events, seconds and activity bounds per (category, user)."""
    return A.sessions_per_user(_sessions(spark, tables_dir))


def top_users_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the ten users with the most session time (ties kept)."""
    usage = E.user_time_spent(S.session_durations(_events(spark, tables_dir)))
    return A.top_users_by_time(usage)


# --- distributions ----------------------------------------------------------

def session_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50, p90, p99 of session duration per category."""
    return D.duration_percentiles(_sessions(spark, tables_dir))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of session duration per category."""
    return D.approx_duration_quantiles(_sessions(spark, tables_dir))


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per whole-minute duration bin and category."""
    return D.duration_histogram(_sessions(spark, tables_dir))


def inter_event_gap_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of gaps between consecutive events per category."""
    return D.inter_event_gaps(_events(spark, tables_dir))


def gap_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session counts and mean length per category under several gaps."""
    return D.gap_sensitivity(_events(spark, tables_dir))


def bounce_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions that end in the second they start."""
    return D.bounce_rate(_sessions(spark, tables_dir))


def purchase_sessions_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions with a purchase row, per category."""
    purchases = (F.when(F.col("eventType") == "purchase", 1).otherwise(0), "sum")
    return D.purchase_share(_sessions(spark, tables_dir, extra={"purchases": purchases}))


def session_entry_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions start and end on each product, per category."""
    edge = F.struct(*[F.col(c).alias(c) for c in EDGE_ORDER])
    sessions = _sessions(spark, tables_dir, extra={"entry": (edge, "min"), "exit": (edge, "max")})
    return D.entry_exit_products(sessions)


def daily_category_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean session duration per category and start day."""
    return D.daily_mean_duration(_sessions(spark, tables_dir))


def weekly_user_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User bucket counts per category and start week."""
    return D.weekly_bucket_counts(_sessions(spark, tables_dir))


def approx_distinct_users_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per category."""
    return D.approx_distinct_users(_events(spark, tables_dir), ["category"])


def approx_distinct_users_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per (category, product)."""
    return D.approx_distinct_users(_events(spark, tables_dir), ["category", "product"])


def user_sample_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sessions of a deterministic one-percent sample of users."""
    return D.sample_users(_sessions(spark, tables_dir))


# --- navigation -------------------------------------------------------------

def _run_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.run_rows(_events(spark, tables_dir))


def product_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between consecutive product runs."""
    known = _events(spark, tables_dir).where(F.col("userId").isNotNull())
    return N.product_transitions(P.run_rows(known))


def next_product_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent next products of each product (ties kept)."""
    return N.next_products(product_transitions(spark, tables_dir))


def product_run_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's run products per day, in event order."""
    return N.run_sequences(_run_rows(spark, tables_dir))


def cross_category_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose runs carry several categories."""
    return N.cross_category_runs(_run_rows(spark, tables_dir))


def product_time_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time per category and brand."""
    totals = P.product_time_spent(P.durations_of(_events(spark, tables_dir)))
    return N.time_by_brand(totals, read_catalog(spark, tables_dir))


def top_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten products per category and run day."""
    events = _events(spark, tables_dir)
    size = events.count()
    return N.daily_top_products(P.product_runs(events, size=size, keep=P.STRETCH), size=size)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products per category with the largest run time, ties cut by name."""
    totals = P.product_time_spent(P.durations_of(_events(spark, tables_dir)))
    return N.approx_top(totals)


def product_dwell_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50, p90, p99 of how long users stay on each product, per category."""
    return D.product_dwell_percentiles(P.durations_of(_events(spark, tables_dir), count_repeats=True))


def product_time_and_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time spent on each product beside its purchases and their list value."""
    events = _events(spark, tables_dir)
    totals = P.product_time_spent(P.durations_of(events))
    return C.time_and_sales(totals, events, read_catalog(spark, tables_dir))


# --- ways to a purchase ---------------------------------------------------------

def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, sessions that reach view, click, cart and purchase in that order."""
    return J.session_funnel(_events(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that users left in the cart."""
    return J.abandoned_carts(_events(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on each day, how many are active on each later day."""
    return J.cohort_retention(_events(spark, tables_dir))


def purchase_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long, and over how many visits, users consider a product before they first buy it."""
    return J.purchase_journeys(_events(spark, tables_dir))


def products_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that users look at in one session, and how much more often than by chance."""
    return N.products_viewed_together(_events(spark, tables_dir))


# --- the app --------------------------------------------------------------------

def identify_anonymous_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App events with the user who logs in during the same client session."""
    return app.identify_anonymous(read_app_events(spark, tables_dir)).select("eventId", "clientSessionId", "userId", "resolvedUserId")


def session_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the 300-second rule splits or merges the sessions that the app recorded."""
    return app.session_rule_check(read_app_events(spark, tables_dir))


# --- models -------------------------------------------------------------------

def _stored(inputs: DataFrame) -> DataFrame:
    """A model's inputs, written once: fitting reads them again and again."""
    return write_and_read(inputs, job_dir(inputs.sparkSession, "model_inputs"))


def product_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary rank of each product in the navigation graph."""
    from dwell.operators import models as M
    return M.transition_rank(_stored(product_transitions(spark, tables_dir)))


def user_time_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped into engagement clusters by minutes per category."""
    from dwell.operators import models as M
    return M.user_time_clusters(_stored(E.user_time_spent(S.session_durations(_events(spark, tables_dir)))))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out sessions scored for purchase from their first three events."""
    from dwell.operators import models as M
    return M.purchase_propensity(_stored(M.propensity_features(_events(spark, tables_dir))))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommended products per user from the time spent on products."""
    from dwell.operators import models as M
    spent = (P.durations_of(_events(spark, tables_dir))
             .groupBy("userId", "product").agg(F.sum("sessionDurationSec").alias("seconds"))
             .where(F.col("seconds").isNotNull()))
    return M.recommend_products(_stored(spent))


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per category that reach a view, a click, a cart and a purchase."""
    return D.category_funnel(_sessions(spark, tables_dir, extra=D.funnel_extras()))


def bucketing_in_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session with its time bucket, labelled in SQL by the registered function."""
    register_time_bucket(spark)
    return spark.sql("""
        SELECT category, userId, sessionDurationSec, minutes, bucketing(minutes) AS bucket
        FROM (SELECT *, sessionDurationSec / 60 AS minutes FROM {durations})""", durations=S.session_durations(_events(spark, tables_dir)))


def account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App users grouped by the devices they share, to find households and linked accounts."""
    return accounts.account_groups(read_app_events(spark, tables_dir))


def automated_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of the web shop told apart by how they click, so that reports can leave programs out."""
    return accounts.automated_accounts(_events(spark, tables_dir))
