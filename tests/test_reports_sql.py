"""The report jobs agree with their reference SQL on the dirty and the clean tables."""

import pytest

from dwell.plans import reference_sql as R
from dwell.plans import reports
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

NAMES = [
    "dedupe_shop_events", "event_null_audit", "catalog_mismatch_events", "unviewed_catalog_products",
    "late_event_audit", "hourly_active_users", "user_activity_span", "heavy_user_detection",
    "category_cross_visits", "returning_users_by_category", "sessions_per_user", "top_users_by_time",
    "session_duration_percentiles", "session_length_histogram", "inter_event_gap_percentiles",
    "gap_sensitivity", "bounce_rate_by_category", "purchase_sessions_by_category",
    "session_entry_products", "daily_category_duration", "weekly_user_bucket_counts",
    "product_transitions", "next_product_top", "product_run_sequences", "cross_category_runs", "category_funnel",
    "product_time_by_brand", "top_products_per_day", "bucketing_in_sql", "session_funnel", "abandoned_carts", "cohort_retention",
    "product_dwell_percentiles", "product_time_and_sales", "conform_events", "purchase_journeys",
    "identify_anonymous_events", "session_rule_check", "products_viewed_together", "account_groups",
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    df = getattr(reports, name)(spark, tables)
    sql = getattr(R, name.upper() + "_SQL")
    got = rows_of_spark(df)
    want = rows_of_duck(duck(tables), sql, df.columns)
    assert_same_rows(got, want)


def test_conforming_leaves_the_events_where_they_are(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        plan = reports.conform_events(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "LeftOuter" in line]
    assert len(joins) == 3 and all("BroadcastHashJoin" in line for line in joins)
