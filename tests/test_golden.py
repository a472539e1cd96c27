"""Hand-computed results on small event sets: a small shop scenario and edge cases."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from dwell.operators import products as P
from dwell.operators import sessions as S
from dwell.sources.events import LANDED_SCHEMA

T0 = datetime(2021, 6, 7, 9, 30, 0, tzinfo=timezone.utc)
INGEST = datetime(2021, 6, 8, tzinfo=timezone.utc)


def events(spark, rows):
    """rows: (category, product, user, seconds after T0 or None[, eventType])."""
    data = []
    for r in rows:
        cat, prod, user, off = r[:4]
        etype = r[4] if len(r) > 4 else "view"
        t = None if off is None else T0 + timedelta(seconds=off)
        data.append((cat, prod, user, t, etype, INGEST))
    return spark.createDataFrame(data, LANDED_SCHEMA)


# Visits made up for the test: one row per event, offsets in seconds after T0.
SCENARIO = [
    ("garden", "rake", "ana", 0), ("garden", "rake", "ana", 40), ("garden", "hose", "ana", 100),
    ("garden", "hose", "ana", 130), ("garden", "rake", "ana", 200), ("garden", "rake", "ana", 600),
    ("toys", "kite", "ana", 700), ("toys", "kite", "ana", 720), ("toys", "ball", "ana", 750),
    ("garden", "hose", "ben", 50), ("garden", "hose", "ben", 110),
    ("toys", "ball", "cem", 10), ("toys", "ball", "cem", 400), ("toys", "ball", "cem", 410),
]


@pytest.fixture(scope="module")
def scenario(spark):
    return events(spark, SCENARIO)


def test_scenario_sessions(scenario):
    out = S.sessionize_events(scenario)
    assert out.count() == 14
    got = sorted((r.category, r.userId, r.sessionDurationSec, r.events) for r in S.session_table(scenario).collect())
    assert got == [("garden", "ana", 0, 1), ("garden", "ana", 200, 5), ("garden", "ben", 60, 2),
                   ("toys", "ana", 50, 3), ("toys", "cem", 0, 1), ("toys", "cem", 10, 2)]
    starts = [r.sessionStartTime for r in S.order_sessionized(out).collect()]
    firsts = sorted({int((s - T0.replace(tzinfo=None)).total_seconds()) for s in starts})
    assert firsts == [0, 10, 50, 400, 600, 700]


def test_scenario_ranking(scenario):
    totals = P.product_time_spent(P.product_run_durations(P.product_runs(scenario)))
    assert {(r.category, r.product): r.totalTimeSpent for r in totals.collect()} == {
        ("garden", "rake"): 440, ("garden", "hose"): 90, ("toys", "ball"): 400, ("toys", "kite"): 20}
    ranked = P.rank_products(totals)
    assert P.top_products(ranked, 10).count() == 4
    assert P.top_products(ranked, 1).count() == 2
    order = [(r.category, r.product) for r in P.order_top_products(P.top_products(ranked, 2)).collect()]
    assert order == [("garden", "rake"), ("garden", "hose"), ("toys", "ball"), ("toys", "kite")]


def durations_of(spark, rows, **kw):
    return sorted((r.sessionDurationSec for r in S.session_table(events(spark, rows), **kw).collect()),
                  key=lambda x: (x is None, x))


def test_exactly_300_seconds_splits(spark):
    assert durations_of(spark, [("c", "A", "u", s) for s in (0, 299, 599)]) == [0, 299]


def test_whole_seconds_cut_before_subtracting(spark):
    assert durations_of(spark, [("c", "A", "u", s) for s in (0.9, 300.1)]) == [0, 0]


def test_no_length_cap_and_interleaving(spark):
    assert durations_of(spark, [("c", "A", "u", s) for s in (0, 200, 400, 600)]) == [600]
    rows = [("x", "A", "u", 0), ("x", "A", "u", 200), ("y", "A", "u", 100)]
    got = {r.category: r.sessionDurationSec for r in S.session_table(events(spark, rows)).collect()}
    assert got == {"x": 200, "y": 0}


def totals_of(spark, rows, count_repeats=False):
    runs = P.product_runs(events(spark, rows))
    return {(r.category, r.product): r.totalTimeSpent
            for r in P.product_time_spent(P.product_run_durations(runs, count_repeats)).collect()}


def test_equal_runs_count_once_unless_repeats(spark):
    rows = [("c", "A", "u", 0), ("c", "A", "u", 10), ("c", "B", "u", 20), ("c", "A", "u", 30), ("c", "A", "u", 40)]
    assert totals_of(spark, rows)[("c", "A")] == 10
    assert totals_of(spark, rows, True)[("c", "A")] == 20


def test_runs_have_no_timeout_and_span_categories(spark):
    assert totals_of(spark, [("c", "A", "u", 0), ("c", "A", "u", 86400)]) == {("c", "A"): 86400}
    assert totals_of(spark, [("x", "A", "u", 0), ("y", "A", "u", 40)]) == {("x", "A"): 40, ("y", "A"): 40}


def test_runs_starting_in_one_second_share_the_end(spark):
    rows = [("c", "A", "u", 0.1), ("c", "B", "u", 0.5), ("c", "B", "u", 50)]
    assert totals_of(spark, rows) == {("c", "A"): 50, ("c", "B"): 50}


def test_rank_ties_leave_gaps(spark):
    totals = spark.createDataFrame(
        [("c", "p1", 30), ("c", "p2", 20), ("c", "p3", 20), ("c", "p4", 10)],
        "category string, product string, totalTimeSpent bigint")
    ranked = P.rank_products(totals)
    assert sorted(r.rank for r in ranked.collect()) == [1, 2, 2, 4]
    assert P.top_products(ranked, 2).count() == 3


def test_exact_tie_is_ordered_by_product(spark):
    for order in ([("c", "A", "u", 0), ("c", "B", "u", 10), ("c", "A", "u", 10)],
                  [("c", "A", "u", 10), ("c", "B", "u", 10), ("c", "A", "u", 0)]):
        assert totals_of(spark, order) == {("c", "A"): 10, ("c", "B"): 0}


def test_ids_are_stable_across_calls_and_partitioning(spark, scenario):
    a = {(r.category, r.userId, r.eventTime, r.sessionId) for r in S.sessionize_events(scenario).collect()}
    b = {(r.category, r.userId, r.eventTime, r.sessionId)
         for r in S.sessionize_events(scenario.repartition(5)).collect()}
    assert a == b
    assert len({x[3] for x in a}) == 6


def test_untimed_copies_are_separate_sessions(spark):
    rows = [("c", "A", "u", None)] * 3
    ids = [r.sessionId for r in S.sessionize_events(events(spark, rows)).collect()]
    assert len(set(ids)) == 3


def test_bounds_from_ids_match_sessionize(spark, scenario):
    ids = S.assign_sessions(scenario)
    a = sorted((r.sessionId, r.sessionStartTime, r.sessionEndTime) for r in S.add_session_bounds(ids).collect())
    b = sorted((r.sessionId, r.sessionStartTime, r.sessionEndTime) for r in S.sessionize_events(scenario).collect())
    assert a == b
    first = S.add_session_bounds(ids, ordered=True).first()
    assert int((first.sessionStartTime - T0.replace(tzinfo=None)).total_seconds()) == 0


def test_report_previews_are_ordered(spark, data_root):
    from dwell.plans.report import run_session_report
    out = run_session_report(spark, f"{data_root}/sf0.001", preview_rows=5)
    cats = [r.category for r in out.previews["category_duration"]]
    assert len(cats) == 5 and cats == sorted(cats, key=lambda c: (c is not None, c))
    starts = [r.sessionStartTime for r in out.previews["sessions"]]
    assert starts == sorted(starts, key=lambda t: (t is not None, t))
    assert out.top_products.count() > 0


def test_report_outputs_have_the_values_of_their_own_queries(spark, data_root):
    from dwell.plans import reference_sql as R
    from dwell.plans.report import run_session_report
    from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark
    tables = f"{data_root}/odd"
    out = run_session_report(spark, tables, preview_rows=1)
    for got, sql in ((out.category_duration, R.CATEGORY_SESSION_DURATION_SQL),
                     (out.bucket_counts, R.USER_BUCKET_COUNTS_SQL), (out.top_products, R.TOP_PRODUCTS_SQL)):
        assert_same_rows(rows_of_spark(got), rows_of_duck(duck(tables), sql, got.columns))


def test_time_bucket_in_sql(spark):
    from dwell.functions.measures import register_time_bucket
    register_time_bucket(spark)
    got = spark.sql("SELECT bucketing(m), bucketing(m, 2, 5) FROM VALUES (0.99), (1.00), (5.00), (5.01), (NULL) AS t(m)").collect()
    assert [r[0] for r in got] == [1, 2, 2, 3, None]
