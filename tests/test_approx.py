"""Approximate and sampling jobs stay within their stated error against exact answers."""

import math

import pytest

from dwell.plans import core, reports


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_users_within_five_percent(spark, tables):
    from pyspark.sql import functions as F
    from dwell.sources.events import read_shop_events
    ev = read_shop_events(spark, tables)
    for by, job in ((["category"], reports.approx_distinct_users_per_category),
                    (["category", "product"], reports.approx_distinct_users_per_product)):
        exact = {tuple(r[c] for c in by): r.n for r in
                 ev.groupBy(*by).agg(F.countDistinct("userId").alias("n")).where("n > 0").collect()}
        approx = {tuple(r[c] for c in by): r.approxUsers for r in job(spark, tables).collect()}
        assert set(approx) == set(exact)
        assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_one_percent_rank(spark, tables):
    durations = {}
    for r in core.session_durations(spark, tables).collect():
        if r.sessionDurationSec is not None:
            durations.setdefault(r.category, []).append(r.sessionDurationSec)
    for r in reports.approx_session_duration_quantiles(spark, tables).collect():
        xs = sorted(durations[r.category])
        n = len(xs)
        assert r.sessions == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, x in enumerate(xs) if x == v]
            # Where no whole position lies within 0.01 n of p(n-1), the nearest one is wanted.
            nearest = min(abs(i - p * (n - 1)) for i in range(n))
            assert positions and min(abs(i - p * (n - 1)) for i in positions) <= max(0.01 * n, nearest) + 1e-9


def test_approx_top_products_within_bounds(spark, tables):
    totals = {}
    for r in core.product_time_spent(spark, tables).collect():
        totals.setdefault(r.category, {})[r.product] = r.totalTimeSpent or 0
    got = {}
    for r in reports.approx_top_products(spark, tables).collect():
        got.setdefault(r.category, {})[r.product] = r.approxTotal
    assert set(got) == set(totals)
    for cat, t in totals.items():
        s = sum(t.values())
        tenth = sorted(t.values(), reverse=True)[min(10, len(t)) - 1]
        assert len(got[cat]) == min(10, len(t))
        for p, v in got[cat].items():
            assert t[p] >= tenth - 0.01 * s
            assert abs(v - t[p]) <= 0.01 * s


def test_user_sample_is_stable_and_whole(spark, tables):
    a = reports.user_sample_sessions(spark, tables)
    users = {r.userId for r in a.select("userId").distinct().collect()}
    again = {r.userId for r in reports.user_sample_sessions(spark, tables).select("userId").distinct().collect()}
    assert users == again
    all_users = core.session_table(spark, tables).where("userId IS NOT NULL").select("userId").distinct().count()
    expected = 0.01 * all_users
    assert abs(len(users) - expected) <= 4 * math.sqrt(expected) + 1
    full = core.session_table(spark, tables).where("userId IS NOT NULL")
    sampled_sessions = full.join(a.select("userId").distinct(), "userId").count()
    assert a.count() == sampled_sessions
