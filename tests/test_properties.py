"""Random small event sets against pure-Python brute force, and plan shape checks."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dwell.operators import products as P
from dwell.operators import sessions as S
from dwell.plans import core, reports
from dwell.sources.events import LANDED_SCHEMA

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
INGEST = T0 + timedelta(days=1)

# Few values so that ties, repeats and nulls are frequent.
event = st.tuples(
    st.sampled_from(["x", "y", None]),                      # category
    st.sampled_from(["A", "B", "C", None]),                 # product
    st.sampled_from(["u1", "u2", None]),                    # userId
    st.one_of(st.none(), st.integers(0, 40).map(lambda h: h * 0.5 * 37)),  # seconds after T0
    st.sampled_from(["view", "click", None]),               # eventType
)


def to_rows(evts):
    return [(c, p, u, None if s is None else T0 + timedelta(seconds=s), e, INGEST) for c, p, u, s, e in evts]


def sec(t):
    return None if t is None else int(t.timestamp()) if t.timestamp() >= 0 else None


def brute_sessions(rows, gap=300):
    """Multiset of (category, userId, startSec or None, endSec or None, events)."""
    out = []
    groups = {}
    for r in rows:
        if r[3] is None:
            out.append((r[0], r[2], None, None, 1))
        else:
            groups.setdefault((r[0], r[2]), []).append(sec(r[3]))
    for (c, u), secs in groups.items():
        secs.sort()
        start, last, n = secs[0], secs[0], 0
        for s in secs:
            if s - last >= gap:
                out.append((c, u, start, last, n))
                start, n = s, 0
            last, n = s, n + 1
        out.append((c, u, start, last, n))
    return sorted(out, key=repr)


def brute_runs(rows):
    """Multiset of (row..., sessionStart, sessionEnd) by the run rules."""
    def key(r):
        return tuple((v is not None, v) for v in (r[3], r[1], r[0], r[4]))
    out = []
    users = {}
    for r in rows:
        users.setdefault(r[2], []).append(r)
    for rs in users.values():
        rs.sort(key=key)
        starts, cur, prev = [], None, "<none>"
        for r in rs:
            if prev == "<none>" or r[1] is None or prev is None or r[1] != prev:
                cur = sec(r[3]) if r[3] is not None else cur
            starts.append(cur)
            prev = r[1]
        ends = {}
        for r, s in zip(rs, starts):
            if r[3] is not None:
                ends[s] = max(ends.get(s, sec(r[3])), sec(r[3]))
        for r, s in zip(rs, starts):
            out.append((r[0], r[1], r[2], s, ends.get(s)))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=0, max_size=30))
def test_sessions_and_runs_match_brute_force(spark, evts):
    rows = to_rows(evts)
    df = spark.createDataFrame(rows, LANDED_SCHEMA).repartition(3)
    got = sorted(((r.category, r.userId,
                   sec(r.sessionStartTime) if r.sessionStartTime else None,
                   sec(r.sessionEndTime) if r.sessionEndTime else None, r.events)
                  for r in S.session_table(df).collect()), key=repr)
    assert got == brute_sessions(rows)
    sessionized = S.sessionize_events(df).collect()
    assert len(sessionized) == len(rows)
    runs = sorted(((r.category, r.product, r.userId, r.sessionStart, r.sessionEnd)
                   for r in P.product_runs(df).collect()), key=repr)
    assert runs == brute_runs(rows)


def plan_of(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_batch_jobs_stay_in_the_jvm(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for job in (core.sessionize_events, core.category_session_duration, core.user_bucket_counts,
                core.top_products, reports.product_transitions, reports.inter_event_gap_percentiles):
        plan = plan_of(job(spark, tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, data_root):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        reports.hourly_active_users(spark, f"{data_root}/sf0.001").explain(mode="formatted")
    text = buf.getvalue()
    assert "ReadSchema: struct<userId:string,eventTime:timestamp>" in text
    assert "PushedFilters: [IsNotNull(eventTime)]" in text


def test_run_join_reuses_the_first_shuffle(spark, data_root):
    # With broadcasting off, as for large tables: rows are shuffled once by
    # (user, second), the per-user timeline once more, and the join back only
    # moves the timeline.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(core.product_runs(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange") <= 4


def test_runs_are_numbered_across_a_users_days(spark):
    """Made-up rows, one every five hours: three on a product, then three on another."""
    at = lambda i: datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=5 * i)
    rows = [("garden", "RH"[i // 3 % 2], user, at(i), "view", at(i)) for i in range(30) for user in ("U1", None)]
    got = P.run_rows(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()
    start = lambda r: int(at(int((r["eventTime"].timestamp() - at(0).timestamp()) // 54000) * 3).timestamp())
    assert len(got) == 60 and all(r["sessionStart"] == start(r) and r["sessionEnd"] == start(r) + 36000 for r in got)
    assert all(r["run"] == 1 + (r["sessionStart"] - int(at(0).timestamp())) // 54000 for r in got)
