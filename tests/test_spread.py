"""Steps that sort rows use more tasks for more rows, and return the same whatever the number of tasks."""

from datetime import date, datetime, timedelta, timezone

import pytest

from dwell.functions import spread
from dwell.operators import products as P
from dwell.operators import sessions as S
from dwell.operators.late_changes import late_session_changes
from dwell.plans import core, reports
from dwell.sources.events import LANDED_SCHEMA
from tests.helpers import rows_of_spark

T0 = datetime(2024, 3, 20, 22, 50, tzinfo=timezone.utc)


@pytest.fixture
def visits(spark):
    """Visits over several hours with short and long breaks, rows without time and a user without name."""
    rows = []
    for user in ["U1", "U2", None]:
        for i in range(120):
            at = T0 + timedelta(seconds=100 * i + 400 * (i // 50))
            rows.append(("toys" if i % 40 else None, f"p{i // 45}", user, at if i % 60 != 7 else None, "view", at + timedelta(hours=i % 3 * 9)))
    return spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1)


@pytest.mark.parametrize("step", [P.product_runs, S.sessionize_events, S.stretch_intervals])
def test_more_rows_take_more_tasks(visits, monkeypatch, step):
    conf = visits.sparkSession.conf
    want = rows_of_spark(step(visits))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        many = step(visits)
        assert many.rdd.getNumPartitions() >= 35 > int(conf.get("spark.sql.shuffle.partitions"))
        assert rows_of_spark(many) == want
    finally:
        conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("step", [P.product_runs, S.sessionize_events, S.stretch_intervals])
def test_partitions_are_not_joined_up_into_overfull_tasks(visits, monkeypatch, step):
    conf = visits.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf.set("spark.sql.shuffle.partitions", "50")  # more than the rows need, so none would be added
    try:
        assert step(visits).rdd.getNumPartitions() >= 50
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)
        conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_session_durations_take_more_tasks_for_more_rows(visits, monkeypatch):
    conf = visits.sparkSession.conf
    columns = ["category", "userId", "sessionId", "sessionDurationSec"]
    want = rows_of_spark(S.session_table(visits), columns)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    many = S.session_durations(visits)
    assert many.rdd.getNumPartitions() > 2 * int(conf.get("spark.sql.shuffle.partitions"))
    assert rows_of_spark(many, columns) == want


def test_sessions_run_on_over_hours(visits):
    found = S.sessionize_events(visits.where("category = 'toys' and userId = 'U1' and eventTime is not null"))
    bounds = {(r.sessionStartTime, r.sessionEndTime) for r in found.collect()}
    at = lambda i: (T0 + timedelta(seconds=100 * i + 400 * (i // 50))).replace(tzinfo=None)
    assert bounds == {(at(1), at(49)), (at(50), at(99)), (at(100), at(119))}


def test_late_rows_are_compared_within_their_group(spark):
    event = lambda minute, arrived: ("toys", "p", "U1", T0 + timedelta(minutes=minute), "view", arrived)
    first, second = T0, T0 + timedelta(days=1)
    rows = [event(0, first), event(4, second), event(8, first), *[event(60 + 4 * i, first) for i in range(30)], event(70, second), event(400, second)]
    got = {tuple(r) for r in late_session_changes(spark.createDataFrame(rows, LANDED_SCHEMA), date(2024, 3, 21)).collect()}
    assert got == {(date(2024, 3, 21), 1, 0, 1, 1)}


@pytest.mark.parametrize("job, column", [
    (core.top_products, "sessionDurationSec"),
    (reports.top_products_per_day, "runDate"),
    (core.top_products_repeats, "sessionStart"),
    (reports.product_dwell_percentiles, "sessionStart"),
    (core.product_run_durations, "sessionDurationSec"),
    (core.product_run_durations_repeats, "sessionStart"),
])
def test_run_lengths_take_more_tasks_for_more_rows(visits, monkeypatch, tmp_path, job, column):
    """The different run lengths are found in tasks of their own number, with the same result."""
    visits.write.parquet(f"{tmp_path}/shop_events.parquet")
    want = rows_of_spark(job(visits.sparkSession, str(tmp_path)))
    dealt = []
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(P, "deal_out", lambda rows, number, *keys: dealt.extend(keys) or spread.deal_out(rows, number, *keys))
    assert rows_of_spark(job(visits.sparkSession, str(tmp_path))) == want
    assert column in dealt
