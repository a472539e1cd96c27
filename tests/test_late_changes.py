"""Changes per arrival day equal a comparison of the session tables before and after it."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from dwell.operators.late_changes import CHANGES, late_session_changes
from dwell.sources.events import read_shop_events


def brute_sessions(rows):
    """Sets of row numbers that form a session; times are cut to whole seconds."""
    out, keys = [], {}
    for i, r in rows:
        if r["eventTime"] is None:
            out.append({i})
        else:
            keys.setdefault((r["category"], r["userId"]), []).append((int(r["eventTime"].timestamp() // 1), i))
    for times in keys.values():
        last = None
        for sec, i in sorted(times):
            if last is None or sec - last >= 300:
                out.append(set())
            out[-1].add(i)
            last = sec
    return out


def brute_changes(rows, since):
    rows = [(i, r, r["ingestTime"].date()) for i, r in enumerate(rows)]
    time, out = {i: r["eventTime"] for i, r, _ in rows}, []
    for day in sorted({d for _, _, d in rows if d >= since}):
        olds, new = brute_sessions([(i, r) for i, r, d in rows if d < day]), {i for i, _, d in rows if d == day}
        of, counts = {i: n for n, s in enumerate(olds) for i in s}, Counter()
        for s in brute_sessions([(i, r) for i, r, d in rows if d <= day]):
            if s & new:
                before = {of[i] for i in s - new}
                span = lambda ids: (min(time[i] for i in ids), max(time[i] for i in ids))
                counts["created" if not before else "bridged" if len(before) > 1 else
                       "extended" if span(s) != span(olds[before.pop()]) else "filled"] += 1
        out.append((day, *(counts[c] for c in CHANGES)))
    return out


@pytest.mark.parametrize("since", [date(2024, 3, 20), date(2024, 3, 29)])
def test_changes_match_brute_force(spark, data_root, since):
    events = read_shop_events(spark, f"{data_root}/odd")
    rows = events.collect()
    got = sorted(map(tuple, late_session_changes(events, since).collect()))
    assert got == brute_changes(rows, since) and sum(r[4] for r in got) > 0


def test_each_kind_of_change(spark):
    """Made-up rows of one user: two sessions, then a day for each change."""
    t = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    at = lambda sec, day: ("garden", "u", t + timedelta(seconds=sec), t + timedelta(days=day))
    rows = [at(0, 0), at(200, 0), at(600, 0), at(100, 1), at(-50, 2), at(400, 3), at(9000, 4), ("garden", "u", None, t + timedelta(days=4))]
    events = spark.createDataFrame(rows, "category string, userId string, eventTime timestamp, ingestTime timestamp")
    got = {r["batchDate"].day: tuple(r)[1:] for r in late_session_changes(events, date(2024, 5, 2)).collect()}
    assert got == {2: (0, 0, 1, 0), 3: (0, 1, 0, 0), 4: (0, 0, 0, 1), 5: (2, 0, 0, 0)}
