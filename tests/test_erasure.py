"""Erased users leave no trace in stored files; everybody else's rows stay as they were."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dwell.operators import sessions as S
from dwell.plans.erasure import ErasableTable, publish_and_erase, without_users
from dwell.sources.events import read_shop_events
from helpers import rows_of_spark


def stored_users(folder):
    return {u for f in Path(folder).rglob("*.parquet") for u in pq.ParquetFile(f).read(columns=["userId"])["userId"].to_pylist()}


def test_erased_users_are_in_no_file_and_others_keep_their_sessions(spark, data_root, tmp_path):
    events = read_shop_events(spark, f"{data_root}/odd")
    gone = events.where("userId like '%3' or userId = 'U9990000001'").select("userId").distinct()
    erased = {r["userId"] for r in gone.collect()}
    stored, sessions = publish_and_erase(events, gone, str(tmp_path))
    assert erased and None in stored_users(tmp_path) and not erased & stored_users(tmp_path)
    others = events.where("userId is null or not (userId like '%3' or userId = 'U9990000001')")
    assert rows_of_spark(stored.read(), events.columns) == rows_of_spark(others)
    want = S.session_table(others)
    before = rows_of_spark(sessions.read(), want.columns)
    assert before == rows_of_spark(want)
    files = sorted(tmp_path.rglob("*.parquet"))
    assert stored.erase(gone) == sessions.erase(gone) == []  # the same requests again change nothing
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_older_versions_are_erased_too_and_foreign_ones_reported(spark, tmp_path):
    rows = spark.createDataFrame([("a", "d1"), ("b", "d1"), ("b", "d2"), ("c", "d3"), (None, "d3")], "userId string, day string")
    table = ErasableTable(spark, str(tmp_path), "day")
    table.publish(rows)
    table.publish(rows)
    users = rows.where("userId = 'b'")
    assert table.erase(users) == [] and stored_users(tmp_path) == {"a", "c", None}
    assert rows_of_spark(table.read(), ["userId", "day"]) == rows_of_spark(rows.where("userId is null or userId <> 'b'"))
    later = ErasableTable(spark, str(tmp_path), "day")  # another run: it may not remove what it did not write
    left = later.erase(rows.where("userId = 'c'"))
    assert left and all(p.endswith("/day=d3") for p in left)
    assert "c" not in {r["userId"] for r in later.read().collect()}


def test_publishing_refuses_to_end_while_older_runs_hold_the_user(spark, data_root, tmp_path):
    events = read_shop_events(spark, f"{data_root}/odd").limit(200)
    publish_and_erase(events, events.where("false"), str(tmp_path))
    with pytest.raises(RuntimeError, match="earlier runs"):
        publish_and_erase(events, events.select("userId").distinct(), str(tmp_path))


def test_rows_of_a_heavy_account_are_dealt_out(spark):
    """Made-up rows: one account that stays has nearly all of them."""
    rows = spark.range(5000).selectExpr("if(id < 4990, 'heavy', 'gone') AS userId", "id")
    left = without_users(rows, spark.createDataFrame([("gone",)], "userId string"))
    assert left.count() == 4990 and left.columns == ["userId", "id"]
    assert "part" in left._jdf.queryExecution().executedPlan().toString()
