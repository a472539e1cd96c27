"""Landed-line validation, publishing and the file reader."""

import pytest
from dwell.plans import versioned as V
from dwell.sources import lines as L


def test_time_text_must_be_exact(spark):
    texts = ["2024-03-05 14:22:07", "2024-03-05 14:22:07.123456", "2024-03-05 14:22:07.1234567",
             "2024-02-30 10:00:00", "2024-03-05 25:61:00", "05.03.2024 14:22:07", "n/a", "",
             " 2024-03-05 14:22:07"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p is not None for r in df.select(L.parse_utc_time("t").alias("p")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_file_reader_binds_by_position(spark, tmp_path):
    # Made-up landed files for the test; the second has header names that do not match.
    (tmp_path / "a.tsv").write_text(
        "category\tproduct\tuserId\teventTime\teventType\n"
        "garden\t\"Rake, big\tU1\t2024-03-05 10:00:00.25\tview\n"
        "\n"
        "garden\tRake\t\tn/a\tclick\n", encoding="utf-8")
    (tmp_path / "b.tsv").write_text(
        "cat\tproduct_name\tuser\tts\ttype\n"
        "audio\tEarbuds\tU2\n"
        "audio\tEarbuds\tU2\t2024-03-06 11:00:00\tview\textra\n", encoding="utf-8")
    rows = sorted(L.read_event_files(spark, str(tmp_path / "*.tsv")).collect(), key=repr)
    got = [(r.category, r.product, r.userId, r.eventTime and r.eventTime.isoformat(), r.eventType) for r in rows]
    assert sorted(got, key=repr) == sorted([
        ("garden", '"Rake, big', "U1", "2024-03-05T10:00:00.250000", "view"),
        ("garden", "Rake", None, None, "click"),
        ("audio", "Earbuds", "U2", None, None),
        ("audio", "Earbuds", "U2", "2024-03-06T11:00:00", "view"),
    ], key=repr)


def test_compaction_keeps_the_latest_rows(spark, tmp_path):
    target = str(tmp_path / "state")
    for i in range(5):
        df = spark.createDataFrame([(b, f"v{i}") for b in ([i % 3] if i else [0, 1, 2])], "bucket int, value string")
        V.write_version(df, target, ["bucket"], tag=f"b{i}")
    before = sorted((r.bucket, r.value) for r in V.read_latest_partitions(spark, target, "bucket").collect())
    assert V.compact_partitions(spark, target, "bucket", every=3)
    after = sorted((r.bucket, r.value) for r in V.read_latest_partitions(spark, target, "bucket").collect())
    assert before == after == [(0, "v3"), (1, "v4"), (2, "v2")]
    assert V.has_tagged_version(spark, target, "b1")
