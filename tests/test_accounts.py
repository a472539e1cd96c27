"""Groups of accounts and accounts that a program drives, on made-up clicks."""

import random

from dwell.operators.accounts import account_groups, automated_accounts, connected_by


def test_long_chains_and_shared_terminals_become_one_group(spark):
    rng = random.Random(4)
    links = [(f"c{i:03}", d) for i in range(200) for d in (i, i + 1)]  # a chain of 200 users
    links += [(f"t{i:03}", 1000) for i in range(300)] + [("t000", 1001), ("alone", 2000), ("none", None)]
    rng.shuffle(links)
    nodes = connected_by(spark.createDataFrame(links * 2, "u string, d long"), "u", "d").collect()
    groups = {}
    for u, node in nodes:
        groups.setdefault(node, set()).add(u)
    assert len(nodes) == 502 and sorted(map(len, groups.values())) == [1, 1, 200, 300]


def test_groups_count_users_and_devices(spark):
    rows = [("b", 1), ("a", 1), ("a", 2), ("c", 2), ("d", None), ("e", 9), ("B", 8), (None, 9), (None, None), ("a", None)]
    events = spark.createDataFrame(rows * 2, "userId string, deviceId long")
    assert {tuple(r) for r in account_groups(events).collect()} == {
        ("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 0), ("e", "e", 1, 1), ("B", "B", 1, 1)}
    assert account_groups(events.where("false")).count() == 0


def clicks(spark, rows):
    return spark.createDataFrame(rows, "userId string, sec long").selectExpr(
        "'garden' AS category", "'Rake' AS product", "userId", "timestamp_seconds(sec) AS eventTime", "'view' AS eventType",
        "timestamp_seconds(sec) AS ingestTime")


def test_programs_are_told_from_busy_people(spark):
    rng, rows = random.Random(5), []
    for user in range(60):
        at = 1_700_000_000
        for _ in range(400 if user == 0 else rng.randrange(15, 40)):  # the first is a very busy customer
            at += rng.randrange(4000, 9000)
            for _ in range(rng.randrange(2, 12)):
                at += 1 + int(rng.expovariate(1 / 30)) % 299
                rows.append((f"person{user}", at))
    rows += [("program", 1_700_000_000 + 5 * i) for i in range(3000)] + [("new", 1_700_000_000), (None, 5), ("person1", None)]
    got = {r["userId"]: r for r in automated_accounts(clicks(spark, rows)).collect()}
    assert len(got) == 62 and [u for u, r in got.items() if r["automated"]] == ["program"]
    assert got["new"]["score"] is None and got["program"]["meanPauseSec"] == 5 and got["program"]["pauseVariation"] == 0


def test_tables_without_clicks_or_with_one_account(spark):
    one = clicks(spark, [("a", 10 * i) for i in range(50)])
    assert [r["automated"] for r in automated_accounts(one).collect()] == [False]
    assert automated_accounts(one.where("false")).count() == 0
