import numpy as np
from pyspark.sql import functions as F

from dwell.llm import embedding_links, topk


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0)
                                  for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")


def made_up(n=400):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 16)).astype(np.float32)
    x[50:90] = x[50] + 0.05 * rng.normal(size=(40, 16))
    x[100:110] = x[100]
    rows = x.tolist()
    rows[7], rows[8], rows[9], rows[10] = None, [float("nan")] * 16, [0.0] * 16, [None, *rows[10][1:]]
    return rows


def test_top_k_matches_brute_force(spark):
    rows = made_up()
    ids = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all()]
    q = np.floor(64 * np.array([rows[i] for i in ids], np.float32).astype(float)).astype(int)
    scores = q @ q.T
    want = {(ids[i], r + 1, ids[j], int(scores[i, j])) for i in range(len(ids)) if ids[i] % 20 == 0
            for r, j in enumerate(sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-scores[i, j], ids[j]))[:20])}
    for tile in (8192, 8):  # the small tiles are merged in two levels
        got = topk.top_k(table(spark, rows), F.col("vec_id") % 20 == 0, 20, query_tile=tile * 2, vector_tile=tile)
        assert set(map(tuple, got.collect())) == want
    assert topk.top_k(table(spark, rows).where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_linked_embeddings_match_brute_force(spark):
    rows = made_up()
    x = np.array([v if v and None not in v and np.isfinite(v).all() else [0] * 16 for v in rows], np.float32).astype(float)
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    x = np.divide(x, norm, where=norm > 0, out=np.zeros_like(x))
    links = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    got = {r["vec_id"]: r for r in embedding_links.near_duplicates(table(spark, rows), shard_rows=150).collect()}
    assert len(got) == len(rows)
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * links.sum()
    assert {r["component_id"] for i, r in got.items() if 50 <= i < 90} == {50} and got[9]["n_links"] == 0
    assert {(r["component_id"], r["n_links"]) for i, r in got.items() if 100 <= i < 110} == {(100, 9)}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert embedding_links.near_duplicates(table(spark, rows).where("false")).count() == 0


def test_graph_search_finds_nearly_all_neighbours():
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(700, 24)), 4, axis=0) + 0.04 * rng.normal(size=(2800, 24))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)[rng.permutation(2800)]
    graph = embedding_links.SmallWorld.build(x)
    beam = embedding_links.audited_beam(graph, x, 0.9, 0.99)
    found = sum(map(len, graph.linked(x, 0.9, beam)))
    assert found >= 0.97 * (x @ x.T >= 0.9).sum()


def test_links_of_a_large_group_are_cut_to_a_spanning_set():
    spanning = embedding_links.Spanning([], [])
    for node in range(50):
        spanning.add(node, np.delete(np.arange(50), node), most=200)
        assert spanning.pending <= 250
    a, b = spanning.links()
    assert a.tolist() == list(range(1, 50)) and set(b) == {0}


def test_the_audit_weighs_small_groups_like_large_ones():
    """Made-up vectors: one group of 600 near copies and 60 pairs; a graph that lost the pairs' links must widen its beam."""
    rng = np.random.default_rng(3)
    near = lambda x, n: x + 0.02 * rng.normal(size=(n, x.shape[-1]))
    pairs = rng.normal(size=(60, 32))
    x = np.vstack([near(rng.normal(size=32), 600), pairs, near(pairs, 60)])
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    graph = embedding_links.SmallWorld.build(x)
    assert embedding_links.audited_beam(graph, x, 0.9, 0.9) <= 32
    for links in graph.links:
        links[600:] = -1
        links[links >= 600] = -1
    assert embedding_links.audited_beam(graph, x, 0.9, 0.9) > 32


def test_no_graph_leaves_the_task_that_built_it(spark, monkeypatch):
    stored, written = [], embedding_links.written
    monkeypatch.setattr(embedding_links, "written", lambda df, name: stored.append(df.dtypes) or written(df, name))
    assert embedding_links.near_duplicates(table(spark, made_up()), shard_rows=150).count() == 400
    assert stored and "binary" not in {kind for columns in stored for _, kind in columns}
