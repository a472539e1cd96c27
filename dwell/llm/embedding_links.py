"""Near-duplicate embeddings through navigable small-world graphs.

Vectors are dealt into shards, and each shard builds a hierarchical graph: every
vector is linked to close and diverse neighbours on the bottom layer, and ever smaller
random subsets form the layers above. All vectors query every shard. They stream past
the graph in the task that built it, so no graph is stored, sent or copied, and a task
holds one graph and a few queries at a time. The search walks down the layers with a
beam, then spreads over every neighbour within the wanted cosine. A sample of queries is audited against the shard's exact answer, and the beam
doubles until enough links are found. Links are counted where they are found; only a
spanning set of them leaves a task to be joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import components, written
from dwell.llm.vectors import finite, matrix

NEIGHBOURS = 12
LAYER_SHARE = 16
PROBES = 256


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by their largest component first, so that squares neither vanish nor overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _best_columns(sims: np.ndarray, k: int) -> np.ndarray:
    if sims.shape[1] <= k:
        return np.argsort(-sims, axis=1)
    top = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(sims, top, 1), axis=1), 1)


@dataclass
class SmallWorld:
    """Unit vectors with links per layer; layer i holds the first ``sizes[i]`` vectors."""

    vectors: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 32) -> SmallWorld:
        """Insert the vectors, which come in random order, in batches that double the graph."""
        n, sizes = len(vectors), [len(vectors)]
        while sizes[-1] > 4 * LAYER_SHARE:
            sizes.append(sizes[-1] // LAYER_SHARE)
        graph = cls(vectors, [np.full((size, 2 * NEIGHBOURS), -1, np.int32) for size in sizes])
        done = 0
        while done < n:
            stop = min(n, done + min(2048, max(256, done)))
            new = np.arange(done, stop)
            for layer, size in enumerate(sizes):
                own = new[new < size]
                if not len(own):
                    continue
                within = vectors[own] @ vectors[own].T
                np.fill_diagonal(within, -2)
                near = _best_columns(within, beam // 2)
                found, sims = own[near], np.take_along_axis(within, near, 1)
                if done:
                    old, old_sims = graph.search(vectors[own], beam, layer, done)
                    found, sims = np.hstack([found, old]), np.hstack([sims, old_sims])
                graph._connect(layer, own, found, sims)
            done = stop
        return graph

    def _diverse(self, found: np.ndarray, sims: np.ndarray, k: int) -> np.ndarray:
        """Up to ``k`` neighbours, each closer to the vector than to any chosen before; then the nearest."""
        order = np.argsort(-sims, axis=1, kind="stable")
        found, sims = np.take_along_axis(found, order, 1), np.take_along_axis(sims, order, 1)
        valid = (found >= 0) & (sims > -2)
        between = np.einsum("qad,qbd->qab", self.vectors[found], self.vectors[found])
        chosen = np.zeros(found.shape, bool)
        for j in range(found.shape[1]):
            blocked = (chosen & (between[:, j] > sims[:, j:j + 1])).any(axis=1)
            chosen[:, j] = valid[:, j] & ~blocked & (chosen.sum(axis=1) < k // 2)
        rank = np.where(chosen, -1, np.where(valid, np.arange(found.shape[1]), found.shape[1] + 1))
        pick = np.argsort(rank, axis=1, kind="stable")[:, :k]
        return np.where(np.take_along_axis(valid, pick, 1), np.take_along_axis(found, pick, 1), -1)

    def _connect(self, layer: int, own: np.ndarray, found: np.ndarray, sims: np.ndarray) -> None:
        links = self.links[layer]
        picked = self._diverse(found, sims, NEIGHBOURS)
        links[own, :picked.shape[1]] = picked
        # links back, a bounded number for each target, chosen again where its row is full
        source = np.repeat(own, picked.shape[1])
        target = picked.ravel()
        source, target = source[target >= 0], target[target >= 0]
        closeness = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-closeness, target))
        source, target = source[order], target[order]
        nth = np.arange(len(target)) - np.searchsorted(target, target)
        source, target, nth = source[nth < NEIGHBOURS], target[nth < NEIGHBOURS], nth[nth < NEIGHBOURS]
        nodes, row = np.unique(target, return_inverse=True)
        back = np.full((len(nodes), NEIGHBOURS), -1, np.int32)
        back[row, nth] = source
        for i in range(0, len(nodes), 1024):
            node, old, new = nodes[i:i + 1024], links[nodes[i:i + 1024]], back[i:i + 1024]
            both = np.hstack([old, np.where((new[:, :, None] == old[:, None, :]).any(2), -1, new)])
            near = np.einsum("qd,qad->qa", self.vectors[node], self.vectors[both])
            near[both < 0] = -2
            links[node] = self._diverse(both, near, links.shape[1])

    def search(self, queries: np.ndarray, beam: int, layer: int = 0, limit: int | None = None,
               ) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query among the first ``limit``, best first."""
        limit = len(self.vectors) if limit is None else limit
        top = max(i for i, links in enumerate(self.links) if i >= layer and (i == layer or min(len(links), limit) > 0))
        first = np.arange(min(limit, len(self.links[top]), 64))
        sims = queries @ self.vectors[first].T
        pick = _best_columns(sims, 8)
        found, sims = first[pick], np.take_along_axis(sims, pick, 1)
        for at in range(top, layer - 1, -1):
            found, sims = self._walk(queries, found, sims, self.links[at], beam if at == layer else 8, limit)
        return found, sims

    def _walk(self, queries: np.ndarray, found: np.ndarray, sims: np.ndarray, links: np.ndarray, beam: int,
              limit: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search: open the ``step`` best unopened entries of every beam until none is left."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, limit + 1), bool)
        seen[rows, found] = True
        seen[:, limit] = True
        found = np.hstack([found, np.full((n, max(0, beam - found.shape[1])), limit)])
        sims = np.hstack([sims, np.full((n, found.shape[1] - sims.shape[1]), -3.0, sims.dtype)])
        closed = found == limit
        active = np.arange(n)
        while len(active):
            f, s, c = found[active], sims[active], closed[active]
            pick = np.argsort(np.where(c, 4.0, -s), axis=1, kind="stable")[:, :step]
            usable = ~np.take_along_axis(c, pick, 1)
            np.put_along_axis(c, pick, True, 1)
            node = np.where(usable, np.take_along_axis(f, pick, 1), 0)
            near = np.where(usable[:, :, None], links[np.minimum(node, len(links) - 1)], -1).reshape(len(active), -1)
            near = np.where((near < 0) | (near >= limit), limit, near)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = limit
            fresh = ~seen[active[:, None], near]
            near = np.where(fresh, near, limit)
            seen[active[:, None], near] = True
            new = np.einsum("qd,qad->qa", queries[active], self.vectors[np.minimum(near, len(self.vectors) - 1)])
            new[~fresh] = -3
            f, s, c = np.hstack([f, near]), np.hstack([s, new]), np.hstack([c, ~fresh])
            keep = _best_columns(s, found.shape[1])
            found[active], sims[active] = np.take_along_axis(f, keep, 1), np.take_along_axis(s, keep, 1)
            closed[active] = np.take_along_axis(c, keep, 1)
            active = active[~closed[active].all(axis=1)]
        return np.where(found == limit, -1, found), sims

    def within(self, query: np.ndarray, start: np.ndarray, least: float) -> np.ndarray:
        """Every vector that links reach from ``start`` without leaving cosine ``least``."""
        hit = np.zeros(len(self.vectors), bool)
        tried = np.zeros(len(self.vectors), bool)
        tried[start] = hit[start] = True
        edge = start
        while len(edge):
            near = np.unique(self.links[0][edge])
            near = near[near >= 0]
            near = near[~tried[near]]
            tried[near] = True
            edge = near[self.vectors[near] @ query >= least]
            hit[edge] = True
        return np.flatnonzero(hit)

    def linked(self, queries: np.ndarray, least: float, beam: int) -> Iterator[np.ndarray]:
        """For each query in turn, the vectors found with cosine ``least`` or more."""
        slack = least - 1e-5  # single precision here; callers verify in double
        for i in range(0, len(queries), 512):
            found, sims = self.search(queries[i:i + 512], beam)
            for q, f, s in zip(queries[i:i + 512], found, sims):
                start = f[(s >= slack) & (f >= 0)]
                yield self.within(q, start, slack) if len(start) else start


def audited_beam(graph: SmallWorld, probes: np.ndarray, least: float, recall: float) -> int:
    """The smallest beam, doubling from 16, that finds the share ``recall`` of a probe's exact links.

    The share is a mean over the probes that have links, so large groups weigh no more than
    small ones. A probe doesn't count as its own link.
    """
    sims = probes @ graph.vectors.T
    exact = (sims >= least) & (sims < 1 - 1e-6)
    linked = exact.any(axis=1)
    probes, exact, beam = probes[linked], exact[linked], 16
    while beam < len(graph.vectors) and len(probes):
        found = [hits[at].sum() / hits.sum() for hits, at in zip(exact, graph.linked(probes, least, beam))]
        if np.mean(found) >= recall:
            break
        beam *= 2
    return beam


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id with the smallest id it is connected to by these links."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, low = at[:len(a)], at[len(a):], np.arange(len(ids))
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return ids, ids[low]
        low = new


@dataclass
class Spanning:
    """Links taken in one query at a time, cut down to a spanning set as they pile up."""

    a: list[np.ndarray]
    b: list[np.ndarray]
    pending: int = 0

    def add(self, node: int, found: np.ndarray, most: int = 1 << 20) -> None:
        self.a.append(np.full(len(found), node))
        self.b.append(found)
        self.pending += len(found)
        if self.pending > most:
            a, b = self.links()
            self.a, self.b, self.pending = [a], [b], 0

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked id but the smallest of its group, with that smallest id."""
        node, low = _spanning(np.concatenate(self.a), np.concatenate(self.b))
        return node[node != low], low[node != low]


def _answers(graph: SmallWorld, exact: np.ndarray, ids: np.ndarray, copies: np.ndarray, own: np.ndarray, queries: np.ndarray,
             least: float, beam: int) -> pa.RecordBatch:
    """``(vec_id, n_links, a, b)``: each query's links to the graph's vectors, then a spanning set of those links."""
    counts, spanning = np.zeros(len(own), np.int64), Spanning([own[:0]], [own[:0]])
    for i, found in enumerate(graph.linked(queries.astype(np.float32), least, beam)):
        found = found[(exact[found] @ queries[i] >= least) & (ids[found] != own[i])]
        counts[i] = copies[found].sum()
        spanning.add(own[i], ids[found])
    a, b = spanning.links()
    return pa.RecordBatch.from_pydict({"vec_id": np.append(own, a), "n_links": np.append(counts, np.zeros(len(a), np.int64)),
                                       "a": np.append(own, a), "b": np.append(own, b)})


def near_duplicates(vectors: DataFrame, least: float = 0.9, recall: float = 0.99, shard_rows: int = 32768) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector, linked at cosine ``least`` or more.

    Cosines are verified in double precision. Vectors that are null, zero or hold null
    or non-finite components link with nothing. Repeated rows of one id count once; rows
    without an id are left out. Equal vectors are compared once, for the smallest of
    their ids, and count as often as they occur.
    """
    every = vectors.where("vec_id is not null")
    usable = finite() & F.exists("embedding", lambda x: x != 0)
    rows = written(every.where(usable).select("vec_id", F.col("embedding").alias("v"))
                   .dropDuplicates(["vec_id"]), "vectors")
    single = written(rows.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("vec_id").alias("n")), "distinct")
    shards = max(1, -(-single.count() // shard_rows))

    # every shard is audited with the same probes from all shards, beside some of its own
    probes = [r["v"] for r in single.orderBy(F.xxhash64(F.lit(2), "vec_id")).limit(PROBES).collect()]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One shard: first its own vectors, which make up the graph, then all vectors as queries."""
        members, graph = [], None
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            if not asks.all():
                members.append(batch.filter(pa.array(~asks)))
            if not asks.any():
                continue
            if graph is None:
                if not members:
                    return  # a shard without vectors has nothing to link with
                table = pa.Table.from_batches(members)
                order = np.random.default_rng(17).permutation(table.num_rows)
                ids, copies = table["vec_id"].to_numpy()[order], table["n"].to_numpy()[order]
                x = _unit(matrix(table["v"])[order])
                members, table = [], None
                graph = SmallWorld.build(x.astype(np.float32))
                shared = _unit(np.array([p for p in probes if len(p) == x.shape[1]]).reshape(-1, x.shape[1])).astype(np.float32)
                beam = audited_beam(graph, np.vstack([shared, graph.vectors[:PROBES]]), least, recall)
            queries = batch.filter(pa.array(asks))
            yield _answers(graph, x, ids, copies, queries["vec_id"].to_numpy(), _unit(matrix(queries["v"])), least, beam)

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = (single.withColumn("shard", shard).withColumn("asks", F.lit(False))
             .unionByName(single.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True)))
             .repartitionById(shards, F.col("shard")).sortWithinPartitions("asks"))
    found = written(dealt.mapInArrow(link, "vec_id long, n_links long, a long, b long"), "links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("near"))
    joined = components(found.select("a", "b")).withColumnRenamed("id", "vec_id")
    groups = (single.join(counts, "vec_id").join(joined, "vec_id", "left")
              .select(F.col("vec_id").alias("first"), (F.col("near") + F.col("n") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    first = (rows.join(single.where("n > 1").select("v", F.col("vec_id").alias("first")), "v", "left")
             .select("vec_id", F.coalesce("first", "vec_id").alias("first")))
    component = F.coalesce("component_id", "vec_id")
    return (every.select("vec_id").distinct().join(first, "vec_id", "left").join(groups, "first", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
