"""Mixing a corpus to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by weight. A branch that cannot supply its share
gives the shortage to its siblings first; only what they cannot supply either goes back
to the level above. Each leaf then supplies whole passes over its documents, and of one
more pass, in a seeded order of its own, the documents that fill the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.tables import written

BUCKET_ROWS = 4096


def estimated_tokens() -> Column:
    """Roughly one token for every four bytes of ``text``, and one at its end."""
    return F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4) + 1


def share_out(budget: float, weights: Mapping[str, float], supply: Mapping[str, float]) -> dict[str, float]:
    """Split ``budget`` by weight, no one above its supply; shortages go to the others by weight."""
    given, open_ = dict.fromkeys(weights, 0.0), {k for k in weights if weights[k] > 0 and supply[k] > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if supply[k] <= budget * weights[k] / total}
        if not full:
            for k in open_:
                given[k] = budget * weights[k] / total
            break
        for k in full:
            given[k] = supply[k]
        budget -= sum(supply[k] for k in full)
        open_ -= full
    return given


def leaf_budgets(budget: float, supply: Mapping[tuple[str, ...], float],
                 weights: Mapping[tuple[str, ...], float]) -> dict[tuple[str, ...], float]:
    """The budget of every leaf. ``weights`` may name any node by its path; others weigh 1 among siblings."""
    def down(path: tuple[str, ...], budget: float, leaves: dict[tuple[str, ...], float]) -> dict[tuple[str, ...], float]:
        if len(leaves) == 1 and path in leaves:
            return {path: min(budget, leaves[path])}
        branches: dict[str, dict[tuple[str, ...], float]] = {}
        for leaf, tokens in leaves.items():
            branches.setdefault(leaf[len(path)], {})[leaf] = tokens
        shares = share_out(budget, {k: weights.get((*path, k), 1.0) for k in branches}, {k: sum(b.values()) for k, b in branches.items()})
        return {leaf: b for k, branch in branches.items() for leaf, b in down((*path, k), shares[k], branch).items()}

    return down((), budget, dict(supply)) if supply else {}


def mixed(documents: DataFrame, levels: Sequence[Column], weights: Mapping[tuple[str, ...], float] | None = None,
          budget: float | None = None, max_epochs: int = 4, seed: int = 3, tokens: Column | None = None) -> DataFrame:
    """``documents`` with ``epoch``, one row for each time a document is used.

    ``levels`` give the tree from the top; a null value is a branch of its own. The
    budget in tokens is by default what the corpus holds, and no document is used more
    than ``max_epochs`` times. Every leaf gets its budget but for part of one document.
    """
    spark = documents.sparkSession
    keys = [f"__level{i}" for i in range(len(levels))]
    rows = documents.withColumns({k: F.coalesce(c.cast("string"), F.lit("")) for k, c in zip(keys, levels)}).withColumn("__tokens", estimated_tokens() if tokens is None else tokens)
    # the choice is made on ids and sizes; texts are only read again, never moved
    slim = written(rows.select(*keys, "__tokens", _row_id().alias("__id")), "mix")
    # one row for each leaf of the tree
    leaves = {tuple(r[k] for k in keys): (r["n"], r["total"]) for r in slim.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("__tokens").alias("total")).collect()}
    total = sum(t for _, t in leaves.values())
    budgets = leaf_budgets(total if budget is None else budget, {k: t * max_epochs for k, (_, t) in leaves.items()}, weights or {})
    plan = spark.createDataFrame(
        [(*k, int(b // leaves[k][1]), float(b % leaves[k][1]), max(1, leaves[k][0] // BUCKET_ROWS)) for k, b in budgets.items()],
        ", ".join([*(f"{k} string" for k in keys), "__whole int", "__rest double", "__buckets int"]))
    order = F.xxhash64(F.lit(seed), "__whole", "__id")
    slim = (slim.join(plan, keys).withColumn("__order", order)
            .withColumn("__bucket", F.floor((F.shiftright("__order", 33) + F.lit(2**30)) * F.col("__buckets") / F.lit(2**31)).cast("int")))
    # whole ranges of the seeded order first, then single documents in the range where the budget ends
    sums = slim.groupBy(*keys, "__bucket").agg(F.sum("__tokens").alias("__sum"), F.max("__order").alias("__last"))
    sums = sums.join(plan, keys).withColumn("__before", F.sum("__sum").over(Window.partitionBy(*keys).orderBy("__bucket")) - F.col("__sum"))
    full = sums.where(F.col("__before") + F.col("__sum") <= F.col("__rest")).select(*keys, "__last")
    ends = sums.where((F.col("__before") < F.col("__rest")) & (F.col("__before") + F.col("__sum") > F.col("__rest")))
    running = F.sum("__tokens").over(Window.partitionBy(*keys, "__bucket").orderBy("__order"))
    part = (slim.join(ends.select(*keys, "__bucket", "__before"), [*keys, "__bucket"]).withColumn("__upto", F.col("__before") + running)
            .where(F.col("__upto") <= F.col("__rest")).select(*keys, F.col("__order").alias("__last")))
    cuts = full.unionByName(part).groupBy(*keys).agg(F.max("__last").alias("__cut"))
    rows = rows.withColumn("__id", _row_id()).join(written(plan.join(cuts, keys, "left"), "mix-cuts"), keys)
    uses = F.col("__whole") + F.coalesce(order <= F.col("__cut"), F.lit(False)).cast("int")
    return (rows.where(uses > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), uses - 1)))
            .select(*[F.col(f"`{c}`") for c in documents.columns if c != "epoch"], "epoch"))


def _row_id() -> Column:
    return F.xxhash64("doc_id", F.xxhash64("text"))


def text_kind() -> Column:
    """A coarse domain by length: notes, articles and books."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return F.when(size < 1000, "note").when(size < 20000, "article").otherwise("book")
