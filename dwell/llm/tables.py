"""Intermediate tables, seeded samples and connected components shared by the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.plans.storage import job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later uses start from the files, so neither a second use nor a lost executor
    repeats the work behind them.
    """
    path = job_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    seed: int) -> DataFrame:
    """``(text, label)`` of up to ``per_class`` training documents of either class.

    Rows come in the order of a seeded hash, so the sample is the same on every run;
    held-out documents and missing labels are left out.
    """
    rows = (labels.where(F.col(label).isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
            .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
            .withColumn("at", F.xxhash64(F.lit(seed), "doc_id")))
    picked = None
    for value in (0, 1):
        part = rows.where(F.col("label") == value).orderBy("at", "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    # at most 2 * per_class ids and labels: small enough to send to every task
    return (documents.select("doc_id", "text")
            .join(F.broadcast(picked.drop("at")), "doc_id").drop("doc_id"))


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(id, component)`` for every id on an edge ``(a, b)``; component is its smallest member.

    Each round links every neighbour of a node to the smallest id near it, first the
    larger neighbours, then the smaller ones, until all edges point straight at their
    component's smallest id. Rounds grow with the logarithm of the longest path.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        low = both.groupBy("node").agg(F.min("near").alias("low"))
        up = (both.join(low, "node").where("near > node")
              .select(F.col("near").alias("a"), F.least("low", "node").alias("b")).distinct())
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = (up.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        new = written(down, "edges")
        moved = new.join(edges, ["a", "b"], "left_anti").limit(1).count() or edges.join(new, ["a", "b"], "left_anti").limit(1).count()
        edges = new
        if not moved:
            ids = edges.toDF("id", "component")
            return ids.union(edges.select(F.col("b").alias("id"), "b").distinct())
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
