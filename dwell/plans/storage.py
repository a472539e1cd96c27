"""Where jobs keep the tables they publish and the state they resume from.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). Jobs never
pick a machine-local temporary folder themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before publishing tables")
    return d.rstrip("/")


# Bumped whenever the layout or meaning of stored tables changes, so jobs never
# resume from state written by an incompatible version.
LAYOUT = "layout-6"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables under the shared checkpoint folder."""
    return "/".join([shared_dir(spark), "dwell", LAYOUT, *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize into the checkpoint folder, so a lost executor replays from here."""
    return df.checkpoint(eager=True)
