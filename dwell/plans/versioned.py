"""Published tables that can be replaced without deleting anything.

A table folder holds versions, ``v=<millis>-<nonce>``, each written by one Spark
job through the normal commit protocol, so a version is visible only once its
``_SUCCESS`` marker exists. Readers take the newest committed version: of the
whole table, or of each partition value when versions carry partitions
(replacing one day, or one bucket of keys, then rewrites only that part). A
crashed writer leaves an uncommitted version that readers ignore, and a rerun
simply writes a newer one. Old versions are kept for time travel and can be
expired by the table's owner.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def new_version(tag: str | None = None) -> str:
    """A version folder name that sorts by time; ``tag`` names the batch it holds."""
    return f"v={int(time.time() * 1000):013d}-{tag or uuid.uuid4().hex[:8]}"


def has_tagged_version(spark: SparkSession, table_dir: str, tag: str) -> bool:
    """Whether a committed version holds the batch named ``tag``."""
    return any(v.endswith(f"-{tag}") for v in committed_versions(spark, table_dir))


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders, oldest first."""
    return [v for v in child_dirs(spark, table_dir)
            if v.startswith("v=") and exists(spark, f"{table_dir}/{v}/{SUCCESS}")]


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  tag: str | None = None) -> str:
    """Write ``df`` as a new version of the table; returns the version's folder."""
    path = f"{table_dir}/{new_version(tag)}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_read(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Write an intermediate result once, so that several steps can start from its files."""
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_latest(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed whole-table version, or None when there is none."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{table_dir}/{versions[-1]}")


FULL = "full"
COMPACT_EVERY = 16


def _since_full(versions: list[str]) -> list[str]:
    """Versions from the newest full one on: a full version holds every partition."""
    for i in range(len(versions) - 1, -1, -1):
        if versions[i].endswith(f"-{FULL}"):
            return versions[i:]
    return versions


def newest_partitions(spark: SparkSession, table_dir: str, partition_col: str) -> dict[str, str]:
    """For each partition folder of ``partition_col``, the newest version holding it."""
    newest: dict[str, str] = {}
    for v in _since_full(committed_versions(spark, table_dir)):
        for part in child_dirs(spark, f"{table_dir}/{v}"):
            if part.startswith(f"{partition_col}="):
                newest[part] = v
    return newest


def read_partitions(spark: SparkSession, table_dir: str, parts: list[str], schema: str | None = None) -> DataFrame:
    """The rows of partitions given as ``version/partition``, or of whole versions."""
    reader = spark.read.option("basePath", table_dir)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{table_dir}/{part}" for part in parts]).drop("v")


def read_latest_partitions(spark: SparkSession, table_dir: str, partition_col: str,
                           schema: str | None = None) -> DataFrame | None:
    """For each value of ``partition_col``, its rows from the newest version holding it."""
    newest = newest_partitions(spark, table_dir, partition_col)
    if not newest:
        return None
    return read_partitions(spark, table_dir, [f"{v}/{part}" for part, v in sorted(newest.items())], schema)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only what they wrote themselves in the same run."""
    fs, p = _fs(spark, path)
    if not fs.delete(p, True):
        raise RuntimeError(f"could not remove {path}")


def read_all(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of every committed version: for append-only tables written one load at a time."""
    versions = committed_versions(spark, table_dir)
    return read_partitions(spark, table_dir, versions) if versions else None


def read_since_full(spark: SparkSession, table_dir: str, schema: str) -> DataFrame | None:
    """Rows of the newest full version and of all later ones: for tables written as changes."""
    versions = _since_full(committed_versions(spark, table_dir))
    return read_partitions(spark, table_dir, versions, schema) if versions else None


def piled_up(spark: SparkSession, table_dir: str, every: int = COMPACT_EVERY) -> bool:
    """Whether more than ``every`` versions must be read for the current state."""
    return len(_since_full(committed_versions(spark, table_dir))) > every


def compact_partitions(spark: SparkSession, table_dir: str, partition_col: str,
                       every: int = COMPACT_EVERY) -> bool:
    """Write the current state as one full version once ``every`` versions piled up.

    Readers then start from that version, so listing work stays bounded
    however many batches the table has seen. Older versions stay on disk.
    """
    if not piled_up(spark, table_dir, every):
        return False
    current = read_latest_partitions(spark, table_dir, partition_col)
    if current is None:
        return False
    write_version(current, table_dir, [partition_col], tag=FULL)
    return True
