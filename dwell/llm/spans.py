"""Text spans as arrays of (kind, start, end) structs, their digests, and redaction.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def span_report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Per document: how many spans of each base kind, their digest, and all spans as text."""
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[of(k).alias(f"n_{k}") for k in base],
        F.sha2(_joined(F.filter("spans", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans join the first."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    cut = F.aggregate(spans, start, lambda a, s: F.struct(
        F.when(s.start >= a.at, F.concat(a.out, F.substring(text, a.at + 1, s.start - a.at), F.lit("["), s.kind, F.lit("]")))
        .otherwise(a.out).alias("out"), F.greatest(a.at, s.end).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(cut.out, F.substring(text, cut.at + 1, F.length(text)))).otherwise(text)
