"""Landed tab-separated event files: validation, typed parsing and audits.

Raw lines come as (path, lineNo, line), one row per physical line. Line 1 of
each file is a header whose names are not trusted; fields bind by position.
A data line is valid when it is non-empty, splits on tab into exactly five
fields, has non-empty category, product and userId, and its time field reads
``YYYY-MM-DD HH:MM:SS`` with an optional fraction of one to six digits and
names a real UTC time. Quotes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.sources.events import EVENT_COLUMNS, EVENT_SCHEMA

# The exact header line of a well-formed file: the five field names joined by tabs.
EXPECTED_HEADER = "\t".join(EVENT_COLUMNS)
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Rejection reasons, in the order they are tested.
REASONS = ["empty_line", "field_count", "missing_key", "bad_time"]


def parse_utc_time(text: str | Column) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text as a UTC timestamp; null unless valid.

    The text must match the form exactly and name a real time (no 25:61 or
    30 February). A ``Z`` is appended and parsed as the zone, so the result
    does not depend on the session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X"))
    return F.when(t.rlike(TIME_PATTERN), parsed)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (lineNo > 1) with their fields, parsed time and first failing reason.

    ``reason`` is null for a valid line.
    """
    return _with_reason(lines.where(F.col("lineNo") > 1))


def _with_reason(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), "\t", -1)
    n = F.size(fields)
    data = lines.withColumn("__f", fields).withColumn("__n", n)
    f = [F.col("__f")[i] for i in range(5)]
    parsed = parse_utc_time(f[3])
    reason = (F.when(F.col("line") == "", "empty_line")
              .when(F.col("__n") != 5, "field_count")
              .when((f[0] == "") | (f[1] == "") | (f[2] == ""), "missing_key")
              .when(parsed.isNull(), "bad_time"))
    return data.select(
        "path", "lineNo", "line",
        f[0].alias("category"), f[1].alias("product"), f[2].alias("userId"),
        F.when(F.col("__n") == 5, parsed).alias("eventTime"),
        F.when(f[4] != "", f[4]).alias("eventType"),
        reason.alias("reason"))


def valid_events(classified: DataFrame) -> DataFrame:
    """Typed events of the valid lines, with their path and line number."""
    return (classified.where(F.col("reason").isNull())
            .select("path", "lineNo", "category", "product", "userId", "eventTime", "eventType"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Invalid data lines with their unchanged text and first failing reason."""
    return classified.where(F.col("reason").isNotNull()).select("path", "lineNo", "line", "reason")


def file_audit(lines: DataFrame) -> DataFrame:
    """One load report per file: header check, line counts, valid and rejected rows, time range."""
    data, valid = F.col("lineNo") > 1, F.col("reason").isNull()
    header = F.when(F.col("lineNo") == 1, F.col("line") == EXPECTED_HEADER)
    return _with_reason(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.max(header), F.lit(False)).alias("headerExact"),
        F.count(F.when(data, 1)).alias("dataLines"), F.count(F.when(data & valid, 1)).alias("validRows"),
        F.count(F.when(data & ~valid, 1)).alias("rejectedRows"),
        F.min(F.when(data & valid, F.col("eventTime"))).alias("firstEventTime"),
        F.max(F.when(data & valid, F.col("eventTime"))).alias("lastEventTime"))


def read_event_files(spark: SparkSession, paths: str | list[str], delimiter: str = "\t",
                     header: bool = True) -> DataFrame:
    """Typed rows from landed delimited files with the fixed five-field schema.

    With ``header`` the first line of every file is skipped whatever it holds;
    fields bind by position; quoting is off, so quotes stay in the text; empty
    fields are null; missing trailing fields are null and extra ones are
    dropped; empty lines give no row. ``eventTime`` is null unless the text is a
    valid UTC time, and the row's other fields are kept. Nothing is trimmed,
    case-folded or deduplicated.
    """
    text_schema = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
    raw = (spark.read.schema(text_schema)
           .option("sep", delimiter).option("header", header).option("quote", "\u0000")
           .option("escape", "\u0000").option("mode", "PERMISSIVE")
           .option("enforceSchema", True)
           .csv(paths))
    return raw.select(
        *[F.col(c) for c in EVENT_COLUMNS[:3]],
        parse_utc_time("eventTime").alias("eventTime"),
        F.col("eventType"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields])
