"""Personal data in text, and the terms around it that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Removing them is not
enough where other words identify the same person, so the corpus is asked how much each
term reveals: the share of a term's documents that hold one protected value, against that
value's share of all documents, measures the information that the term discloses about
it. Terms beyond the thresholds are marked wherever they occur.

Only DataFrame functions are used. Patterns are written without nested repetition, on
text in which separators inside a number or a host name are first marked, so long runs
of digits or dots cannot exhaust the regex engine's stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm.spans import redacted, span_report
from dwell.llm.tables import written

BASE_KINDS = ("email", "ip", "card", "phone")
_TERM = len(BASE_KINDS)
_MARK = "\u0001"
_LOCAL = "A-Za-z0-9._%+\\x01-"
_LETTER = r"[\p{L}\p{M}]"


def _located(text: Column, pattern: str | Column) -> Column:
    """``array<struct<start,end,value>>`` of the leftmost, non-overlapping matches of ``pattern``."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    def add(a: Column, x: Column) -> Column:
        start = a.at + F.length(x.gap)
        end = start + F.length(x.hit)
        return F.when(x.hit.isNull(), a).otherwise(F.struct(end.alias("at"), F.concat(a.found, F.array(
            F.struct(start.alias("start"), end.alias("end"), x.hit.alias("value")))).alias("found")))
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda a: a.found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 12 to 19 digits pass the card checksum."""
    digits = F.reverse(F.split(_digits(value), ""))
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 1, double(d.cast("int"))).otherwise(d.cast("int"))),
                        F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return F.length(_digits(value)).between(12, 19) & (total % 10 == 0)


def _small_parts(value: Column) -> Column:
    plain = F.transform(F.split(value, "[.]"), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(plain, lambda p: (F.length(p) <= 3) & (F.coalesce(F.when(F.length(p) <= 3, p).try_cast("int"), F.lit(0)) <= 255))


def base_spans(text: Column) -> Column:
    """``array<struct<start,rank,end,value>>`` of all pattern matches, by start and kind."""
    hosts = F.regexp_replace(F.translate(text, _MARK, " "), r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _MARK)
    numbers = F.regexp_replace(F.translate(text, _MARK, "x"), "(?<=[0-9])[ -](?=[0-9])", _MARK)
    email = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]+\x01[A-Za-z0-9\x01-]+"
    kinds: list[tuple[Column, Column, str, Callable[[Column], Column]]] = [
        (F.contains(text, F.lit("@")), hosts, email, lambda v: F.lit(True)),
        (F.rlike(text, F.lit(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]")), text, r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _small_parts),
        (F.rlike(text, F.lit("[0-9](?:[ -]?[0-9]){11}")), numbers, r"[0-9][0-9\x01]{11,}", _luhn),
        (F.contains(text, F.lit("+")), text, r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
    ]
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,value:string>>)")

    def spans(rank: int) -> Column:
        guard, source, pattern, ok = kinds[rank]
        good = F.filter(_located(source, pattern), lambda s: ok(s.value))
        return F.when(guard, F.transform(good, lambda s: F.struct(
            s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end"), s.value.alias("value")))).otherwise(none)

    found = map(spans, range(len(kinds)))
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{M}]+"), lambda w: w != "")


def _terms(text: Column) -> Column:
    """The different words of ``text`` in lower case."""
    return F.array_distinct(F.transform(_words(text), F.lower))


def find_personal_data(documents: DataFrame, least_documents: int = 3, least_share: float = 0.5,
                       least_part: float = 0.5) -> DataFrame:
    """``(doc_id, spans)`` for every document; a null or empty text has no spans.

    A term is marked in all texts if it occurs with a protected value in at least
    ``least_documents`` different texts, if ``least_share`` of all different texts with the
    term hold the value, and if it tells ``least_part`` of the information in the value.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("copy"))
    # the rows of a repeated text share the weight of one
    copies = written(texts.groupBy("copy").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    weighed = texts.join(copies, "copy", "left").withColumn("weight", 1 / F.coalesce("copies", F.lit(1)))
    weight = F.round(F.sum("weight"))

    base = F.transform("found", lambda s: F.struct(s.start.alias("start"), s["rank"].alias("rank"), s.end.alias("end")))
    blank = F.transform("found", lambda s: F.struct(F.lit("").alias("kind"), s.start.alias("start"), s.end.alias("end")))
    some = F.size("found") > 0
    found = written(weighed.withColumn("found", base_spans(F.col("text")))
                    .withColumn("terms", F.when(some, _terms(redacted(F.col("text"), blank))))
                    .select("row", "doc_id", "weight", base.alias("found"), F.when(some, F.array_distinct("found.value")).alias("values"), "terms",
                            F.when(some, F.array_except(_terms(F.col("text")), "terms")).alias("inner")), "personal-data")
    total = found.agg(weight).first()[0] or 0
    # only values and terms in enough texts can be told or tell
    held = written(found.select("weight", F.explode("values").alias("value")).groupBy("value").agg(weight.alias("held"))
                   .where((F.col("held") >= least_documents) & (F.col("held") < total)), "values")
    # words that a text has only inside protected values do not count as its terms
    words = weighed.select("weight", F.explode(_terms(F.col("text"))).alias("term")).union(
        found.select(-F.col("weight"), F.explode("inner")))
    spread = written(words.groupBy("term").agg(weight.alias("count")).where(F.col("count") >= least_documents), "terms")
    # a term in many more texts than a value cannot tell it, so a long list of values meets only rare terms
    told = written(found.select("row", F.explode("values").alias("value")).join(held, "value").groupBy("row").agg(
        F.collect_set(F.struct("value", "held")).alias("told"), F.max("held").alias("most")), "told")
    least_held = F.col("count") * least_share
    together = (found.select("row", "weight", F.explode("terms").alias("term")).join(told.select("row", "most"), "row").join(spread, "term")
                .where(F.col("most") >= least_held).join(told.select("row", "told"), "row")
                .select("term", "count", "weight", F.explode(F.filter("told", lambda v: v.held >= least_held)).alias("v"))
                .groupBy("term", "count", "v.value", "v.held").agg(weight.alias("both")).where(F.col("both") >= least_documents))
    share, own = F.col("both") / F.col("count"), F.log2(F.lit(total) / F.col("held"))
    telling = written(together.where((share >= least_share) & (F.log2(share) + own >= least_part * own)).select("term").distinct(), "telling")
    marks = written(texts.select("row", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
                    .join(telling, F.lower("word") == F.col("term")).groupBy("row").agg(F.collect_set("word").alias("words")), "marks")
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.array_join("words", "|"), F.lit(f")(?!{_LETTER})"))
    terms = texts.join(marks, "row").select("row", F.transform(_located(F.col("text"), pattern), lambda w: F.struct(
        w.start.alias("start"), F.lit(_TERM).alias("rank"), w.end.alias("end"))).alias("marked")).dropDuplicates(["row"])
    names = F.array(*map(F.lit, (*BASE_KINDS, "term")))
    every = F.array_sort(F.when(F.col("marked").isNull(), F.col("found")).otherwise(F.concat("found", F.filter("marked", lambda t: ~F.exists(
        "found", lambda s: (s.start < t.end) & (t.start < s.end))))))
    return found.select("row", "doc_id", "found").join(terms, "row", "left").select("doc_id", F.transform(every, lambda s: F.struct(
        F.element_at(names, s["rank"] + 1).alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts, digest and list of the spans of every document."""
    return span_report(find_personal_data(documents), BASE_KINDS)


def sanitised(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and the terms that disclose it replaced by their kinds.

    Texts are matched by ``doc_id``, which must be unique.
    """
    found = find_personal_data(documents).withColumnRenamed("spans", "__spans")
    return (documents.join(found, "doc_id").withColumn("text", redacted(F.col("text"), F.col("__spans")))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
