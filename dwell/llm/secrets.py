"""Credentials in text: fixed key formats, and assigned values that are hard to guess.

Three patterns find assignments to credential names, access key ids and long
hexadecimal runs. Values that stand in a credential's place are also priced by a
dynamic program: the cheapest split of the value into words, dates, repeats,
keyboard or alphabet walks and brute-force characters gives the guesses an attacker
needs. Values that cost enough are reported as ``value`` spans, so placeholders such
as ``password: changeme`` stand apart from working secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.spans import redacted, span_report
from dwell.llm.text import slices

BASE_KINDS = ("assign", "access", "hex")
_ORDER = {k: i for i, k in enumerate((*BASE_KINDS, "value"))}

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")
# Names whose values are priced whole: up to white space, a closing quote, or a separator before white space or another name.
# A name may end a longer one, as in DB_PWD; words such as compass and bypass are no such names.
_CONTEXT = re.compile(r"""(?i:password|passwd|secret|token|pwd|pass(?:phrase|code)|(?<!com)(?<!by)(?<!sur)(?<!tres)(?<!over)(?<!under)(?<!im)pass
    |login|credentials?|(?:api|secret|private|access|client|auth)[_-]?key)\b["']?\s*[:=]\s*
    (?:"([^\s"]+)|'([^\s']+)|((?:[^\s"',;&]|["'](?=\w)|[,;&](?!\s|["']|$|[\w.-]+["']?[:=]))+))""", re.ASCII | re.VERBOSE)
_CONTEXT_NAMES = ("pwd", "pass", "login", "credential", "key", "secret", "token")

# Words that guessers try first, most common first.
COMMON_WORDS = ("password", "admin", "welcome", "letmein", "login", "master", "dragon", "monkey", "secret",
                "shadow", "sunshine", "princess", "football", "baseball", "superman", "iloveyou", "trustno",
                "starwars", "hello", "freedom", "whatever", "changeme", "default", "example", "test", "guest",
                "root", "user", "pass", "token", "summer", "winter", "spring", "autumn", "love", "none", "null")
_WALKS = ("abcdefghijklmnopqrstuvwxyz", "0123456789", "qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
_NEXT = {pair for walk in _WALKS for w in (walk, walk[::-1]) for pair in zip(w, w[1:])}
_LEET = str.maketrans("0134578@$!", "oieastbasi")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])[-./]?(?:0[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])[-./]?(?:0?[1-9]|1[0-2])[-./]?(?:19|20)?\d\d")


def _stretches(holds: list[bool]) -> list[int]:
    """For each place, the first place from there on where ``holds`` is false."""
    ends = [len(holds)] * (len(holds) + 1)
    for i in range(len(holds) - 1, -1, -1):
        ends[i] = ends[i + 1] if holds[i] else i
    return ends[:-1]


def _dates(value: str, start: int) -> Iterator[tuple[int, float]]:
    """The end and cost of each date or year that starts at ``start``."""
    if value[start].isdigit():
        for end in range(start + 4, min(len(value), start + 10) + 1):
            if _DATE.fullmatch(value, start, end):
                yield end, 2.1 if end - start == 4 else 4.6


def guess_cost(value: str, words: tuple[str, ...] = COMMON_WORDS) -> float:
    """log10 of the guesses needed for ``value`` by its cheapest segmentation."""
    low = value.lower()
    plain = low.translate(_LEET)
    pool = (26 * any("a" <= c <= "z" for c in value) + 26 * any("A" <= c <= "Z" for c in value)
            + 10 * any("0" <= c <= "9" for c in value) + 33 * any(not c.isalnum() for c in value))
    single = math.log10(max(pool, 10))
    rank = {w: math.log10(i + 2) for i, w in enumerate(words)}
    longest = max(map(len, words), default=0)
    best = [0.0] + [math.inf] * len(value)

    def offer(end: int, cost: float) -> None:
        if cost < best[end]:
            best[end] = cost

    # a repeat or walk is left at its end, or where a word or date may begin that goes on beyond it
    tail = max(longest, 10)
    runs = _stretches([a == b for a, b in zip(value, value[1:])])
    walks = _stretches([pair in _NEXT for pair in zip(low, low[1:])])
    blocks = {size: _stretches([a == b for a, b in zip(value, value[size:])]) for size in (2, 3, 4)}
    for i in range(len(value)):
        here = best[i]
        offer(i + 1, here + single)
        for j in range(i + 3, min(len(value), i + longest) + 1):
            for text, extra in ((low, 0.0), (plain, 0.6)):
                if text[i:j] in rank:
                    changed = value[i:j] != low[i:j]
                    offer(j, here + rank[text[i:j]] + extra + 0.5 * changed)
        for end, cost in _dates(value, i):
            offer(end, here + cost)
        for ends, cost in ((runs, single), (walks, 1.5)):
            last = ends[i] + 1 if i < len(ends) else 0
            for end in range(max(i + 3, last - tail), last + 1):
                offer(end, here + cost + math.log10(end - i))
        for size, ends in blocks.items():  # a block that repeats at once
            last = ends[i] + size if i < len(ends) else 0
            for times in range(max(2, (last - tail - i) // size), (last - i) // size + 1):
                offer(i + times * size, here + size * single + math.log10(times))
    return best[-1]


def secret_spans(text: str, min_cost: float = 8.0) -> list[tuple[str, int, int]]:
    """All spans of a text, by start and then kind."""
    found, values, low = [], {}, text.lower() if ":" in text or "=" in text else ""  # values: start to end
    if any(n in low for n in _NAMES):
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                found.append(("assign", *m.span()))
                values[m.start(2)] = m.end(2)
    if any(n in low for n in _CONTEXT_NAMES):
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if end - start >= 6:
                values[start] = max(end, values.get(start, 0))
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("value", start, end) for start, end in values.items() if guess_cost(text[start:end]) >= min_cost]
    return sorted(found, key=lambda s: (s[1], _ORDER[s[0]], s[2]))


def find_secrets(documents: DataFrame, min_cost: float = 8.0) -> DataFrame:
    """``(doc_id, spans)`` for every document; a null or empty text has no spans."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t or "", min_cost)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts, digest and list of the spans of every document."""
    return span_report(find_secrets(documents), BASE_KINDS)


def redact_secrets(documents: DataFrame, min_cost: float = 8.0) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by its kind; all else is kept."""
    names = documents.columns
    kind = "array<struct<kind:string,start:int,end:int>>"

    @F.udf(kind, useArrow=True)
    def spans(text: str | None) -> list[dict]:
        return [{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(text or "", min_cost)]

    found = documents.withColumn("__spans", spans("text"))
    return found.withColumn("text", redacted(F.col("text"), F.col("__spans"))).select(*[F.col(f"`{n}`") for n in names])
