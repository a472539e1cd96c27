"""Find stretches of words that repeat with some period, and collapse them to their first period.

A run repeats its first ``q`` words at least three times and cannot be extended. Words of a
text are appended level by level: for each power of two, every completed block of that many
words has a catcher, and each appended word compares the words up to it with the catcher one
to two blocks back. Where they agree, the block has come back, and a square of that period
ends near. Any run holds such blocks in a row, so neighbouring catches merge into one run, and
less than a block is left to compare at its ends. The comparisons of one level take one step
for all words of a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.text import _IS_SPACE, EXACT_CODE, mix, slices, spaced_words, span_hashes, utf8

MIN_PERIODS = 3  # fewer would need catchers for smaller blocks
RUNS = "array<struct<start:long,length:long,period:long>>"
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _chains(block: np.ndarray, period: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """``(start, end, period)`` of neighbouring blocks that came back at the same distance, by period."""
    order = np.lexsort((block, period))
    block, period = block[order], period[order]
    opens = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (block[1:] != block[:-1] + size))[:len(block)])
    closes = np.append(opens[1:], len(block)) - 1 if len(opens) else opens
    yield from zip(block[opens].tolist(), (block[closes] + size + period[closes]).tolist(), period[opens].tolist())


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many leading items are equal."""
    apart = np.flatnonzero(x != y)
    return int(apart[0]) if len(apart) else len(x)


def _inside(found: list[tuple[int, int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which spans lie within one of the runs found."""
    if not found:
        return np.zeros(len(starts), bool)
    runs = np.array(sorted(found))
    reach = np.maximum.accumulate(runs[:, 1])
    i = np.searchsorted(runs[:, 0], starts, side="right") - 1
    return (i >= 0) & (reach[i] >= ends)


def periodic_runs(words: np.ndarray, min_length: int, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all maximal runs of ``words``, in order.

    A run has ``MIN_PERIODS`` periods and ``min_length`` words or more; its period is the
    smallest. No run may be longer than ``longest``.
    """
    longest, n = len(words) if longest is None else longest, len(words)
    least = size = 1 << max(0, ((min_length + 2) // 3).bit_length() - 1)
    level = words
    for k in range(size.bit_length() - 1):
        level = mix(level[:-(1 << k) or None][:max(0, len(level) - (1 << k))] * _PAIR + level[1 << k:])
    found: list[tuple[int, int, int]] = []
    while size * MIN_PERIODS <= max(longest, min_length) and len(level):
        here = np.arange(len(level))
        own = here // size * size
        back = here[size:][level[size:] == level[own[size:] - size]]
        blocks, periods = own[back] - size, back - own[back] + size
        if size == least:  # the smallest blocks catch shorter periods too
            near = here[(level == level[own]) & (here != own)]
            blocks, periods = np.append(blocks, own[near]), np.append(periods, near - own[near])
        else:
            new = ~_inside(found, blocks, blocks + periods + size)
            blocks, periods = blocks[new], periods[new]
        caught = []
        for start, end, p in _chains(blocks, periods, size):
            lead = min(size, start)
            start -= _agreeing(words[start - lead:start][::-1], words[start - lead + p:start + p][::-1])
            end += _agreeing(words[end:end + size], words[end - p:end - p + size][:max(0, n - end)])
            if (end - start >= max(min_length, MIN_PERIODS * p) and not any(s <= start and end <= e for s, e, _ in caught if size == least)
                    and np.array_equal(words[start:end - p], words[start + p:end])):
                caught.append((start, end, p))
        found += caught
        if len(level) <= size:
            break
        level = mix(level[:-size] * _PAIR + level[size:])
        size *= 2
    return sorted(found)


def _collapsed(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text`` that no run repeats, joined by single spaces."""
    if not runs:
        return text[:-1].tobytes()
    keep = np.ones(len(starts), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return text[np.repeat(keep, ends - starts + 1)][:-1].tobytes()


def repetitions(documents: DataFrame, min_length: int = 24) -> DataFrame:
    """``(doc_id, runs, text)`` per row: its periodic runs by start, and its words without their repeats.

    Words are what white space parts, compared exactly. ``start`` counts words from 0. A run
    keeps its first period, unless another run drops that. Null and texts without words give no
    runs and an empty text. Rows are treated one by one, so repeated ones give equal results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = utf8(batch.column("text"))
            data, starts, ends, counts = spaced_words(data, bounds, ~_IS_SPACE)
            after = np.cumsum(counts)
            # a value of its own after each text, so that no run reaches across
            words = np.insert(span_hashes(data, starts, ends, EXACT_CODE), after, mix(np.arange(1, len(counts) + 1, dtype=np.uint64)))
            opens = after - counts + np.arange(len(counts))
            runs: list[list[tuple[int, int, int]]] = [[] for _ in counts]
            for start, end, period in periodic_runs(words, min_length, int(counts.max())):
                i = int(np.searchsorted(opens, start, side="right")) - 1
                runs[i].append((start - int(opens[i]), end - start, period))
            texts = []
            for i, (last, n) in enumerate(zip(after.tolist(), counts.tolist())):
                first = int(starts[last - n]) if n else 0
                texts.append(_collapsed(data[first:int(ends[last - 1]) + 1], starts[last - n:last], ends[last - n:last], runs[i]) if n else b"")
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in sorted(r, key=lambda r: (r[0], r[2]))] for r in runs]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "text"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, text string")


def repetition_report(documents: DataFrame, min_length: int = 24) -> DataFrame:
    """Per row: how many runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts, then the shorter period.
    """
    found = repetitions(documents, min_length)
    best = F.array_max(F.transform("runs", lambda r: F.struct((r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
