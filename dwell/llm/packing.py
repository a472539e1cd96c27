"""Packing tokenized documents into fixed-size training sequences.

Documents are tokenized, documents above the sequence length are cut, and the pieces
are packed into as few sequences as can be found. Only the number of pieces of each
length matters to the packing, so bin completion runs on that histogram, whose size is
the sequence length however large the corpus is. It yields fillings and how often each
is used; every piece then looks up its place from its rank among pieces of its length.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.tables import written
from dwell.llm.text import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
ADDED = {"<|endoftext|>": 50256}  # matched as a whole, before the text is split
PIECES = "doc_id long, piece int, start long, length long, tokens binary"


@lru_cache(maxsize=1)
def encoder(ranks_path: str) -> Callable[[str], bytes]:
    """Byte-level BPE of a text as little-endian unsigned 32-bit ids, from a file of token ranks."""
    import tiktoken

    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED)
    return lambda text: bpe.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def tokenized_pieces(documents: DataFrame, sequence_length: int = 1024, end_id: int = 2,
                     ranks_path: str | None = None) -> DataFrame:
    """Pieces of at most ``sequence_length`` tokens that together hold every document.

    Each document ends with ``end_id``; null and empty texts consist of it alone. Of a
    document that is cut, the first piece takes the remainder and the others are full.
    ``ranks_path`` names the vocabulary on every executor, by default in the folder that
    TOKENIZER_DIR names there.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = encode(text or "") + end
                n = len(tokens) // 4
                stop = (n - 1) % sequence_length + 1
                start = piece = 0
                while start < n:
                    rows.append((doc_id, piece, start, stop - start, tokens[4 * start:4 * stop]))
                    start, stop, piece = stop, stop + sequence_length, piece + 1
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def token_count(ranks_path: str | None = None) -> Column:
    """How many tokens the pieces of ``text`` hold together, the one at its end included."""
    @F.udf("long", useArrow=True)
    def count(text: str | None) -> int:
        return len(encoder(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))(text or "")) // 4 + 1

    return count("text")


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """No packing needs fewer bins: by total size, and by items that cannot share a bin."""
    total = sum(n * c for n, c in counts.items())
    best = -(-total // capacity)
    for small in {n for n in counts if 2 * n <= capacity} | {0}:
        large = sum(c for n, c in counts.items() if n > capacity - small)
        middle = [(n, c) for n, c in counts.items() if small <= n <= capacity - small]
        half = sum(c for n, c in middle if 2 * n > capacity)
        rest = sum(n * c for n, c in middle) - half * capacity
        best = max(best, large + half + max(0, -(-rest // capacity)))
    return best


def _reachable(sizes: list[int], room: int) -> list[int]:
    """For each place in ``sizes``, which totals up to ``room`` the items from there on can give, as bits."""
    sums, out = 1, []
    for n in reversed(sizes):
        step = n
        while step <= room:
            sums |= sums << step & (2 << room) - 1
            step *= 2
        out.append(sums)
    return out[::-1]


def completions(room: int, lengths: list[int], counts: dict[int, int], slack: int, steps: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """Undominated fillings of ``room`` that waste ``slack`` at most, fewest and largest items first.

    A filling is dominated when one longer item fits in place of one or two of its own,
    or when a further item fits. The empty filling comes when nothing fits. Items are tried
    only where totals within the slack remain, and no longer than ``steps`` lasts.
    """
    left = {n: counts[n] for n in lengths if n <= room}
    sizes = sorted(left, reverse=True)
    if not sizes:
        if room <= slack:
            yield ()
        return
    if sizes[0] == room:
        yield (room,)  # a perfect single item dominates every other filling
        return
    have, sums = np.array(sizes[::-1]), _reachable(sizes, room)

    def fits_between(low: int, high: int) -> bool:
        i = int(np.searchsorted(have, low))
        return i < len(have) and have[i] <= high

    def dominated(room: int, chosen: tuple[int, ...]) -> bool:
        pairs = {a + b for i, a in enumerate(chosen) for b in chosen[i + 1:]}
        return any(fits_between(p, p + room) for p in pairs) or any(
            room and fits_between(c + 1, c + room) and not set(chosen) & set(range(c + 1, c + room + 1)) for c in chosen)

    open_fillings = [(room, 0, ())]  # the room left, the next size to try, the items so far
    while open_fillings and next(steps, None) is not None:
        room, at, chosen = open_fillings.pop()
        if room < next((n for n in reversed(sizes) if chosen.count(n) < left[n]), room + 1):
            if room <= slack and not dominated(room, chosen):
                yield chosen
            continue
        while at < len(sizes) and (sizes[at] > room or chosen.count(sizes[at]) >= left[sizes[at]]
                                   or not sums[at] >> max(0, room - sizes[at] - slack) & (2 << min(slack, room - sizes[at])) - 1):
            at += 1
        if at < len(sizes):
            open_fillings += [(room, at + 1, chosen), (room - sizes[at], at, (*chosen, sizes[at]))]


def pack_lengths(counts: dict[int, int], capacity: int, node_budget: int = 1000, step_budget: int = 100_000) -> list[tuple[tuple[int, ...], int]]:
    """Fillings, each with the number of bins it is used for, that hold exactly ``counts`` items.

    Branch and bound over fillings of the bin around the largest item left. The first
    descent, always taking the best fit, gives the first incumbent; branches whose waste
    rules out fewer bins are cut. The search ends at a proven optimum, when ``node_budget``
    bins have been filled or after trying ``step_budget`` items, with the best packing found.
    """
    target = least_bins(counts, capacity)
    total = sum(n * c for n, c in counts.items())

    def best_fit(left: dict[int, int]) -> list[tuple[tuple[int, ...], int]]:
        plan, sizes = [], sorted(left)
        while sizes:
            room, filling, at = capacity, [], len(sizes)
            while at := bisect_right(sizes, room, 0, at):  # the largest that fits, as often as it does
                n = sizes[at - 1]
                take = min(left[n], room // n)
                filling += [n] * take
                room -= take * n
                at -= 1
            times = min(left[n] // filling.count(n) for n in set(filling))
            for n in filling:
                left[n] -= times
            plan.append((tuple(filling), times))
            for n in set(filling):
                if not left[n]:
                    del sizes[bisect_right(sizes, n) - 1]
        return plan

    used = lambda plan: sum(t for _, t in plan)
    best = best_fit(dict(counts))
    visited, steps = 0, iter(range(step_budget))

    # one entry for each open bin: the items left, the plan so far, its waste, and fillings to try
    def choices(left: dict[int, int], waste: int):
        largest = max(left)
        rest = dict(left)
        rest[largest] -= 1
        slack = (used(best) - 1) * capacity - total - waste
        return ((largest, *c) for c in completions(capacity - largest, [n for n in rest if rest[n]], rest, slack, steps))

    stack = [(dict(counts), [], 0, choices(dict(counts), 0))] if counts else []
    while stack and used(best) > target and visited < node_budget:
        left, plan, waste, options = stack[-1]
        filling = next(options, None)
        visited += 1
        if filling is None:
            stack.pop()
            continue
        idle = capacity - sum(filling)
        times = min(left[n] // filling.count(n) for n in set(filling))
        if idle:  # no more than the waste that still allows fewer bins
            times = min(times, ((used(best) - 1) * capacity - total - waste) // idle)
            if times < 1:
                continue
        after = dict(left)
        for n in filling:
            after[n] -= times
        after = {n: c for n, c in after.items() if c}
        done = [*plan, (filling, times)]
        rest = [*done, *best_fit(dict(after))]
        if used(rest) < used(best):
            best = rest
        if after and used(done) + least_bins_by_size(after, capacity) < used(best):
            stack.append((after, done, waste + idle * times, choices(after, waste + idle * times)))
    return best


def least_bins_by_size(counts: dict[int, int], capacity: int) -> int:
    return -(-sum(n * c for n, c in counts.items()) // capacity)


def pack(pieces: DataFrame, sequence_length: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed without gaps from offset 0.

    Every row has a ``length`` from 1 to ``sequence_length``; other columns are kept.
    """
    spark = pieces.sparkSession
    # places are found on ids and lengths, so the tokens move only once, to meet them
    rows = written(pieces.withColumn("__id", F.monotonically_increasing_id()), "pieces")
    numbered = rows.select("__id", "length", F.shiftright("__id", 33).alias("__part"))  # the id's upper bits name the writing task
    by_part = numbered.groupBy("length", "__part").count()
    before = by_part.select("length", "__part", (F.sum("count").over(
        Window.partitionBy("length").orderBy("__part")) - F.col("count")).alias("__before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, first, base = [], dict.fromkeys(counts, 0), 0
    for filling, times in pack_lengths(counts, sequence_length):
        offset = 0
        for n in filling:
            slots.append((n, first[n], first[n] + times, base - first[n], offset))
            first[n] += times
            offset += n
        base += times
    # one row for each item of each filling: bounded by the sequence length, not by the corpus
    places = F.broadcast(spark.createDataFrame(slots, "length long, `from` long, until long, shift long, offset long"))
    nth = F.row_number().over(Window.partitionBy("length", "__part").orderBy("__id")) - 1
    ranked = numbered.withColumn("__nth", nth).join(before, ["length", "__part"]).withColumn("__rank", F.col("__before") + F.col("__nth"))
    placed = ranked.join(places, (ranked["length"] == places["length"]) & (F.col("__rank") >= F.col("from")) & (F.col("__rank") < F.col("until")))
    placed = placed.select("__id", (F.col("shift") + F.col("__rank")).alias("sequence_id"), "offset")
    return rows.join(placed, "__id").drop("__id")


def packed_digests(documents: DataFrame, sequence_length: int = 1024) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its tokens."""
    pieces = tokenized_pieces(documents, sequence_length)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), sequence_length)
