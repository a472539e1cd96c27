"""Removal of long byte strings that an earlier document already has.

Every string of ``width`` bytes holds at least one anchor: the place whose next few
bytes have the smallest hash among all places of the string. Equal strings have equal
anchors, so a sparse set of suffixes, those that start at anchors, stands for all of
them. Anchors that occur in one document only are dropped. The others are sorted by
the text that follows, as in a suffix array: prefix polynomial hashes and binary search
find how far two suffixes agree, which makes a comparison in the mergesort logarithmic.
Agreements are checked byte by byte. Together with the text before an anchor they tell
which strings around it also start in a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import written
from dwell.llm.text import mix, slices, utf8

SEED = 16  # bytes that an anchor is hashed over
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = np.uint64(0x100000001B3)
_BUCKET_BYTES, _GROUP_BYTES = 32 << 20, 16 << 20  # text behind a bucket of anchors, and in a group of documents


def _slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of each ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        x = best(x[:-span], x[span:])
        span *= 2
    return best(x[:len(x) - (width - span)], x[width - span:]) if span < width else x


def anchors(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors in the texts within ``data``, and hashes of the bytes there."""
    n, inner = len(data), width - SEED + 1
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    padded = np.append(data, np.zeros(16 - n % 8, np.uint8))
    eight = np.empty(n + 8 - n % 8, np.uint64)
    for o in range(8):
        part = padded[o:o + (len(padded) - o) // 8 * 8].view(np.uint8)
        words = np.frombuffer(part.tobytes(), "<u8")
        eight[o::8] = words[:len(eight[o::8])]
    h = eight[:n - SEED + 1] * _A + eight[8:n - SEED + 9] * _B
    h ^= h >> np.uint64(32)
    h *= _A
    h ^= h >> np.uint64(29)
    least = _slide(h, inner, np.minimum)  # of the string that starts at each place
    for end in bounds[1:-1]:
        least[max(0, end - width + 1):end] = 0  # strings don't cross texts
    most = _slide(np.concatenate([np.zeros(inner - 1, np.uint64), least, np.zeros(inner - 1, np.uint64)]), inner, np.maximum)
    at = np.flatnonzero((most == h) & (h > 0))
    return at, h[at]


class Suffixes:
    """Suffixes as rows of bytes with prefix hashes, sorted within given groups."""

    def __init__(self, rows: np.ndarray, group: np.ndarray):
        self.rows, self.group = rows, group
        self.sums = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
        for j in range(rows.shape[1]):
            self.sums[:, j + 1] = self.sums[:, j] * _BASE + rows[:, j] + np.uint64(1)
        self.order = self._sorted()

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many leading bytes agree, by binary search over equal prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.rows.shape[1])
        while (low < high).any():
            mid = (low + high + 1) // 2
            same = self.sums[a, mid] == self.sums[b, mid]
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        at = self.common(a, b)
        full = at == self.rows.shape[1]
        at = np.minimum(at, self.rows.shape[1] - 1)
        return np.where(full, ties, self.rows[a, at] < self.rows[b, at])

    def _sorted(self) -> np.ndarray:
        """Bottom-up mergesort of all groups at once; ``group`` ascends."""
        n = len(self.rows)
        order, start = np.arange(n), np.searchsorted(self.group, self.group)
        size = np.searchsorted(self.group, self.group, side="right") - start
        width = 1
        while (active := np.flatnonzero(size > width)).size:
            own = active - start[active]
            run = own // width
            right = run % 2 == 1
            begin = start[active] + np.where(right, run - 1, run + 1) * width
            end = np.minimum(begin + width, start[active] + size[active])
            low, high = begin, np.maximum(begin, end)
            while (open_ := low < high).any():  # how much of the other run comes first
                mid = np.where(open_, (low + high) // 2, begin.clip(0, n - 1))
                first = self._before(order[mid.clip(0, n - 1)], order[active], right) & open_
                low, high = np.where(first, mid + 1, low), np.where(open_ & ~first, mid, high)
            merged = order.copy()
            merged[start[active] + np.where(right, run - 1, run) * width + own % width + (low - begin)] = order[active]
            order, width = merged, 2 * width
        return order

    def agreements(self) -> np.ndarray:
        """Bytes that each sorted suffix shares with the one before it, -1 across groups.

        Counted on the bytes themselves; if a hash collision has misled the sort, the
        suffixes are sorted again by their bytes.
        """
        def shared() -> tuple[np.ndarray, np.ndarray]:
            rows = self.rows[self.order]
            differ = np.column_stack([rows[1:] != rows[:-1], np.ones(len(rows) - 1, bool)])
            at = differ.argmax(axis=1)
            last = np.minimum(at, rows.shape[1] - 1)
            i = np.arange(len(at))
            return at, (rows[i, last] > rows[i + 1, last]) & (self.group[1:] == self.group[:-1])

        if len(self.rows) < 2:
            return np.full(len(self.rows), -1)
        at, wrong = shared()
        if wrong.any():
            self.order = np.lexsort((*self.rows.T[::-1], self.group))
            at, _ = shared()
        return np.append(-1, np.where(self.group[1:] == self.group[:-1], at, -1))


def repeated_strings(seed: np.ndarray, doc: np.ndarray, context: np.ndarray, left: np.ndarray, right: np.ndarray,
                     width: int) -> np.ndarray:
    """For each anchor and each l: whether the string that starts l bytes before it occurs in a smaller doc.

    ``context`` holds ``width - SEED`` bytes before each anchor and ``width`` from it on,
    of which ``left`` and ``right`` lie within the text.
    """
    before = width - SEED
    by_seed = np.argsort(seed, kind="stable")
    doc, context, left, right = doc[by_seed], context[by_seed], left[by_seed], right[by_seed]
    suffixes = Suffixes(np.ascontiguousarray(context[:, before:]), seed[by_seed])
    agree = suffixes.agreements()
    order = suffixes.order
    doc, context, left, right = doc[order], context[order], left[order], right[order]
    found = np.zeros((len(doc), before + 1), bool)
    sums, power = np.zeros(len(doc), np.uint64), 1
    for l in range(before + 1):
        if l:
            power = power * int(_BASE) % 2**64
            sums = sums + (context[:, before - l].astype(np.uint64) + np.uint64(1)) * np.uint64(power)
        run = np.cumsum(agree < width - l)
        rows = np.flatnonzero((left >= l) & (right >= width - l))
        key = mix(sums[rows] + run[rows].astype(np.uint64) * _B)
        at = np.argsort(key, kind="stable")
        rows, key = rows[at], key[at]
        opens = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        if not len(opens):
            continue
        sizes = np.diff(np.append(opens, len(key)))
        first = np.minimum.reduceat(doc[rows], opens)
        many = np.repeat(sizes > 1, sizes)
        later = many & (doc[rows] > np.repeat(first, sizes))
        holder = np.flatnonzero(doc[rows] == np.repeat(first, sizes))
        source = rows[holder[np.searchsorted(holder, opens)]]
        source, own = np.repeat(source, sizes)[later], rows[later]
        same = (context[own, before - l:before] == context[source, before - l:before]).all(axis=1)
        found[own[same], l] = True
    out = np.empty_like(found)
    out[by_seed[order]] = found
    return out


def _planes(values: np.ndarray) -> bytes:
    """Unsigned numbers with their first bytes together, then their second: high bytes compress to nothing."""
    if values.dtype.kind == "u" and values.dtype.itemsize > 1:
        values = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return values.tobytes()


def _packed(groups: np.ndarray, columns: dict[str, np.ndarray], name: str) -> pa.RecordBatch:
    """One row for each group, with its part of every column as bytes."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    opens = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.zeros(0, int)
    ends = np.append(opens[1:], len(groups))
    columns = {k: v[order] for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(groups[opens].astype(np.int32)), *(pa.array([_planes(v[i:j]) for i, j in zip(opens, ends)], pa.binary()) for v in columns.values())],
        [name, *columns])


def _unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    parts = [np.frombuffer(part, np.uint8) for part in table[name].to_pylist()]
    size = np.dtype(kind).itemsize
    if kind[0] == "u" and size > 1:
        parts = [np.ascontiguousarray(part.reshape(size, -1).T).ravel() for part in parts]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).view(kind)


def settled(seed: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Anchors known to be shared by two documents, but for two that tell others so.

    Of every hash found in several rows, one anchor in the first and one in the last row are left out.
    """
    order = np.lexsort((row, seed))
    seed, row = seed[order], row[order]
    opens = np.flatnonzero(np.append(True, seed[1:] != seed[:-1])) if len(seed) else np.zeros(0, int)
    ends = np.append(opens[1:], len(seed))[:len(opens)]
    sure = np.repeat(row[opens] < row[ends - 1], ends - opens)
    sure[opens] = sure[ends - 1] = False
    out = np.empty_like(sure)
    out[order] = sure
    return out


_NO_ID = 2**63 - 1


def repeated_spans(documents: DataFrame, width: int = 50) -> DataFrame:
    """``(doc_id, removed, kept)`` for every document, judged on its UTF-8 bytes.

    ``removed`` lists the maximal byte ranges covered by strings of ``width`` bytes that
    also start in a document with a smaller doc_id; ``kept`` is all the rest. A null text
    is empty. Rows that share a doc_id don't count as earlier than one another; rows
    without one count as later than all others.
    """
    before = width - SEED
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.xxhash64("doc_id", "text").alias("row"))
    sized = texts.select("row", F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.octet_length("text").alias("size"),
                         F.xxhash64("text").alias("x"), F.crc32(F.col("text").cast("binary")).alias("y"))
    sized = written(sized, "sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = max(1, -(-total // _GROUP_BYTES))
    buckets = max(1, -(-total // _BUCKET_BYTES))
    # whole copies of an earlier document go at once and lend nothing that it doesn't
    first = sized.groupBy("x", "y", "size").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (sized.join(first, ["x", "y", "size"]).where("doc > first")
              .select(F.pmod("row", F.lit(groups)).cast("int").alias("part"), "row"))
    texts = texts.withColumn("part", F.pmod("row", F.lit(groups)).cast("int"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _then_none(slices(batches)):
            if batch is not None:
                data, bounds = utf8(batch.column("text"))
                at, seed = anchors(data, bounds, width)
                own = np.searchsorted(bounds, at, side="right") - 1
                held.append((seed, batch.column("row").to_numpy()[own], (at - bounds[own]).astype(np.uint32)))
                size += len(at)
            if held and (batch is None or size > 1 << 20):
                seed, row, at = (np.concatenate(x) for x in zip(*held))
                # a common hash needn't gather all its anchors: the settled ones are dealt out by document
                bucket = np.where(settled(seed, row), buckets + row % buckets, (seed % np.uint64(buckets)).astype(np.int64))
                # half a hash is enough to tell anchors apart within a bucket
                yield _packed(bucket, {"seed": (seed >> np.uint64(32)).astype(np.uint32), "row": row, "at": at}, "bucket")
                held, size = [], 0

    def shared(key: tuple, table: pa.Table) -> pa.Table:
        seed, row, at = (_unpacked(table, c, k) for c, k in (("seed", "u4"), ("row", "i8"), ("at", "u4")))
        if key[0].as_py() < buckets:
            order = np.argsort(seed, kind="stable")
            seed, row, at = seed[order], row[order], at[order]
            opens = np.flatnonzero(np.append(True, seed[1:] != seed[:-1])) if len(seed) else np.zeros(0, int)
            several = np.zeros(0, bool)
            if len(opens):
                several = np.repeat(np.minimum.reduceat(row, opens) < np.maximum.reduceat(row, opens), np.diff(np.append(opens, len(seed))))
            seed, row, at = seed[several], row[several], at[several]
        order = np.lexsort((at, row))  # a document's anchors together
        seed, row, at = seed[order], row[order], at[order]
        return pa.Table.from_batches([_packed(row % groups, {"row": row, "at": at, "seed": seed}, "part")])

    found = (texts.select("row", "text").mapInArrow(sample, "bucket int, seed binary, row binary, at binary")
             .groupBy("bucket").applyInArrow(shared, "part int, row binary, at binary, seed binary"))
    whole = F.lit(None).cast("binary")
    marks = found.unionByName(copies.groupBy("part").agg(F.collect_list("row").alias("rows")).select(
        "part", whole.alias("row"), whole.alias("at"), whole.alias("seed"), "rows"), allowMissingColumns=True)

    def around(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        """The text around every shared anchor of documents that are no copies."""
        copied = set(marks["rows"].combine_chunks().flatten().to_pylist()) if marks.num_rows else set()
        marks = marks.filter(marks["row"].is_valid())
        row, at, seed = (_unpacked(marks, c, k) for c, k in (("row", "i8"), ("at", "u4"), ("seed", "u4")))
        data, bounds = utf8(table["text"])
        own_rows = table["row"].to_numpy()
        by_row = np.argsort(own_rows, kind="stable")
        keep = ~np.isin(row, np.fromiter(copied, np.int64, len(copied)))
        row, at, seed = row[keep], at[keep].astype(np.int64), seed[keep]
        if not len(row):
            return pa.Table.from_batches([_packed(row, dict.fromkeys(("seed", "doc", "row", "at", "context", "left", "right", "known_row", "known_at"), row), "bucket")])
        own = by_row[np.searchsorted(own_rows[by_row], row)]
        padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(width, np.uint8)])
        windows = np.lib.stride_tricks.sliding_window_view(padded, before + width)
        place = bounds[own] + at
        left = np.minimum(at, before).astype(np.uint8)
        right = np.minimum(bounds[own + 1] - place, width).astype(np.uint8)
        doc = table["doc_id"].combine_chunks().fill_null(_NO_ID).to_numpy()[own]
        context = windows[place]
        # of equal surroundings within this group only the first document's are sent on
        sums = np.zeros(len(row), np.uint64)
        for j in range(before + width):
            sums = sums * _BASE + context[:, j]
        order = np.lexsort((doc, sums))
        opens = np.flatnonzero(np.append(True, sums[order][1:] != sums[order][:-1]))
        first = np.empty(len(row), np.int64)
        first[order] = np.repeat(order[opens], np.diff(np.append(opens, len(order))))
        known = (doc > doc[first]) & (left == before) & (right == width) & (left[first] == before) & (right[first] == width)
        known[known] = (context[known] == context[first[known]]).all(axis=1)
        # what is known already needs no comparison, so it doesn't gather with the others of its hash
        bucket = np.where(known, row % (8 * buckets), (seed % np.uint32(8 * buckets)).astype(np.int64))
        sent = ~known
        new = _packed(bucket[sent], {"seed": seed[sent], "doc": doc[sent].view(np.uint64), "row": row[sent], "at": at[sent].astype(np.uint32),
                                     "context": context[sent], "left": left[sent], "right": right[sent]}, "bucket")
        old = _packed(bucket[known], {"known_row": row[known], "known_at": at[known].astype(np.uint32)}, "bucket")
        return pa.concat_tables([pa.Table.from_batches([new]), pa.Table.from_batches([old])], promote_options="default")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        known = table.filter(table["known_row"].is_valid())
        known_row, known_at = _unpacked(known, "known_row", "i8"), _unpacked(known, "known_at", "u4")
        table = table.filter(table["row"].is_valid())
        seed, doc, row, at, context, left, right = (_unpacked(table, c, k) for c, k in (
            ("seed", "u4"), ("doc", "u8"), ("row", "i8"), ("at", "u4"), ("context", "u1"), ("left", "u1"), ("right", "u1")))
        hits = repeated_strings(seed, doc.view(np.int64), context.reshape(-1, before + width), left, right, width)
        edges = np.diff(np.pad(hits, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        own, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1] - 1
        row = np.append(row[own], known_row)
        return pa.Table.from_batches([_packed(row % groups, {
            "row": row, "start": np.append(at[own] - high, known_at - before).astype(np.uint32),
            "end": np.append(at[own] - low + width, known_at + width).astype(np.uint32)}, "part")])

    by_part = texts.groupBy("part")
    spans = (by_part.cogroup(marks.groupBy("part"))
             .applyInArrow(around, "bucket int, seed binary, doc binary, row binary, at binary, context binary, left binary, right binary, known_row binary, known_at binary")
             .groupBy("bucket").applyInArrow(compare, "part int, row binary, start binary, end binary"))
    spans = spans.unionByName(copies.groupBy("part").agg(F.collect_list("row").alias("rows")), allowMissingColumns=True)

    def cut(key: tuple, table: pa.Table, spans: pa.Table) -> pa.Table:
        copied = set(spans["rows"].combine_chunks().flatten().to_pylist()) if spans.num_rows else set()
        spans = spans.filter(spans["row"].is_valid())
        row, start, end = (_unpacked(spans, c, k) for c, k in (("row", "i8"), ("start", "u4"), ("end", "u4")))
        order = np.argsort(row, kind="stable")
        row, start, end = row[order], start[order].astype(np.int64), end[order].astype(np.int64)
        data, bounds = utf8(table["text"])
        removed, kept = [], []
        for i, r in enumerate(table["row"].to_pylist()):
            own = data[bounds[i]:bounds[i + 1]]
            a, b = np.searchsorted(row, r), np.searchsorted(row, r, side="right")
            if r in copied and len(own) >= width:
                ranges = [{"start": 0, "end": len(own)}]
                own = own[:0]
            elif a < b:
                depth = np.bincount(start[a:b], minlength=len(own) + 1) - np.bincount(end[a:b], minlength=len(own) + 1)
                gone = np.cumsum(depth) > 0
                edge = np.flatnonzero(np.diff(np.append(False, gone).astype(np.int8)))
                ranges = [{"start": s, "end": e} for s, e in zip(edge[::2].tolist(), edge[1::2].tolist())]
                own = own[~gone[:-1]]
            else:
                ranges = []
            removed.append(ranges)
            kept.append(own.tobytes())
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table({"doc_id": table["doc_id"], "removed": pa.array(removed, kind), "kept": pa.array(kept, pa.binary())})

    return by_part.cogroup(spans.groupBy("part")).applyInArrow(
        cut, "doc_id long, removed array<struct<start:int,end:int>>, kept binary")


def _then_none(items: Iterator) -> Iterator:
    yield from items
    yield None


def repeat_report(documents: DataFrame, width: int = 50) -> DataFrame:
    """Sizes and a digest of what is left of every document."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda a, r: a + r.end - r.start)
    return repeated_spans(documents, width).select(
        "doc_id", (F.length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
