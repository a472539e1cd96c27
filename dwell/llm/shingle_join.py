"""Exact Jaccard self-join of documents on word shingles, by prefix filters under several orders.

Documents with equal shingle sets form one class, and classes are joined. If two sets
are similar enough, then under any order of all shingles their first few must share
one. The first order puts rare shingles first, by counts over the whole corpus, so
widespread passages seldom bring documents together. Pairs that share such a shingle
are thinned by size and by a parity bitmap, whose differing bits never outnumber the
differing shingles and whose length grows with the set, then by two more orders, and only
the rest is verified. Shingles that the same classes share, such as those of one passage,
bring these together once.

Only components are wanted, so verification goes in two steps: first each class
against the most frequent of its candidates, which settles nearly all of a group of
copies with one link each; then every remaining candidate pair whose ends are still
apart. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.tables import components, written
from dwell.llm.text import mix, shingle_sets, slices

LEAST_BITS = 512
_SKETCH_BITS = 20
_SKETCH_BLOCKS = 64
_LIST_ROWS = 2048  # longer lists of classes that share a shingle are compared block by block
_COMPARED_BYTES = 1 << 24  # bitmaps held at once while pairs are compared


def least_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many shingles a set of size ``n`` shares with any set that is similar enough."""
    return -(-percent * n // 100)


def shared_firsts(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of their first shingles two similar sets share at least, if the prefixes are as much longer."""
    return 1 + (n - least_overlap(n, percent)) // 2


def _print(members: np.ndarray) -> int:
    """A number that equal sets share."""
    return int((mix(members).sum(dtype=np.uint64) ^ np.uint64(len(members))).astype(np.int64))


def _parity_bits(members: np.ndarray) -> bytes:
    """Whether an odd number of members falls on each place, with two places or more for each member."""
    size = max(LEAST_BITS, 1 << (2 * len(members) - 1).bit_length() if len(members) else 0)
    places = (members & np.uint64(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=size) & 1).astype(np.uint8)).tobytes()


def _folded(bits: list[bytes], rows: np.ndarray, size: int) -> np.ndarray:
    """The bitmaps of ``rows`` as 64-bit words, folded to ``size`` bytes: places that fall together add up."""
    out = np.empty((len(rows), size // 8), np.uint64)
    for k, row in enumerate(rows.tolist()):
        out[k] = np.bitwise_xor.reduce(np.frombuffer(bits[row], np.uint64).reshape(-1, size // 8), axis=0)
    return out


def differing_bits(bits: list[bytes], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many places the bitmaps of rows ``i`` and ``j`` differ, compared at the shorter one's length."""
    shorter, out = np.array([min(len(bits[x]), len(bits[y])) for x, y in zip(i, j)], np.int64), np.zeros(len(i), np.int64)
    for size in np.unique(shorter).tolist():
        at = np.flatnonzero(shorter == size)
        for part in np.split(at, range(_COMPARED_BYTES // size, len(at), _COMPARED_BYTES // size)):
            rows, where = np.unique(np.concatenate([i[part], j[part]]), return_inverse=True)
            folded = _folded(bits, rows, size)
            out[part] = np.bitwise_count(folded[where[:len(part)]] ^ folded[where[len(part):]]).sum(axis=1, dtype=np.int64)
    return out


def profiles(documents: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n, print, bits)`` per document, and rows with blocks of shingle counts per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["doc_id", "n", "print", "bits", "block", "counts"], np.zeros(1 << _SKETCH_BITS, np.uint32)
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            prints = [_print(s) for s in sets]
            found = np.concatenate(sets)
            counts += np.bincount(found >> np.uint64(64 - _SKETCH_BITS), minlength=len(counts)).astype(np.uint32)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.int64()),
                 pa.array([_parity_bits(s) for s in sets], pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())], names)
        none = pa.nulls(_SKETCH_BLOCKS)
        yield pa.RecordBatch.from_arrays(
            [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()),
             pa.array(range(_SKETCH_BLOCKS), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, _SKETCH_BLOCKS)])], names)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, print long, bits binary, block int, counts binary")


def _shingle_counts(found: DataFrame) -> np.ndarray:
    """Counts of hashed shingles over the corpus: a table of fixed size, exact for the order's purpose."""
    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros((1 << _SKETCH_BITS) // _SKETCH_BLOCKS, np.uint64)
        for part in table["counts"]:
            total += np.frombuffer(part.as_py(), np.uint32)
        return pa.table({"block": [key[0].as_py()], "counts": [np.minimum(total, 2**23).astype(np.uint32).tobytes()]},
                        pa.schema([("block", pa.int32()), ("counts", pa.binary())]))

    rows = found.where("block is not null").select("block", "counts").groupBy("block").applyInArrow(add, "block int, counts binary")
    return np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(r["counts"], np.uint32) for r in sorted(rows.collect()))])


def rare_prefixes(documents: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """``(shingle, print, need)``: the first shingles of every document's set, rare ones first.

    A set shares at least ``need`` of them with any set that is similar enough. Equal sets of
    one task give their shingles once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches):
            shingles, prints, needs = [], [], []
            for s in shingle_sets(batch.column("text"), width):
                own = _print(s)
                if len(s) and own not in seen:
                    seen.add(own)
                    rank = shared.value[s >> np.uint64(64 - _SKETCH_BITS)].astype(np.uint64) << np.uint64(40) | mix(s) >> np.uint64(24)
                    first = len(s) - least_overlap(len(s), percent) + shared_firsts(len(s), percent)
                    shingles.append(s[np.argpartition(rank, first - 1)[:first]] if first < len(s) else s)
                    prints.append(np.full(len(shingles[-1]), own))
                    # the other set may be smaller, and its prefix shorter
                    needs.append(np.full(len(shingles[-1]), shared_firsts(least_overlap(len(s), percent), percent), np.int32))
            if shingles:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(prints)),
                                                  pa.array(np.concatenate(needs))], ["shingle", "print", "need"])

    return documents.select("text").mapInArrow(run, "shingle long, print long, need int")


def whole_lists(batches: Iterator[pa.RecordBatch], column: str = "list") -> Iterator[pa.Table]:
    """Tables that never part rows with equal values of ``column``, by which the input is sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(column).to_numpy()
        opens = np.flatnonzero(key[1:] != key[:-1]) + 1
        if held and held[-1].column(column)[-1] != batch.column(column)[0]:
            opens = np.append(opens, 0) if not len(opens) else opens
        if len(opens):
            cut = int(opens.max())
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def near_pairs(key: np.ndarray, rep: np.ndarray, n: np.ndarray, component: np.ndarray, bits: list[bytes],
               percent: int, first_only: bool) -> np.ndarray:
    """Distinct pairs of one list (rows with equal ``key``) that pass the size and bitmap filters.

    With ``first_only``, each row is paired with the first earlier row that passes;
    otherwise with all earlier ones that lie in another component.
    """
    short = _folded(bits, np.arange(len(key)), LEAST_BITS // 8)
    opens = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    other = np.repeat(opens, np.diff(np.append(opens, len(key))))
    left, found = np.arange(len(key)), []
    while True:
        keep = other < left  # each row against the first, second, ... row of its list
        left, other = left[keep], other[keep]
        if not len(left):
            break
        ok = (100 * np.minimum(n[left], n[other]) >= percent * np.maximum(n[left], n[other])) & (rep[left] != rep[other])
        if not first_only:
            ok &= component[left] != component[other]
        at = np.flatnonzero(ok)
        i, j = left[at], other[at]
        most = (100 - percent) * (n[i] + n[j]) // (100 + percent)  # shingles that two similar sets may differ in
        near = np.bitwise_count(short[i] ^ short[j]).sum(axis=1, dtype=np.int64) <= most
        near[near] = differing_bits(bits, i[near], j[near]) <= most[near]
        found.append(np.sort(np.stack([rep[i[near]], rep[j[near]]], 1), axis=1))
        if first_only:
            done = np.zeros(len(left), bool)
            done[at[near]] = True
            left, other = left[~done], other[~done]
        other = other + 1
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)


def _candidates(lists: DataFrame, percent: int, first_only: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_lists(batches):
            key, rep, n, component = (rows[c].to_numpy() for c in ("list", "rep", "n", "component"))
            pairs = near_pairs(key, rep, n, component, rows["bits"].to_pylist(), percent, first_only)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return lists.repartition("list").sortWithinPartitions("list", F.desc("copies"), "rep").mapInArrow(run, "a long, b long").distinct()


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough: two more prefix filters, then the overlap."""
    p, q = len(x) - least_overlap(len(x), percent) + 1, len(y) - least_overlap(len(y), percent) + 1
    if not len(np.intersect1d(x[:p], y[:q], True)) or not len(np.intersect1d(x[-p:], y[-q:], True)):
        return False
    common = len(np.intersect1d(x, y, True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose documents are similar enough, by their whole texts."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = written(documents.select("doc_id", "text").join(ids, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            sets = zip(shingle_sets(batch.column("text_a"), width), shingle_sets(batch.column("text_b"), width))
            yield batch.select(["a", "b"]).filter(pa.array([similar(x, y, percent) for x, y in sets], pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    Documents link when their sets of ``width``-word shingles have a Jaccard similarity
    of ``percent`` or more; components carry their smallest doc_id. Documents without
    words link with nothing. Rows without an id are kept and stay alone.
    """
    found = written(profiles(documents, width), "profiles")
    docs = found.where("block is null")
    counts = _shingle_counts(found)
    classes = written(docs.where("n > 0 and doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("bits").alias("bits")), "classes")
    on_list = Window.partitionBy("shingle")
    entries = (rare_prefixes(documents, counts, width, percent)
               .withColumn("rows", F.count("*").over(on_list))
               .withColumn("low", F.min("print").over(on_list)).withColumn("high", F.max("print").over(on_list))
               .withColumn("members", F.xxhash64("low", "high", F.bit_xor(F.xxhash64("print")).over(on_list)))
               .where("low < high").select("shingle", "members", "print", "need", "rows").distinct()
               .withColumn("found", F.count("*").over(Window.partitionBy("print"))).where("found >= need")
               # shingles on the same classes make one list; if others fell together with them, it only had more pairs to try
               .groupBy("members", "print").agg(F.max("rows").alias("rows")))
    blocks, own = F.ceil(F.col("rows") / _LIST_ROWS).cast("int"), F.pmod(F.xxhash64("print"), F.ceil(F.col("rows") / _LIST_ROWS)).cast("int")
    lists = written(entries.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                    .select("print", F.xxhash64("members", F.least("own", "other"), F.greatest("own", "other")).alias("list"))
                    .join(classes, "print").drop("print"), "lists")

    first = _verified(written(_candidates(lists.withColumn("component", F.col("rep")), percent, True), "first-pairs"), documents, width, percent)
    first = written(first, "first-links")
    joined = components(first)
    rest = lists.join(joined.withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    tried = written(_candidates(rest, percent, False), "second-pairs")
    links = first.union(_verified(tried, documents, width, percent))
    joined = components(links).withColumnRenamed("id", "rep")
    of_class = classes.join(joined, "rep", "left").select("print", F.coalesce("component", "rep").alias("component"))
    return docs.join(of_class, "print", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near copies: of each component the document with the smallest id stays.

    Rows that repeat both id and text stay once; rows without an id are all kept.
    """
    found = near_duplicates(documents, width, percent)
    # only where an id repeats are texts compared
    again = written(documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    rows = documents.join(again, "doc_id", "left_anti").unionByName(
        documents.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return rows.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in documents.columns])
