"""Remove lines that many documents share.

Lines are compared without white space at their ends and with A-Z as a-z. Their hashes are
range-partitioned together with document and line number, so a line found in very many
documents spreads over several tasks, each of which reads its rows in order. A task streams
them and keeps back only the first few documents' rows of the line at hand, until enough
documents are seen. Only lines at a task's edges may go on elsewhere; those, two for each
task, are counted together afterwards. The result is one compressed bitmap of kept lines per
document, so texts take no part in any of this.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import written
from dwell.llm.text import SECOND_CODE, slices, span_hashes, utf8, word_spans

KEY = ["key", "other"]  # two independent hashes of a line
DOCUMENT = ["doc", "copy"]  # its id, and a hash that tells rows of equal id apart
PLACE = [*KEY, *DOCUMENT, "line"]


def _document() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), F.xxhash64("doc_id", "text").alias("copy")]


def line_keys(column: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line with ``min_chars`` or more characters: its text, its number there, and two hashes."""
    data, bounds = utf8(column)
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.append(breaks + 1, bounds[:-1])), np.sort(np.append(breaks, bounds[1:]))
    lines = 1 + np.diff(np.searchsorted(breaks, bounds))
    text = np.repeat(np.arange(len(lines)), lines)
    number = np.arange(len(text)) - np.repeat(np.cumsum(lines) - lines, lines)
    # from the first word's start to the last one's end, as words are what white space parts
    opens, closes, _ = word_spans(data, bounds)
    first, after = np.searchsorted(opens, starts), np.searchsorted(opens, ends)
    full = first < after
    starts, ends, text, number = opens[first[full]], closes[after[full] - 1], text[full], number[full]
    if min_chars > 1 and len(starts):
        begins = np.append((data & 0xC0) != 0x80, False)  # the first byte of each character
        keep = np.add.reduceat(begins, np.stack([starts, ends], 1).ravel(), dtype=np.int64)[::2] >= min_chars
        starts, ends, text, number = starts[keep], ends[keep], text[keep], number[keep]
    return text, number, span_hashes(data, starts, ends).view(np.int64), span_hashes(data, starts, ends, SECOND_CODE).view(np.int64)


def line_places(documents: DataFrame, min_chars: int) -> DataFrame:
    """``(key, other, doc, copy, line)`` of every long enough line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, number, key, other = line_keys(batch.column("text"), min_chars)
            own = batch.select(DOCUMENT).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(other), *own.columns, pa.array(number)], PLACE)

    return documents.select("text", *_document()).mapInArrow(run, "key long, other long, doc long, copy long, line long")


def _changes(rows: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before; the first one does."""
    return np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[:rows.shape[1]]


def shared_lines(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``PLACE``, those of lines that are in enough documents, and doubtful ones at either edge.

    ``known`` tells the two apart, ``first`` marks where a line first occurs in these rows.
    """
    held, enough, edge = np.zeros((5, 0), np.int64), False, True

    def found(rows: np.ndarray, known: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(known), pa.array(first)], [*PLACE, "known", "first"])

    for batch in batches:
        if not batch.num_rows:
            continue
        # held: the rows so far of the line at hand or, once it has enough documents, its last row alone
        carried = held.shape[1]
        rows = np.concatenate([held, np.stack([batch.column(c).to_numpy() for c in PLACE])], axis=1)
        opens = _changes(rows[:2])
        group = np.cumsum(opens) - 1
        documents = np.bincount(group, _changes(rows[:4])).astype(np.int64)
        ok = documents >= min_documents
        ok[0] |= enough
        last = group == group[-1]
        known = ok[group]
        doubtful = ~known & (group == 0) & edge & ~last
        first = opens.copy()
        out = known | doubtful
        if enough:
            out[:carried] = False  # already reported
        yield found(rows[:, out], known[out], first[out])
        edge = edge and group[-1] == 0
        enough = bool(ok[-1])
        held = rows[:, -1:] if enough else rows[:, last]
    if held.shape[1] and not enough:
        yield found(held, np.zeros(held.shape[1], bool), _changes(held[:2]))


def repeated_places(places: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """``(doc, copy, line)`` of every line to drop."""
    order = places.repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)
    found = written(order.mapInArrow(lambda batches: shared_lines(batches, min_documents),
                                     "key long, other long, doc long, copy long, line long, known boolean, first boolean"), "shared-lines")
    doubtful = F.broadcast(found.where("not known").select(*KEY).distinct())  # two lines a task at most
    spread = (found.join(doubtful, KEY, "left_semi").groupBy(*KEY, *DOCUMENT).agg(F.lit(1)).groupBy(*KEY).agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_documents).select(*KEY))
    gone = found.where("known").unionByName(found.where("not known").join(F.broadcast(spread), KEY, "left_semi"))
    if keep_first:
        firsts = gone.where("first").groupBy(*KEY).agg(F.min(F.struct(*DOCUMENT, "line")).alias("at")).select("at.*")
        gone = gone.join(firsts, [*DOCUMENT, "line"], "left_anti")
    return gone.select(*DOCUMENT, "line")


def line_bitmaps(documents: DataFrame, min_documents: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """``(doc, copy, n_lines, n_dropped, keep)`` for each different document: a bitmap of the lines that stay.

    Lines of ``min_chars`` or more characters that are in ``min_documents`` or more documents go;
    with ``keep_first``, each stays once, in the document of the smallest id. Null and empty texts
    are one empty line, which always stays. Repeated rows are one document.
    """
    gone = repeated_places(line_places(documents, min_chars), min_documents, keep_first).groupBy(*DOCUMENT).agg(F.collect_list("line").alias("gone"))
    text = F.coalesce("text", F.lit(""))
    sizes = documents.select(*_document(), (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps, dropped = [], pc.fill_null(pc.list_value_length(batch.column("gone")), 0).cast(pa.int64())
            for n, lines in zip(batch.column("n_lines").to_pylist(), batch.column("gone")):
                keep = np.ones(n, bool)
                if lines.is_valid:
                    keep[lines.values.to_numpy()] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*DOCUMENT, "n_lines")), dropped, pa.array(maps, pa.binary())],
                                             [*DOCUMENT, "n_lines", "n_dropped", "keep"])

    return sizes.join(gone, DOCUMENT, "left").mapInArrow(run, "doc long, copy long, n_lines long, n_dropped long, keep binary")


def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Each text without the lines that its bitmap leaves out."""
    out = []
    for text, keep in zip(texts.to_pylist(), bitmaps.to_pylist()):
        lines = (text or "").split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
        out.append(text if keep.all() else "\n".join(line for line, stays in zip(lines, keep.tolist()) if stays))
    return pa.array(out, pa.string())


def without_repeated_lines(documents: DataFrame, min_documents: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for every row of ``documents``, as ``line_bitmaps`` decides.

    A text of which nothing is dropped stays as it is, also null.
    """
    bitmaps = written(line_bitmaps(documents, min_documents, min_chars, keep_first), "line-bitmaps")
    both = documents.select(F.col("doc_id").cast("long"), "text", *_document()).join(bitmaps, DOCUMENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.select(["doc_id", "n_lines", "n_dropped"]).append_column("text", kept_lines(batch.column("text"), batch.column("keep")))

    return both.select("doc_id", "text", "n_lines", "n_dropped", "keep").mapInArrow(
        run, "doc_id long, n_lines long, n_dropped long, text string").select("doc_id", "text", "n_lines", "n_dropped")


def line_report(documents: DataFrame, min_documents: int, min_chars: int = 1) -> DataFrame:
    """Per row: its lines, how many of them too many documents share, and a digest of what is left."""
    left = without_repeated_lines(documents, min_documents, min_chars, keep_first=False)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
