"""Importance resampling: draw documents whose words are distributed like those of a target corpus.

Features are runs of consecutive words, hashed into buckets by CRC-32. A document's words
are joined by single spaces and scanned once for the CRCs of its prefixes. As a CRC is
linear, that of any run of words follows from two of them: shift the one before the run by
the run's length, and cancel it. A bucket gains as the target holds more of it than the
corpus does. Documents are drawn without replacement, by mean gain plus seeded Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.tables import written
from dwell.llm.text import slices, spaced_words, utf8

# Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z counts as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True

_LANE, _LANES = 512, 2048  # bytes that follow each other in one lane, and lanes that advance together

FEATURES = "doc_id long, n_words long, n_features long, buckets binary"


@lru_cache(maxsize=1)
def _byte_steps() -> np.ndarray:
    """What a CRC-32 register's lowest byte turns into while the next byte is read."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> 1) ^ (steps & 1) * np.uint32(0xEDB88320)
    return steps


@lru_cache(maxsize=40)
def _shift_table(k: int) -> np.ndarray:
    """For each byte of a CRC, what it adds to the CRC shifted by ``2**k`` zero bytes."""
    parts = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if not k:
        return _byte_steps()[parts & 255] ^ (parts >> 8)
    return _shifted_once(_shifted_once(parts, k - 1), k - 1)


def _shifted_once(crcs: np.ndarray, k: int) -> np.ndarray:
    t = _shift_table(k)
    return t[0][crcs & 255] ^ t[1][crcs >> 8 & 255] ^ t[2][crcs >> 16 & 255] ^ t[3][crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC of a prefix adds to the CRC of a text that goes on for ``lengths`` bytes."""
    crcs = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        crcs[at] = _shifted_once(crcs[at], k)
    return crcs


def running_crcs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[:i]`` for each ``i`` of the ascending ``at``."""
    out, crc, done = np.zeros(len(at), np.uint32), 0, int(np.searchsorted(at, 1))
    for start in range(0, len(data), _LANE * _LANES):
        piece = data[start:start + _LANE * _LANES]
        firsts = list(accumulate((piece[i:i + _LANE] for i in range(0, len(piece), _LANE)), lambda c, lane: crc32(lane, c), initial=crc))
        crc = firsts.pop()
        lanes = np.zeros((len(firsts), _LANE), np.uint8)
        lanes.ravel()[:len(piece)] = piece
        register, kept = ~np.array(firsts, np.uint32), np.empty((_LANE, len(firsts)), np.uint32)
        for i, column in enumerate(np.ascontiguousarray(lanes.T)):
            register = _byte_steps()[(register ^ column) & 255] ^ (register >> 8)
            kept[i] = register
        upto = int(np.searchsorted(at, start + len(piece), side="right"))
        i = at[done:upto] - 1 - start
        out[done:upto] = ~kept[i % _LANE, i // _LANE]
        done = upto
    return out


def word_runs(column: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of one to ``longest`` words, text by text, and each text's words and runs."""
    data, bounds = utf8(column)
    data, starts, ends, counts = spaced_words(_LOWER[data], bounds, _IS_WORD)
    crcs = running_crcs(data, np.stack([starts, ends], 1).ravel()).reshape(-1, 2)
    text = np.repeat(np.arange(len(counts)), counts)
    found, owner = [], []
    for more in range(min(longest, int(counts.max(initial=0)))):
        i = np.flatnonzero(text[more:] == text[:len(text) - more])
        found.append(crcs[i + more, 1] ^ shifted(crcs[i, 0], ends[i + more] - starts[i]))
        owner.append(text[i])
    if len(found) < 2:
        return np.concatenate([np.zeros(0, np.uint32), *found]), counts, counts
    owner = np.concatenate(owner)
    return np.concatenate(found)[np.argsort(owner, kind="stable")], counts, np.bincount(owner, minlength=len(counts))


def features(documents: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``(doc_id, n_words, n_features, buckets)`` per row; the last holds one number for each feature."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            crcs, words, runs = word_runs(batch.column("text"), longest)
            parts = np.split((crcs % np.uint32(buckets)).astype(kind), np.cumsum(runs)[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(runs), pa.array([p.tobytes() for p in parts], pa.binary())],
                                             ["doc_id", "n_words", "n_features", "buckets"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FEATURES)


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; only these ``buckets`` numbers reach the driver."""
    kind = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches, "buckets"):
            counts += np.bincount(np.frombuffer(b"".join(batch.column("buckets").to_pylist()), kind), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in found.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, with one added to each count."""
    size, more, less = len(corpus), float(target.sum() + len(corpus)), float(corpus.sum() + len(corpus))
    return np.array([floor(1000 * log((float(target[b]) + 1) * less / ((float(corpus[b]) + 1) * more))) for b in range(size)], np.int64)


def weights(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the floored mean gain of each row's features, 0 without any."""
    kind = np.min_scalar_type(len(gain) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "buckets"):
            n = batch.column("n_features").to_numpy()
            all_gains = np.append(gain[np.frombuffer(b"".join(batch.column("buckets").to_pylist()), kind)], 0)
            sums = np.add.reduceat(all_gains, np.cumsum(n) - n) if len(n) else n
            weight = np.where(n > 0, sums // np.maximum(n, 1), 0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return found.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def drawn(weighted: DataFrame, percent: int, min_words: int, seed: str) -> DataFrame:
    """Adds ``score`` and ``rank``: the place among the ``percent`` of long enough rows with the highest scores.

    Scores are whole numbers of a narrow range, so the rows above each score are counted first, and
    only rows with equal scores are put in order by ``doc_id``. No task ever orders all rows.
    """
    h = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = written(weighted.withColumn("score", F.col("weight") + noise), "scores")
    above = Window.orderBy(F.desc("score"))
    places = (scored.where(F.col("n_words") >= min_words).groupBy("score").agg(F.count("*").alias("n"))
              .withColumn("above", F.sum("n").over(above) - F.col("n"))
              .withColumn("draw", F.floor(F.sum("n").over(above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * percent / 100))
              .where("above < draw").select("score", "above", "draw"))
    places = scored.join(F.broadcast(places), "score", "left").withColumn("near", F.col("above").isNotNull() & (F.col("n_words") >= min_words))
    equal = Window.partitionBy("score").orderBy("doc_id", F.desc("weight"), "n_features")
    rank = F.col("above") + F.row_number().over(equal)
    columns = ["doc_id", "n_features", "weight", "score"]
    return (places.where("near").withColumn("place", rank).select(*columns, F.when(F.col("place") <= F.col("draw"), F.col("place")).alias("rank"))
            .unionByName(places.where("not near").select(*columns, F.lit(None).cast("long").alias("rank"))))


def resample(documents: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10000, percent: int = 10,
             min_words: int = 20, seed: str = "0") -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``documents``; only drawn rows have a rank.

    ``target`` holds the texts to resemble. Null and empty texts have no features and weight 0.
    Repeated rows take part each by itself; rows without an id share their noise. An empty
    target only favours rare words; an empty table gives an empty one.
    """
    found = written(features(documents, longest, buckets), "features")
    wanted = bucket_counts(features(target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets), buckets)
    return drawn(weights(found, gains(bucket_counts(found, buckets), wanted)), percent, min_words, seed)


def drawn_documents(documents: DataFrame, resampled: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose id was drawn."""
    return documents.join(resampled.where("rank is not null").select("doc_id").distinct(), "doc_id", "left_semi")
