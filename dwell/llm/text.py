"""Vectorized text helpers for Arrow batches: UTF-8 views, word hashes, shingle sets.

Words are runs of bytes other than ASCII white space, compared with A-Z folded to
a-z. Everything works on whole texts, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
EXACT_CODE = _CODE.copy()  # for hashes that tell A-Z from a-z
_CODE[65:91] = _CODE[97:123]
SECOND_CODE = np.random.default_rng(20240303).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)  # for a second, independent hash
SECOND_CODE[65:91] = SECOND_CODE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 3
_STEPS = np.random.default_rng(20240302).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of bits can be used alone."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's bounds in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray = _CODE) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, from prefix sums; starts and ends ascend."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        block = data[base:ends[j - 1]]
        up, down = _powers(max(_BLOCK, 1 << int(len(block)).bit_length()))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(code[block] * up[:len(block)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, and the number of words of each text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds) - 1, np.int64)
    space = _IS_SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[0] = after[-1] = True
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner] = True
    after[inner - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, bounds))


def spaced_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words with one space after each: the bytes, each word's start and end, and the words of each text.

    ``is_word`` tells for each byte value whether it belongs to words.
    """
    data = np.insert(data, bounds[1:], 32)
    bounds = bounds + np.arange(len(bounds))
    word = is_word[data]
    keep = word.copy()
    keep[1:] |= word[:-1]
    word, text = word[keep], data[keep]
    text[~word] = 32
    ends = np.flatnonzero(~word)
    counts = np.add.reduceat(keep & ~is_word[data], bounds[:-1], dtype=np.int64) if len(bounds) > 1 else np.zeros(0, np.int64)
    return text, np.append(0, ends + 1)[:-1], ends, counts


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the number of words of each text."""
    data, bounds = utf8(column)
    starts, ends, counts = word_spans(data, bounds)
    return span_hashes(data, starts, ends), counts


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, its whole sequence; without words it has none.
    """
    words, counts = word_hashes(column)
    ends = np.cumsum(counts)
    sums = words * _STEPS[0]
    for k in range(1, width):
        sums[:-k or None] += np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))[:len(sums[:-k or None])] * _STEPS[k]
    sums = mix(sums)
    out = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= width:
            values = np.sort(sums[end - n:end - width + 1])
            keep = np.empty(len(values), bool)
            keep[0] = True
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            out.append(values[keep])
        elif n:
            with np.errstate(over="ignore"):
                own = (words[end - n:end] * _STEPS[32:32 + n]).sum(dtype=np.uint64) + np.uint64(n)
            out.append(mix(np.array([own], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
