import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from dwell.llm import resampling


def runs_of_words(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_resample(rows, target, longest, buckets, percent, min_words, seed):
    bucket = lambda x: crc32(x.encode()) % buckets
    found = [(i, *runs_of_words(t, longest)) for i, t in rows]
    s, t = (Counter(bucket(x) for f in many for x in f) for many in ([f for _, _, f in found], [runs_of_words(x, longest)[1] for x in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = []
    for i, words, feats in found:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(x)] for x in feats) // len(feats) if feats else 0
        out.append([i, len(feats), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for place, r in enumerate(able[:percent * len(able) // 100]):
        r[4] = place + 1
    return sorted((tuple(r[:5]) for r in out), key=lambda r: r[:4])


def test_crcs_of_word_runs_follow_from_those_of_prefixes():
    texts = ["One two,THREE  four", None, "", "ä ß 😀\x00b " + "long " * 40000 + "x" * 700000, "... !", "end"]
    crcs, words, runs = resampling.word_runs(pa.array(texts), 3)
    want = [runs_of_words(t, 3) for t in texts]
    assert words.tolist() == [len(w) for w, _ in want] and runs.tolist() == [len(r) for _, r in want]
    assert crcs.tolist() == [crc32(x.encode()) for _, r in want for x in r]


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 35)])
def test_draws_match_brute_force(spark, longest, percent):
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice('abcD')}{rng.randrange(30)}" for _ in range(rng.randrange(60))) for _ in range(300)] + [None, "", "?!"]
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    target = [" ".join(f"a{rng.randrange(9)}" for _ in range(40)) for _ in range(5)] + [None]
    docs, wanted = (spark.createDataFrame(r, s) for r, s in ((rows, "doc_id long, text string"), ([(t,) for t in target], "text string")))
    got = resampling.resample(docs, wanted, longest, 500, percent, 20, "7").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:4]) == brute_resample(rows, target, longest, 500, percent, 20, "7")


def test_odd_rows_and_empty_tables(spark, odd_documents):
    target = odd_documents.where("doc_id = 1")
    got = resampling.resample(odd_documents, target, percent=100, min_words=1)
    ranks = [r["rank"] for r in got.collect() if r["rank"]]
    assert got.count() == odd_documents.count() and sorted(ranks) == list(range(1, len(ranks) + 1))
    assert resampling.drawn_documents(odd_documents, got).columns == odd_documents.columns
    assert resampling.resample(odd_documents.where("false"), target).count() == 0
    assert resampling.resample(odd_documents, target.where("false")).count() == odd_documents.count()


def test_running_crcs_over_several_pieces(monkeypatch):
    monkeypatch.setattr(resampling, "_LANES", 3)
    data = np.random.default_rng(5).integers(0, 256, 5000, dtype=np.uint8)
    at = np.array([0, 1, 511, 512, 513, 1536, 1537, 4999, 5000])
    assert resampling.running_crcs(data, at).tolist() == [crc32(data[:i].tobytes()) for i in at]
