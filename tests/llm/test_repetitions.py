import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dwell.llm import repetitions
from dwell.llm.text import mix


def brute_runs(words, min_length):
    """All maximal runs of three or more periods, by trying every period from the smallest on."""
    found = []
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(min_length, 3 * p) and not any(s <= start and i <= e for s, e, _ in found):
                    found.append((start, i, p))
                start = i - p + 1
    return sorted(found)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 90), st.integers(0, 2**20)), max_size=7), st.sampled_from([1, 6, 24, 40]))
def test_runs_match_brute_force(parts, min_length):
    words = []
    for period, length, seed in parts:  # periodic stretches over few words, with chance words between them
        rng = random.Random(seed)
        unit = [rng.randrange(2 + seed % 3) for _ in range(period)]
        words += [unit[i % period] for i in range(length)] + [rng.randrange(4) for _ in range(seed % 4)]
    assert repetitions.periodic_runs(mix(np.array(words, np.uint64)), min_length) == brute_runs(words, min_length)


def brute_report(doc_id, text):
    words = re.split("[\x20\x09-\x0D]+", (text or "").strip(" \t\n\v\f\r"))
    words = words if words != [""] else []
    runs = sorted(((s, e - s, p) for s, e, p in brute_runs(words, 24)), key=lambda r: (r[0], r[2]))
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))


def test_report_matches_brute_force(spark, odd_documents):
    rng = random.Random(8)
    texts = []
    for _ in range(80):  # made-up texts with repeated phrases between chance words
        words = []
        for _ in range(rng.randrange(5)):
            phrase = [rng.choice("aAbBcé") for _ in range(rng.randrange(1, 20))]
            words += phrase * rng.randrange(6) + phrase[:rng.randrange(9)] + [f"w{rng.randrange(50)}" for _ in range(rng.randrange(30))]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rows in (docs, odd_documents.where("length(text) < 1000 or text is null")):
        got = sorted(map(tuple, repetitions.repetition_report(rows).collect()), key=str)
        assert got == sorted((brute_report(r["doc_id"], r["text"]) for r in rows.collect()), key=str)


def test_long_repeats_and_empty_tables(spark, odd_documents):
    row = repetitions.repetitions(odd_documents.where("doc_id = 6")).first()
    assert (row["runs"], row["text"]) == ([(0, 30000, 1)], "word")
    assert repetitions.repetition_report(odd_documents.where("false")).count() == 0
