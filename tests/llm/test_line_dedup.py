import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dwell.llm import line_dedup


def brute_lines(rows, min_documents, min_chars, keep_first):
    """``(doc_id, kept text, lines, dropped lines)`` for ``(doc_id, text)`` rows."""
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    found = defaultdict(set)
    for i, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            if len(key(line)) >= min_chars:
                found[key(line)].add((i, text, n))
    gone = {k for k, at in found.items() if len({a[:2] for a in at}) >= min_documents}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for n, line in enumerate(lines) if key(line) not in gone or (keep_first and (i, text, n) == min(found[key(line)]))]
        out.append((i, "\n".join(kept) if len(kept) < len(lines) else text, len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def line_rows():
    rng = random.Random(2)
    lines = ["", " ", "The same line", "the SAME line\t", "äÄ", "Ää", "x", *(f"line {i}" for i in range(40))]
    return [(i, "\n".join(rng.choice(lines[:rng.randrange(1, len(lines))]) for _ in range(rng.randrange(30)))) for i in range(150)] + [(900, None), (901, "\n")]


@pytest.mark.parametrize("min_documents,min_chars,keep_first", [(10, 1, False), (2, 1, True), (30, 2, True), (3, 7, False)])
def test_lines_match_brute_force(spark, line_rows, min_documents, min_chars, keep_first):
    docs = spark.createDataFrame(line_rows, "doc_id long, text string")
    got = line_dedup.without_repeated_lines(docs, min_documents, min_chars, keep_first).collect()
    assert sorted(map(tuple, got), key=str) == brute_lines(line_rows, min_documents, min_chars, keep_first)


@pytest.mark.parametrize("parts,batch", [(1, 3), (7, 1), (40, 5)])
def test_a_line_may_spread_over_tasks_and_batches(parts, batch):
    """However sorted rows are cut, known and doubtful rows together give each line's documents."""
    rng = random.Random(parts)
    rows = np.array(sorted((k, 0, d, 0, n) for k in range(30) for d in rng.sample(range(50), rng.choice([1, 3, 4, 50])) for n in range(rng.randrange(1, 3))))
    found, doubtful = set(), defaultdict(set)
    for part in np.array_split(rows, parts):
        batches = (pa.RecordBatch.from_arrays([pa.array(c) for c in piece.T], line_dedup.PLACE) for piece in np.split(part, range(batch, len(part), batch)))
        out = [r for b in line_dedup.shared_lines(batches, 4) for r in b.to_pylist()]
        assert len({r["key"] for r in out if not r["known"]}) <= 2
        for r in out:
            place = tuple(r[c] for c in line_dedup.PLACE)
            assert place not in found and place not in doubtful[r["key"]]
            found.add(place) if r["known"] else doubtful[r["key"]].add(place)
    for key, places in doubtful.items():
        if places and len({p[2] for p in places} | {p[2] for p in found if p[0] == key}) >= 4:
            found |= places
    counts = {k: len(set(rows[rows[:, 0] == k, 2])) for k in range(30)}
    assert found == {tuple(r) for r in rows.tolist() if counts[r[0]] >= 4}


def test_odd_rows_and_empty_tables(spark, odd_documents):
    got = sorted(map(tuple, line_dedup.line_report(odd_documents, 2).collect()), key=str)
    want = brute_lines([(r["doc_id"], r["text"]) for r in odd_documents.collect()], 2, 1, False)
    assert got == sorted(((i, n, gone, hashlib.sha256((text or "").encode()).hexdigest()) for i, text, n, gone in want), key=str)
    assert line_dedup.line_report(odd_documents.where("false"), 2).count() == 0
