import hashlib
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dwell.llm import shingle_join, substrings
from dwell.llm.tables import components
from dwell.llm.text import shingle_sets


def shingles(text, width):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def smallest_reachable(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def brute_components(rows, width, percent):
    sets = {r["doc_id"]: shingles(r["text"], width) for r in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = smallest_reachable(sets, links)
    return {i: (len(s), low[i]) for i, s in sets.items()}


def test_shingle_sets_tell_short_and_reordered_texts_apart():
    sets = shingle_sets(pa.array(["a b", "b a", "a", None, "A  b", "a b c d"]), 3)
    assert [len(s) for s in sets] == [1, 1, 1, 0, 1, 2]
    assert sets[0] == sets[4] and sets[0] != sets[1]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    rng = random.Random(4)
    texts = []
    for _ in range(6):  # made-up texts, each with copies that change a few words
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 120))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs, width, percent).collect()}
    assert got == brute_components(docs.collect(), width, percent)


def test_near_duplicates_on_odd_rows(spark, odd_documents):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(odd_documents, 3, 90).collect()}
    want = brute_components(odd_documents.collect(), 3, 90)
    assert got == {(i, *v) for i, v in want.items()}
    assert shingle_join.near_duplicates(odd_documents.where("false"), 3, 90).count() == 0
    kept = shingle_join.one_of_each(odd_documents, 3, 90)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({low for _, low in want.values()})


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_LIST_ROWS", 4)
    texts = [" ".join(f"w{j}" for j in range(60)) + f" tail{i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in shingle_join.near_duplicates(docs, 3, 90).collect()} == {0}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 105), (105, 102)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 105: 100, 102: 100}


def brute_repeats(rows, width):
    first = {}
    for r in rows:
        b = (r["text"] or "").encode()
        for i in range(len(b) - width + 1):
            s = b[i:i + width]
            first[s] = min(first.get(s, r["doc_id"]), r["doc_id"])
    out = []
    for r in rows:
        b = (r["text"] or "").encode()
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - width + 1):
            if first[b[i:i + width]] < r["doc_id"]:
                gone[i:i + width] = True
        spans = int((gone & ~np.append(False, gone[:-1])).sum())
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        out.append((r["doc_id"], len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_repeated_strings_match_brute_force(spark, odd_documents):
    rng = random.Random(9)
    passages = ["".join(rng.choice("abcde ") for _ in range(rng.randrange(45, 130))) for _ in range(8)]
    texts = ["".join(rng.choice([rng.choice(passages), "".join(rng.choice("xyz ") for _ in range(rng.randrange(30)))])
                     for _ in range(rng.randrange(9))) for _ in range(60)]
    docs = spark.createDataFrame([(int(i), t) for i, t in zip(np.random.default_rng(1).permutation(60), texts)], "doc_id long, text string")
    for rows in (docs, odd_documents.where("doc_id <> 8").union(odd_documents.where("doc_id = 8").limit(1)).select("doc_id", "text")):
        assert sorted(map(tuple, substrings.repeat_report(rows).collect())) == brute_repeats(rows.collect(), 50)
    assert substrings.repeat_report(docs.where("false")).count() == 0


def test_suffixes_sort_like_bytes_even_after_a_hash_collision(monkeypatch):
    rng = np.random.default_rng(2)
    rows, group = rng.integers(97, 99, (300, 20), dtype=np.uint8), np.sort(rng.integers(0, 9, 300))
    for base in (substrings._BASE, np.uint64(0)):  # base 0 makes unequal prefixes collide
        monkeypatch.setattr(substrings, "_BASE", base)
        suffixes = substrings.Suffixes(rows, group)
        suffixes.agreements()
        got = [(group[i], rows[i].tobytes()) for i in suffixes.order]
        assert got == sorted((g, r.tobytes()) for g, r in zip(group, rows))


def test_repeats_ignore_where_the_table_is_cut(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("a shared passage that is long enough to be removed from all but one. "), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    assert substrings.repeat_report(docs.repartition(7)).where("n_removed > 0").count() == 39


def test_long_texts_that_share_passages_make_few_candidates(spark):
    """Made-up long texts, each half of shared passages: none are similar, and hardly a pair is compared in full."""
    rng = random.Random(12)
    passages = [" ".join(f"p{rng.randrange(10**6)}" for _ in range(300)) for _ in range(12)]
    texts = [" ".join([*rng.sample(passages, 5), *(f"w{rng.randrange(10**6)}" for _ in range(300))]) for _ in range(60)]
    sets = shingle_sets(pa.array(texts), 5)
    bits, n = [shingle_join._parity_bits(s) for s in sets], np.array([len(s) for s in sets])
    pairs = shingle_join.near_pairs(np.zeros(60, np.int64), np.arange(60), n, np.arange(60), bits, 80, False)
    alike = {(i, j) for i, j in combinations(range(60), 2) if shingle_join.similar(sets[i], sets[j], 80)}
    assert alike <= set(map(tuple, pairs.tolist())) and len(pairs) <= len(alike) + 20


def test_differing_bits_never_outnumber_differing_members():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in (1, 200, 300, 5000)]
    sets += [np.sort(np.append(s[len(s) // 9:], rng.integers(0, 2**63, 1, dtype=np.uint64))) for s in sets]
    bits = [shingle_join._parity_bits(s) for s in sets]
    i, j = map(np.array, zip(*combinations(range(len(sets)), 2)))
    apart = shingle_join.differing_bits(bits, i, j)
    assert all(d <= len(np.setxor1d(sets[a], sets[b])) for d, a, b in zip(apart, i, j))


def test_a_common_passage_gathers_two_anchors_only():
    rng = np.random.default_rng(8)
    seed = np.append(np.full(5000, 7, np.uint64), rng.integers(10, 400, 1000, dtype=np.uint64))
    row = rng.integers(-50, 50, 6000)
    order = rng.permutation(6000)
    seed, row = seed[order], row[order]
    sure = substrings.settled(seed, row)
    for s in np.unique(seed):
        own = row[seed == s]
        left = own[~sure[seed == s]]
        assert len(left) == 2 and set(left) == {own.min(), own.max()} if own.min() < own.max() else len(left) == len(own)
    assert not len(substrings.settled(seed[:0], row[:0]))


def test_strings_that_all_documents_share_match_brute_force(spark):
    rng = random.Random(10)
    shared = "made-up notice that stands in every document, longer than the width"
    docs = spark.createDataFrame([(i, "".join(rng.choice("xyz ") for _ in range(rng.randrange(60))) + shared * rng.randrange(1, 3)
                                   + "".join(rng.choice("uvw ") for _ in range(rng.randrange(60)))) for i in range(80)], "doc_id long, text string")
    assert sorted(map(tuple, substrings.repeat_report(docs.repartition(5)).collect())) == brute_repeats(docs.collect(), 50)
