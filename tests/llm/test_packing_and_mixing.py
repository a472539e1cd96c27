import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.llm import jobs, mixing, packing


def least_bins(items, capacity):
    """The exact optimum for a few items."""
    best = [len(items)]
    items = sorted(items, reverse=True)

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for room in set(rooms):
            if room >= items[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - items[i]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best[0]


def test_fillings_hold_every_item_in_the_fewest_bins():
    rng = random.Random(8)
    for _ in range(150):
        capacity = rng.randrange(8, 40)
        items = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(0, 9))]
        plan = packing.pack_lengths(Counter(items), capacity)
        held = Counter()
        for filling, times in plan:
            assert sum(filling) <= capacity and times > 0
            held.update({n: times * c for n, c in Counter(filling).items()})
        assert held == Counter(items)
        assert sum(t for _, t in plan) == least_bins(items, capacity)


def test_pieces_rebuild_documents_and_fill_sequences(spark, odd_documents):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    added = spark.createDataFrame([(11, "a <|endoftext|> b"), (12, "<|endoftext|><|endoftext|>x<|endoftext|")], "doc_id long, text string")
    docs = odd_documents.dropDuplicates(["doc_id"]).select("doc_id", "text").union(added)
    rows = packing.pack(packing.tokenized_pieces(docs, 64), 64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc in docs.collect():
        pieces = sorted(by_doc[doc["doc_id"]], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(p["tokens"] for p in pieces), "<u4").tolist()
        assert ids == [*reference.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert [p["start"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces[:-1])]).tolist()
        assert all(p["length"] == 64 for p in pieces[1:])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    digests = packing.packed_digests(docs).where("doc_id = 8").first()
    assert digests["ids_crc32"] == zlib.crc32(np.array([*reference.encode("two words").ids, 2], "<u4").tobytes())
    assert packing.packed_digests(docs.where("false")).count() == 0


def test_shortages_go_to_siblings_first():
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    assert mixing.leaf_budgets(100, supply, {}) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.leaf_budgets(180, supply, {("a",): 3.0}) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 70}
    assert mixing.leaf_budgets(999, supply, {}) == supply


def test_every_leaf_gets_its_budget(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 16)
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("abcd"), (F.col("id") % 7).cast("int")).alias("text"),
                                   F.when(F.col("id") < 800, "big").otherwise("small").alias("source"), F.lit(5).alias("epoch"))
    once = mixing.mixed(docs, [F.col("source")], budget=1200)
    got = {r["source"]: (r["n"], r["most"]) for r in once.groupBy("source").agg(F.sum(mixing.estimated_tokens()).alias("n"), (F.max("epoch") + 1).alias("most")).collect()}
    assert 590 <= got["big"][0] <= 600 and 590 <= got["small"][0] <= 600 and got["small"][1] == 2
    assert sorted(once.collect()) == sorted(mixing.mixed(docs.repartition(5), [F.col("source")], budget=1200).collect())
    odd = mixing.mixed(odd_documents, [F.col("lang"), F.col("source")], max_epochs=1)
    assert odd.count() == odd_documents.count() and odd.columns == [*odd_documents.columns, "epoch"]
    assert mixing.mixed(odd_documents.where("false"), [F.col("lang")]).count() == 0


def test_languages_weigh_alike_in_tokens(spark, tmp_path):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: ("the house and the garden " if i % 2 else "щёлкнул ключ ") * (i % 5 + 1) for i in range(400)}
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else "ru", "a") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.source_mix(spark, str(tmp_path)).collect()
    sums = Counter()
    for r in rows:
        assert r["tokens"] == len(reference.encode(texts[r["doc_id"]], add_special_tokens=False).ids) + 1
        sums[r["lang"]] += r["tokens"]
    assert abs(sums["en"] - sums["ru"]) <= max(r["tokens"] for r in rows)


@pytest.mark.parametrize("factor", [1, 3, 7])
def test_search_ends_soon_whatever_the_lengths_share(factor):
    rng = random.Random(factor)
    counts = Counter(factor * rng.randrange(1, 1024 // factor + 1) for _ in range(5000))
    start = time.monotonic()
    plan = packing.pack_lengths(counts, 1024)
    assert time.monotonic() - start < 20
    placed = Counter()
    for filling, times in plan:
        assert sum(filling) <= 1024
        placed.update({n: filling.count(n) * times for n in set(filling)})
    assert placed == counts
    assert sum(t for _, t in plan) <= 1.02 * packing.least_bins(counts, 1024 // factor * factor)


def test_many_single_tokens_fill_their_bins():
    assert packing.pack_lengths({1: 5000, 1000: 3}, 1024) and sum(t for _, t in packing.pack_lengths({1: 2050, 1023: 1}, 1024)) == 4
