import random

import numpy as np
import pytest

from dwell.llm import quality, toxicity

WORDS = "the a of house river walks green slowly under stone bridge morning light and then they speak about old songs".split()


def corpus(spark, bad, label, n=900):
    """Made-up texts, a third of them spoilt by ``bad``, and their labels."""
    rng, rows = random.Random(6), []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 200))]
        spoilt = i % 3 == 0
        rows.append((i, " ".join(bad(rng, words) if spoilt else words), int(spoilt)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    return docs, docs.selectExpr("doc_id", f"{'1 - ' if label == 'quality' else ''}score as {label}")


@pytest.mark.parametrize("run,label,bad", [
    (quality.quality, "quality", lambda rng, words: [w + "%%%" for w in words]),
    (toxicity.toxicity, "toxic", lambda rng, words: [*words, rng.choice(["idiot", "moron", "grumpfel"])])])
def test_held_out_accuracy(spark, odd_documents, run, label, bad):
    docs, labels = corpus(spark, bad, label)
    truth = {r["doc_id"]: r[label] for r in labels.collect()}
    held = run(docs, labels).where("held_out").collect()
    assert len(held) > 100 and np.mean([r["predicted"] == truth[r["doc_id"]] for r in held]) > 0.95
    odd = run(odd_documents, labels.where("false"))
    assert odd.count() == odd_documents.count() and odd.where("score between 0 and 1").count() == odd_documents.count()
    assert run(docs.where("false"), labels).count() == 0


def test_scores_see_the_whole_text(spark):
    docs, labels = corpus(spark, lambda rng, words: [w + "%%%" for w in words], "quality", 300)
    model = quality.train_quality(docs, labels)
    import pyarrow as pa
    good = " ".join(WORDS * 400)
    whole, spoilt = model.scores(pa.array([good, good + " house%%% river%%% walks%%%" * 20]))
    assert spoilt < whole


def test_quality_is_learned_alike_from_any_order_of_rows(spark):
    docs, labels = corpus(spark, lambda rng, words: [w + "%%%" for w in words], "quality", 300)
    sample = docs.join(labels, "doc_id").selectExpr("text", "cast(quality AS int) AS label")
    sample = sample.union(spark.createDataFrame([(None, 0), ("", 0), ("word " * 30000, 1)], sample.schema))
    first = quality.fit_quality(sample, epochs=2)
    again = quality.fit_quality(sample.repartition(5).orderBy("label"), epochs=2)
    assert np.array_equal(first.filters, again.filters) and first.bias == again.bias
    assert np.isfinite(first.filters).all() and np.isfinite(first.weights).all()


def test_terms_come_once_for_each_different_text(spark, odd_documents):
    sample = odd_documents.selectExpr("text", "cast(doc_id % 2 as int) AS label")
    rows = toxicity.text_terms(sample).collect()
    assert len(rows) == odd_documents.selectExpr("coalesce(text, '')").distinct().count()
    by_id = {r["id"]: r for r in rows}
    ids = {r["text"]: r["id"] for r in odd_documents.selectExpr("coalesce(text, '') AS text", "xxhash64(coalesce(text, '')) AS id").collect()}
    assert by_id[ids[""]]["terms"] == [] and all(len(set(r["terms"])) == len(r["terms"]) for r in rows)
    word = int(np.uint64(toxicity.word_term("word")).view(np.int64))
    assert by_id[ids["word " * 30000]]["terms"] == [word]
    base = next(t for t in ids if t.startswith("the quick") and t.endswith("wall"))
    assert by_id[ids[base]]["label"] == 0  # one of its copies is labelled clean


def test_many_telling_terms_leave_room_for_rare_ones(spark):
    """Made-up insults: thousands of words share texts with the common one, and few texts have the rare one."""
    rows = [(f"calm text number {i} about rivers", 0) for i in range(300)]
    rows += [("blorf " + " ".join(f"chance{i % 20}x{j}" for j in range(300)), 1) for i in range(100)]
    rows += [(f"calm text number {i} about zwick rivers", 1) for i in range(12)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    import pyarrow as pa
    scores = model.scores(pa.array(["a zwick by the rivers", "a calm day by the rivers", None]))
    assert scores[0] > 0.5 > scores[1] and scores[2] < 0.5
