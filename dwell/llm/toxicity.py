"""Toxicity scores by weak supervision.

Many simple voters look at a document: each lexicon term votes "toxic" where it
occurs, patterns vote on insults addressed to the reader and on shouting, and the
absence of every term votes "clean". A generative label model estimates from the
votes alone how often each voter fires on toxic and on clean documents, and shares
the weight of voters that fire together. A linear classifier over term presence is
then fitted to the model's posterior labels and scores every whole text.

Lexicon terms are a short list of insults plus words and word beginnings that the
labelled training sample ties to toxic documents, so other languages are covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.tables import held_out, labelled_sample, written
from dwell.llm.text import slices, span_hashes, utf8, word_spans

# Insults in plain English that vote without any label.
INSULTS = ("bastard", "bitch", "clown", "disgusting", "dumb", "garbage", "idiot", "imbecile",
           "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
STEM_BYTES = (4, 5, 6)
_STEM_SALT = np.uint64(0x5DEECE66D)
_TABLE_BITS = 20
COVER = 4  # mined terms that a toxic text should hit


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and word beginnings, and the text each belongs to."""
    data, bounds = utf8(column)
    starts, ends, counts = word_spans(data, bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    # punctuation around a word is not part of the term
    solid = ~np.isin(data, np.frombuffer(b"\"'()*,.:;!?[]", np.uint8))
    for _ in range(3):
        ends = ends - ((ends > starts) & ~solid[ends - 1])
        starts = starts + ((starts < ends) & ~solid[np.minimum(starts, len(data) - 1)])
    parts, owners = [span_hashes(data, starts, ends)], [rows]
    for size in STEM_BYTES:
        long = ends - starts > size
        parts.append(span_hashes(data, starts[long], starts[long] + size) ^ _STEM_SALT)
        owners.append(rows[long])
    return np.concatenate(parts), np.concatenate(owners)


def word_term(word: str) -> int:
    """The term under which a word's occurrences are counted."""
    return int(_terms(pa.array([word]))[0][0])


def _presence(terms: np.ndarray, rows: np.ndarray, lexicon: np.ndarray, n: int) -> np.ndarray:
    """An (n, terms of the lexicon) 0/1 matrix; the lexicon is sorted."""
    at = np.searchsorted(lexicon, terms)
    hit = lexicon[np.minimum(at, len(lexicon) - 1)] == terms
    out = np.zeros((n, len(lexicon)), np.float32)
    out[rows[hit], at[hit]] = 1
    return out


@dataclass
class LabelModel:
    """Rates at which each voter fires on clean and toxic documents, and its share of weight."""

    prior: float
    rates: np.ndarray
    share: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> LabelModel:
        """Expectation maximization from the starting posterior ``start``."""
        posterior = np.clip(start, 0.02, 0.98)
        for _ in range(rounds):
            prior = float(np.clip(posterior.mean(), 0.01, 0.99))
            rates = np.stack([(votes.T @ w + 0.1) / (w.sum() + 1) for w in (1 - posterior, posterior)])
            # voters whose votes agree beyond what the label explains count as one together
            rest = votes - np.outer(1 - posterior, rates[0]) - np.outer(posterior, rates[1])
            cov = rest.T @ rest / len(votes)
            scale = np.sqrt(np.maximum(np.diag(cov), 1e-9))
            agree = cov / np.outer(scale, scale)
            share = 1 / np.maximum(1, np.where(agree > 0.25, agree, 0).sum(0))
            model = cls(prior, rates, share)
            new = model.posterior(votes)
            moved, posterior = np.abs(new - posterior).max(), new
            if moved < 1e-4:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        # a silent voter abstains: what it doesn't know says nothing about the document
        fired = np.log(self.rates[1] / self.rates[0]) * self.share
        logit = np.log(self.prior / (1 - self.prior)) + votes @ fired
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights and bias of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The logit that parts the labelled classes best, halfway across the gap it lies in."""
    values = np.unique(logits)
    if len(values) < 2:
        return 0.0
    right = [((logits >= v) == labels).sum() for v in values[1:]]
    i = int(np.argmax(right))
    return float((values[i] + values[i + 1]) / 2)


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; the bias alone decides on empty texts."""
        logit = np.full(len(column), self.bias)
        if len(self.lexicon):
            terms, rows = _terms(column)
            seen = np.zeros(1 << _TABLE_BITS, bool)
            shift = np.uint64(64 - _TABLE_BITS)
            seen[self.lexicon >> shift] = True
            near = seen[terms >> shift]
            logit += _presence(terms[near], rows[near], self.lexicon, len(column)) @ self.weights
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _covering(term: np.ndarray, text: np.ndarray, lift: np.ndarray, times: int = COVER) -> list[int]:
    """Terms picked one by one for the toxic texts that fewer than ``times`` picked terms hit.

    ``term`` and ``text`` number the terms and the toxic texts they occur in. Words that
    merely share a text with an insult add no cover, and so stay out.
    """
    need, picked, left = np.full(text.max(initial=-1) + 1, times), [], np.ones(len(lift), bool)
    while left.any():
        open_hits = np.bincount(term, need[text] > 0, len(lift))
        best = int((open_hits * lift * left).argmax())
        if open_hits[best] < 3 or not left[best]:
            break
        picked.append(best)
        left[best] = False
        need[text[term == best]] -= 1
    return picked


def text_terms(sample: DataFrame) -> DataFrame:
    """``(id, label, insults, shouts, terms)`` for every different text of ``(text, label)`` rows.

    Copies count once, as they would make their chance words look telling; where their labels
    differ, the text is clean. ``terms`` are the distinct terms of the whole text.
    """
    text = F.coalesce("text", F.lit(""))
    marks = F.length("text") - F.length(F.translate("text", "!", ""))
    once = (sample.groupBy(text.alias("text")).agg(F.min("label").alias("label"))
            .select(F.xxhash64("text").alias("id"), "label", F.lower("text").rlike("you are a |you're a |you are so |shut up").alias("insults"),
                    (marks > 0.02 * F.length("text")).alias("shouts"), "text"))
    kept = ["id", "label", "insults", "shouts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, rows = _terms(batch.column("text"))
            order = np.lexsort((terms, rows))
            terms, rows = terms[order], rows[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
            bounds = np.searchsorted(rows[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(terms[new].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, "terms"])

    return once.mapInArrow(run, "id long, label int, insults boolean, shouts boolean, terms array<long>")


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn voters, label model and classifier from a labelled sample of ``(text, label)``.

    Terms are counted by Spark. Only those that tell toxic texts reach this process, with the
    numbers of the texts that hold them. Without any toxic example the model gives every text
    the same low score.
    """
    texts = written(text_terms(sample), "labelled-terms")
    facts = texts.drop("terms").orderBy("id").toPandas()
    labels = facts["label"].to_numpy()
    if not labels.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -3.0)
    toxic, clean = int(labels.sum()), max(1, int((1 - labels).sum()))
    pairs = texts.select("id", "label", F.explode("terms").alias("term"))
    lift = F.log((F.sum("label") + 0.5) / (toxic + 1)) - F.log((F.sum(1 - F.col("label")) + 0.5) / (clean + 1))
    telling = (pairs.groupBy("term").agg(F.sum("label").alias("toxic"), lift.alias("lift"))
               .where((F.col("toxic") >= 3) & (F.col("lift") > float(np.log(12)))))
    # a text needs COVER hits at most, so of terms with the same texts no more than that can be picked
    alike = Window.partitionBy("ids").orderBy("term")
    mined = (pairs.join(telling, "term").groupBy("term").agg(F.sort_array(F.collect_set("id")).alias("ids"), F.min("lift").alias("lift"))
             .withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= COVER).drop("nth").orderBy("term").toPandas())
    given = np.unique(np.array([word_term(w) for w in INSULTS], np.uint64))
    given_hits = pairs.where(F.col("term").isin(given.view(np.int64).tolist())).select("term", "id").toPandas()

    sizes = mined["ids"].str.len().to_numpy(np.int64)
    term = np.repeat(np.arange(len(mined)), sizes)
    text = np.searchsorted(facts["id"].to_numpy(), np.concatenate([np.zeros(0, np.int64), *mined["ids"]]).astype(np.int64))
    bad = labels[text] == 1
    picked = np.isin(term, _covering(term[bad], text[bad], mined["lift"].to_numpy(float)))
    found = np.append(mined["term"].to_numpy(np.int64)[term[picked]], given_hits["term"].to_numpy(np.int64)).view(np.uint64)
    owner = np.append(text[picked], np.searchsorted(facts["id"].to_numpy(), given_hits["id"].to_numpy(np.int64)))
    lexicon = np.union1d(found, given)
    hits = _presence(found, owner, lexicon, len(facts))
    votes = np.column_stack([hits, facts[["insults", "shouts"]].to_numpy(np.float32), hits.sum(1) == 0]).astype(np.float64)
    model = LabelModel.fit(votes, np.where(labels == 1, 0.95, 0.05))
    w = _logistic(hits, model.posterior(votes))
    return ToxicityModel(lexicon, w[:-1], float(w[-1] - _cut(hits @ w[:-1] + w[-1], labels)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, score, predicted)`` for every whole text of ``documents``; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 3000, seed: int = 11) -> DataFrame:
    """Fit on up to ``per_class`` labelled training documents of each class and score all."""
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", per_class, seed))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
