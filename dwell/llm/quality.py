"""Document quality by a byte-level convolutional network in numpy.

A document is read as overlapping chunks that cover all of its bytes. Learned
filters, each spanning a few bytes, slide over every chunk; the strongest response
of each filter in a chunk is kept, and the chunks' maxima are combined by their
maximum and their mean into one probability. Filters are weights per byte value and
place, so applying them is a sum of table look-ups.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import held_out, labelled_sample, written
from dwell.llm.text import slices, utf8

WIDTH = 5
FILTERS = 8
CHUNK = 512
OVERLAP = WIDTH - 1


def chunk_starts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every chunk of every text, and each text's number of chunks (one if empty)."""
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-(sizes - OVERLAP) // (CHUNK - OVERLAP)))
    first = np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(bounds[:-1], counts) + (np.arange(counts.sum()) - first) * (CHUNK - OVERLAP)
    return starts, counts


def chunk_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of byte codes per chunk; code 256 fills it up after the end of its text."""
    if not len(data):
        return np.full((len(starts), CHUNK), 256, np.int16)
    at = starts[:, None] + np.arange(CHUNK)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], np.int16(256))


@dataclass
class QualityModel:
    filters: np.ndarray  # (WIDTH, 257, FILTERS)
    weights: np.ndarray  # (2 * FILTERS,)
    bias: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each chunk."""
        n = chunks.shape[1] - OVERLAP
        total = self.filters[0].take(chunks[:, :n], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(chunks[:, k:k + n], axis=0)
        return total

    def features(self, top: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Squashed maximum and mean over the chunks of each text."""
        first = np.cumsum(counts) - counts
        top = np.tanh(top)
        return np.hstack([np.maximum.reduceat(top, first), np.add.reduceat(top, first) / counts[:, None]])

    def scores(self, column: pa.Array) -> np.ndarray:
        data, bounds = utf8(column)
        starts, counts = chunk_starts(bounds)
        data = data.astype(np.int16)
        ends = np.repeat(bounds[1:], counts)
        top = []
        for i in range(0, len(starts), 4096):
            chunks = chunk_bytes(data, starts[i:i + 4096], ends[i:i + 4096])
            top += [self.responses(chunks[j:j + 256]).max(axis=1) for j in range(0, len(chunks), 256)]
        top = np.concatenate(top)
        logit = self.features(top, counts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


class Training:
    """A model under training by Adam on the log loss: parameters and the moments of their gradients."""

    def __init__(self, seed: int) -> None:
        rng = np.random.default_rng(seed)
        size = WIDTH * 257 * FILTERS
        self.step = 0.0
        self.values = np.zeros((3, size + 2 * FILTERS + 1), np.float32)  # parameters, first and second moments
        self.values[0, :size] = rng.normal(0, 0.15, size)
        self.values[0, size:-1] = rng.normal(0, 0.3, 2 * FILTERS)

    def model(self) -> QualityModel:
        parameters = self.values[0]
        return QualityModel(parameters[:-1 - 2 * FILTERS].reshape(WIDTH, 257, FILTERS), parameters[-1 - 2 * FILTERS:-1], float(parameters[-1]))

    def learn(self, texts: pa.Array, labels: np.ndarray, rate: float) -> None:
        """One step on all chunks of some texts; gradients reach each filter's strongest places only."""
        model = self.model()
        data, bounds = utf8(texts)
        data = data.astype(np.int16)
        starts, counts = chunk_starts(bounds)
        ends = np.repeat(bounds[1:], counts)
        strongest = []
        for j in range(0, len(starts), 256):
            response = model.responses(chunk_bytes(data, starts[j:j + 256], ends[j:j + 256]))
            place = response.argmax(axis=1)
            strongest.append((place, np.take_along_axis(response, place[:, None], 1)[:, 0]))
        place, top = map(np.concatenate, zip(*strongest))
        feats = model.features(top, counts)
        p = 1 / (1 + np.exp(-np.clip(feats @ model.weights + model.bias, -30, 30)))
        err = (p - labels) / len(labels)
        back = err[:, None] * model.weights
        squashed = np.tanh(top)
        owner = np.repeat(np.arange(len(labels)), counts)
        is_max = squashed == feats[owner, :FILTERS]
        d_top = (back[owner, :FILTERS] * is_max + back[owner, FILTERS:] / counts[owner, None]) * (1 - squashed**2)
        d_filters = np.zeros_like(model.filters)
        f = np.broadcast_to(np.arange(FILTERS), place.shape)
        padded = np.append(data, np.int16(256))
        for k in range(WIDTH):
            at = starts[:, None] + place + k
            np.add.at(d_filters[k], (padded[np.where(at < ends[:, None], at, len(data))], f), d_top)
        gradient = np.concatenate([d_filters.ravel(), feats.T @ err + 1e-4 * model.weights, [err.sum()]])
        self.step += 1
        parameters, m, v = self.values
        m += 0.1 * (gradient - m)
        v += 0.001 * (gradient**2 - v)
        parameters -= rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)


def fit_quality(sample: DataFrame, seed: int = 5, parts: int = 4, epochs: int = 12, rate: float = 0.02,
                texts_per_step: int = 16) -> QualityModel:
    """Train on all chunks of ``(text, label)`` rows; null texts count as empty.

    The texts stay on the executors, dealt into ``parts``. In every epoch each part goes once
    over its texts, starting from the mean of what the parts had learned before, and sends
    back its parameters alone. With one class only, or no rows, the score is constant.
    """
    training = Training(seed)
    classes = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(classes) < 2:
        model = training.model()
        model.weights[:] = 0
        model.bias = {(): 0.0, (0,): -3.0, (1,): 3.0}[tuple(classes)]
        return model
    text = F.coalesce("text", F.lit(""))
    dealt = (sample.select(text.alias("text"), "label", F.pmod(F.xxhash64(text), F.lit(parts)).alias("part"))
             .repartitionByRange(parts, "part").sortWithinPartitions("part", F.xxhash64(F.lit(seed), "text"), "label")
             .persist(StorageLevel.DISK_ONLY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, step_rate = shared.value
        learned: dict[int, tuple[Training, int]] = {}  # a task may hold several parts
        for batch in slices(batches):
            part = batch.column("part").to_numpy()
            for number in np.unique(part).tolist():
                own, rows = learned.get(number) or (pickle.loads(start), 0)
                texts = batch.filter(pa.array(part == number))
                for i in range(0, texts.num_rows, texts_per_step):
                    some = texts.slice(i, texts_per_step)
                    own.learn(some.column("text"), some.column("label").to_numpy(), step_rate)
                learned[number] = own, rows + texts.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(learned), pa.int64()), pa.array([n for _, n in learned.values()], pa.int64()),
             pa.array([pickle.dumps(own) for own, _ in learned.values()], pa.binary())], ["part", "rows", "training"])

    for epoch in range(epochs):
        shared = sample.sparkSession.sparkContext.broadcast((pickle.dumps(training), rate * (1 - 0.9 * epoch / epochs)))
        found = dealt.mapInArrow(run, "part long, rows long, training binary").collect()
        learned = [(r["rows"], pickle.loads(r["training"])) for r in sorted(found, key=lambda r: r["part"])]
        total = sum(n for n, _ in learned)
        training.values = sum(t.values * np.float32(n / total) for n, t in learned)
        training.step = sum(t.step * n / total for n, t in learned)
    dealt.unpersist()
    return training.model()


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every whole text; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def train_quality(documents: DataFrame, labels: DataFrame, per_class: int = 1500, seed: int = 7) -> QualityModel:
    """Fit on up to ``per_class`` labelled training documents of each class."""
    return fit_quality(written(labelled_sample(documents, labels, "quality", per_class, seed), "labelled-texts"))


def quality(documents: DataFrame, labels: DataFrame, per_class: int = 1500, seed: int = 7) -> DataFrame:
    """Train on a labelled sample and score every document."""
    model = train_quality(documents, labels, per_class, seed)
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def good_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose whole text scores ``threshold`` or more."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(shared.value.scores(batch.column("text")) >= threshold))

    return documents.mapInArrow(run, documents.schema)
