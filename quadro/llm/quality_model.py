"""A text-quality classifier: random-indexing word vectors, pooled, then a small network.

Each word, and each word shape (which kinds of characters it has), owns a sparse random index
vector.  Its word vector is that vector plus the direction of the summed index vectors of its
neighbours in the training texts.  A document is the mean of its word vectors and of its shape
vectors.  A two-layer network scores it, and a temperature fitted on texts set aside makes the
scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.tables import column_name, saved, small_parts
from quadro.llm.words import LOWER, U, slices, words

#: Labelled texts that the model learns from, at most; all are taken where there are fewer.
MOST_EXAMPLES = 20_000
DIMENSIONS = 32
WORD_ROWS, SHAPE_ROWS = 1 << 15, 1 << 10
NEIGHBOURS = (1, 2)
#: One bit for each kind of character in a word.
SHAPE = np.full(256, 1 << 9, np.uint16)
for _bit, _kind in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"|<>", b"#*", b"$%&", b"_=+/\\@~^`[]{}")):
    SHAPE[list(_kind)] = 1 << _bit
SHAPE[128:] = 1


def _index_vectors() -> np.ndarray:
    """Sparse vectors of -1, 0 and 1, the same in every process."""
    rng = np.random.default_rng(7)
    return rng.choice(np.array([-1, 0, 0, 0, 1], np.float32), (WORD_ROWS + SHAPE_ROWS, DIMENSIONS))


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of each word, row of its shape, word borders of the texts) for texts in a row."""
    for _, data, borders in slices(texts):
        hashes, starts, at = words(LOWER[data], borders)
        shapes = np.bitwise_or.reduceat(np.where(data > 32, SHAPE[data], 0), starts) if len(starts) else starts
        yield (hashes >> U(49)).astype(np.int64), shapes.astype(np.int64) + WORD_ROWS, at


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> np.ndarray:
        """A row for each text; without words it is zero but for the count."""
        out = []
        for rows, shapes, at in _tokens(texts):
            counts = np.diff(at)
            part = np.zeros((len(counts), 2 * DIMENSIONS + 2), np.float32)
            full = np.flatnonzero(counts)
            for k, ids in enumerate((rows, shapes)):
                if len(full):
                    sums = np.add.reduceat(self.vectors[ids], at[:-1][full], axis=0)
                    part[full, k * DIMENSIONS : (k + 1) * DIMENSIONS] = sums / counts[full, None]
            part[:, -2] = np.linalg.norm(part[:, :DIMENSIONS], axis=1)
            part[:, -1] = np.log1p(counts)
            out.append(part)
        return np.concatenate(out) if out else np.zeros((0, 2 * DIMENSIONS + 2), np.float32)

    def logits(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum((features - self.mean) / self.scale @ a + b, 0) @ c + d

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.logits(self.features(texts)).astype(np.float64) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = _index_vectors()
    sums = np.zeros_like(index)
    for batch in batches:
        for rows, shapes, at in _tokens(batch.column("text")):
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            around = np.zeros((len(rows), DIMENSIONS), np.float32)
            for k in NEIGHBOURS:
                same = (text[k:] == text[:-k])[:, None]
                around[k:] += (index[rows[:-k]] + index[shapes[:-k]]) * same
                around[:-k] += (index[rows[k:]] + index[shapes[k:]]) * same
            for ids in (rows, shapes):
                if len(ids):
                    order = np.argsort(ids, kind="stable")
                    first = np.flatnonzero(np.diff(ids[order], prepend=-1))
                    sums[ids[order][first]] += np.add.reduceat(around[order], first, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 30) -> list[np.ndarray]:
    """Adam on the log loss, in batches."""
    rng = np.random.default_rng(11)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 128):
            xs, ys = x[order[i : i + 128]], y[order[i : i + 128]]
            inner = np.maximum(xs @ layers[0] + layers[1], 0)
            error = (_sigmoid(inner @ layers[2] + layers[3]) - ys) / len(xs)
            back = np.outer(error, layers[2]) * (inner > 0)
            step += 1
            for k, slope in enumerate((xs.T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error, np.array([error.sum()]))):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                layers[k] = layers[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def held_out(doc_id: F.Column) -> F.Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("bigint").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> QualityModel:
    """Learn from at most ``most`` labelled texts, those with the smallest hash of their doc_id.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).  Held-out documents
    and rows with a null doc_id or label are not used; a document with both labels counts as 0.
    Without examples every text scores the same.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality")).dropna()
    known = known.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    examples = saved(texts.join(F.broadcast(known), "doc_id").repartition(12, "doc_id"), "examples")

    index = _index_vectors()
    sums = np.zeros_like(index)
    for row in examples.select("text").mapInArrow(_neighbour_sums, "sums binary").toLocalIterator():
        sums += np.frombuffer(row.sums, np.float32).reshape(sums.shape)
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    model = QualityModel(index + 2 * sums / np.maximum(lengths, 1e-9), np.zeros(1), np.ones(1), [])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in model.features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())], ["doc_id", "quality", "row"])

    found = sorted(examples.mapInArrow(features, "doc_id bigint, quality int, row binary").collect())
    width = 2 * DIMENSIONS + 2
    x = np.array([np.frombuffer(r.row, np.float32) for r in found], np.float64).reshape(-1, width)
    y = np.array([r.quality for r in found], np.float64)
    if len(x):
        model.mean, model.scale = x.mean(0), x.std(0) + 1e-3
    z = (x - model.mean) / model.scale
    aside = np.arange(len(x)) % 5 == 4
    model.layers = _train(z[~aside], y[~aside])
    if aside.any():
        logits, truth = model.logits(x[aside]), y[aside]
        loss = lambda t: -np.log(np.clip(_sigmoid(np.where(truth > 0, logits, -logits) / t), 1e-12, 1)).mean()
        model.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return model


def score_quality(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``documents`` with the probability of good quality as a last column ``name``.

    Only ``text`` is looked at; a null counts as empty, and empty texts are scored like others.  If
    there is such a column already, underscores are added to the new one's name.
    """
    name = column_name(documents, name)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            scores = pa.array(sent.value.score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, name])

    documents = documents.withColumn("text", F.col("text").cast("string"))
    return documents.mapInArrow(run, documents.withColumn(name, F.lit(0.0)).schema)
