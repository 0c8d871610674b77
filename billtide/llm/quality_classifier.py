"""Text quality classifier: learned subword vectors, averaged per document, with a softmax on top.

A word's vector is the mean of the vectors of the word itself and of its
character n-grams, all found by hash in one table. A document's vector is the
mean over its words, plus a mark for each word that repeats the one before it.
Numpy stochastic gradient descent fits vectors and output weights on a bounded
sample of labelled documents in one task.

The output is linear in the document's vector, so a fitted model is stored as
each table row's contribution to the two class scores. That is exact and lets
scoring add up one number per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from billtide.llm.common import extended, words_of

TABLE_ROWS = 1 << 18
DIMENSIONS = 16
EPOCHS = 6
LEARNING_RATE = 0.5
TRAINING_DOCUMENTS = 8_192
MAX_CACHED_WORDS = 500_000
REPEAT = b"\x00repeat"


@dataclass(frozen=True)
class QualityModel:
    """Class-score contributions per table row (rows x 2) and the output biases."""

    contributions: np.ndarray
    biases: np.ndarray


def subwords(word: bytes) -> list[int]:
    """Table rows of a word and of its 3- and 4-byte n-grams, with marks for both ends."""
    marked = b"<" + word + b">"
    rows = [crc32(marked) % TABLE_ROWS]
    rows += [crc32(marked[at : at + 3]) % TABLE_ROWS for at in range(len(marked) - 2)]
    rows += [crc32(marked[at : at + 4], 1) % TABLE_ROWS for at in range(len(marked) - 3)]
    return rows


def tokens_of(text: str | None) -> list[bytes]:
    """Words of a text and a mark for each immediate repetition."""
    words = words_of(text)
    return words + [REPEAT] * sum(map(eq, words, words[1:]))


def document_rows(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows of a document and their weights in its mean vector."""
    tokens = tokens_of(text)
    counts: dict[bytes, int] = {}
    for token in tokens:
        counts[token] = counts.get(token, 0) + 1
    rows = [subwords(token) for token in counts]
    if not rows:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    shares = np.fromiter(counts.values(), np.float64, len(rows)) / len(tokens) / sizes
    distinct, place = np.unique(np.concatenate(rows), return_inverse=True)
    return distinct.astype(np.int32), np.bincount(place, np.repeat(shares, sizes)).astype(np.float32)


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 1) -> QualityModel:
    """Fit vectors and softmax by stochastic gradient descent; examples are (label, rows, weights)."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (TABLE_ROWS, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.1, (2, DIMENSIONS)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for at in random.permutation(len(examples)):
            label, rows, weights = examples[at]
            rate = np.float32(LEARNING_RATE * (1 - step / steps))
            step += 1
            mean = weights @ vectors[rows]
            scores = output @ mean + biases
            chances = np.exp(scores - scores.max())
            chances /= chances.sum()
            chances[label] -= 1
            back = output.T @ chances
            output -= rate * np.outer(chances, mean)
            biases -= rate * chances * np.float32(0.1)
            # Weights are small fractions of one: scaled by the number of rows, each row moves as in a per-word update.
            vectors[rows] -= (rate * len(rows)) * weights[:, None] * back / np.float32(10)
    return QualityModel((vectors @ output.T).astype(np.float32), biases)


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, text_col: str = "text", label_col: str = "label") -> QualityModel:
    """Train on ``labelled`` (text, label 0 or 1); pass at most ``documents`` rows' worth.

    Features are extracted where the rows are; one task then fits the model, so
    the caller bounds the sample. Rows without a label are left out. Without any
    rows every text scores one half.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [document_rows(text) for text in batch.column(0).to_pylist()]
            columns = [batch.column(1), pa.array([r.tobytes() for r, _ in pairs], pa.binary()), pa.array([w.tobytes() for _, w in pairs], pa.binary())]
            yield pa.record_batch(columns, names=["label", "rows", "weights"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (label, np.frombuffer(rows, np.int32), np.frombuffer(weights, np.float32))
            for batch in batches
            for label, rows, weights in zip(*[c.to_pylist() for c in batch.columns], strict=True)
        ]
        if examples:
            model = fit(examples)
            yield pa.record_batch([pa.array([model.contributions.tobytes()], pa.binary()), pa.array([model.biases.tobytes()], pa.binary())], names=["contributions", "biases"])

    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    features = rows.mapInArrow(extract, "label int, rows binary, weights binary")
    ordered = features.repartition(1).sortWithinPartitions(F.xxhash64("rows"), "label")
    found = ordered.mapInArrow(learn, "contributions binary, biases binary").first()
    if found is None:
        return QualityModel(np.zeros((TABLE_ROWS, 2), np.float32), np.zeros(2, np.float32))
    return QualityModel(np.frombuffer(found[0], np.float32).reshape(-1, 2), np.frombuffer(found[1], np.float32))


class _WordScores(dict):
    """What a word adds to the difference of the class scores."""

    def __init__(self, contributions: np.ndarray) -> None:
        super().__init__()
        self._difference = (contributions[:, 1] - contributions[:, 0]).tolist()

    def __missing__(self, word: bytes) -> float:
        rows = subwords(word)
        self[word] = score = sum(map(self._difference.__getitem__, rows)) / len(rows)
        return score


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the model's probability of label 1, from whole texts.

    Null and empty texts get the score of the biases alone. An older column
    called score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # always 2 MB
    columns = [c for c in docs.columns if c.lower() != "score"]
    kept = docs.select(*[docs[f"`{c}`"] for c in columns])
    schema = extended(kept.schema, [StructField("score", DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(shared.value.contributions)
        bias = float(shared.value.biases[1] - shared.value.biases[0])
        for batch in batches:
            if len(known) > MAX_CACHED_WORDS:
                known.clear()
            margins = []
            for text in batch.column(columns.index(text_col)).to_pylist():
                tokens = tokens_of(text)
                margins.append(bias + sum(map(known.__getitem__, tokens)) / max(1, len(tokens)))
            scores = pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))), pa.float64())
            yield pa.record_batch([*batch.columns, scores], names=[*columns, "score"])

    return kept.mapInArrow(judge, schema)
