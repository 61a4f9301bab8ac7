"""Hashed text features and the small amount of linear algebra that the classifiers share."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.common import stored, unit_interval
from ledgerlake.llm.hashing import pieces

DIMENSIONS = 1 << 20
# A feature must deviate from chance by so many standard deviations to enter a model.
MIN_DEVIATIONS = 4.0

_LETTERS = bytes(range(97, 123))
# Words are cut at ASCII marks and digits; letters of other scripts stay.
WORDS_ONLY = bytes(b if b in _LETTERS or b > 127 else 32 for b in range(256))
# Kinds of characters: a small letter, A capital, 0 digit; marks stay as they are.
SHAPES = bytes(97 if 97 <= b <= 122 or b > 127 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
               for b in range(256))
RUN = re.compile(rb"(.)\1+", re.DOTALL)


def feature_of(name: bytes) -> int:
    return xxh64_intdigest(name) % DIMENSIONS


def word_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct lower-case words of a text, each with value 1."""
    found: set[bytes] = set()
    for piece in pieces((text or "").lower().encode("utf-8", "replace")):
        found.update(piece.translate(WORDS_ONLY).split())
    ids = np.unique(np.fromiter(map(feature_of, found), np.int64, len(found)))
    return ids, np.ones(len(ids))


def style_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """How a text is written: the share of its words by shape, and how often words and lines repeat."""
    shapes: Counter = Counter()
    words = 0
    for piece in pieces((text or "").encode("utf-8", "replace")):
        for shape, n in Counter(piece.translate(SHAPES).split()).items():
            shapes[RUN.sub(rb"\1", shape)[:16]] += n
            words += n
    lines = [x for x in (text or "").split("\n") if x]
    values = Counter({feature_of(b"shape " + s): (n / words) ** 0.5 for s, n in shapes.items()})
    values[feature_of(b"repeated lines")] = 1 - len(set(lines)) / len(lines) if lines else 0.0
    values[feature_of(b"few words")] = 1 / (1 + words)
    ids = np.array(sorted(values), np.int64)
    return ids, np.array([values[i] for i in ids.tolist()], float)


class Rows:
    """Sparse rows of features."""

    def __init__(self, ids: list[np.ndarray], values: list[np.ndarray]):
        self.n = len(ids)
        self.ids = np.concatenate([*ids, np.empty(0, np.int32)], dtype=np.int32, casting="same_kind")
        self.values = np.concatenate([*values, np.empty(0, np.float32)], dtype=np.float32, casting="same_kind")
        self.of = np.repeat(np.arange(self.n, dtype=np.int32), np.array([len(x) for x in ids], np.int64))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.of, self.values * weights[self.ids], self.n)

    def gradient(self, per_row: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.ids, self.values * per_row[self.of], size)


def drawn_rows(labelled: DataFrame, limit: int, seed: int) -> DataFrame:
    """At most ``limit`` of the labelled documents (doc_id, label), drawn by a seeded hash."""
    return stored(labelled.orderBy(unit_interval(F.col("doc_id"), F.lit(seed)), "doc_id").limit(limit), "drawn-rows")


def feature_sums(docs: DataFrame, drawn: DataFrame, extract) -> DataFrame:
    """Over the drawn documents, per feature: entries n, and sums of values, their squares, and value times label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [extract(t.as_py()) for t in batch["text"]]
            if rows:
                values = np.concatenate([r[1] for r in rows])
                labels = np.repeat(batch["label"].to_numpy(), [len(r[0]) for r in rows])
                features, at = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True)
                sums = [np.bincount(at, x, len(features)) for x in (np.ones(len(at)), values, values ** 2, values * labels)]
                yield pa.record_batch([pa.array(features), *map(pa.array, sums)],
                                      names=["feature", "n", "total", "squares", "together"])

    each = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text").mapInArrow(
        run, "feature long, n double, total double, squares double, together double")
    return each.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares", "together")])


def feature_rows(docs: DataFrame, drawn: DataFrame, extract, chosen: np.ndarray) -> tuple[Rows, np.ndarray]:
    """The chosen features (rising numbers) of the drawn documents, numbered in their order, and the labels.

    Only these features reach the driver, not the texts' whole vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = [], []
            for text in batch["text"]:
                features, found = extract(text.as_py())
                at = np.searchsorted(chosen, features)
                kept = chosen[np.minimum(at, len(chosen) - 1)] == features if len(chosen) else np.zeros(len(at), bool)
                ids.append(at[kept].astype(np.int32))
                values.append(found[kept].astype(np.float32))
            yield pa.record_batch([batch["doc_id"], batch["label"], pa.array(ids, pa.list_(pa.int32())),
                                   pa.array(values, pa.list_(pa.float32()))], names=["doc_id", "label", "ids", "values"])

    table = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", "text").mapInArrow(
        run, "doc_id long, label int, ids array<int>, values array<float>").toArrow().sort_by("doc_id")
    return (Rows([x.values.to_numpy() for x in table["ids"]], [x.values.to_numpy() for x in table["values"]]),
            table["label"].to_numpy())


def fitted(gradient, size: int, rounds: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimise by Adam; ``gradient`` maps parameters to the gradient of the loss."""
    x, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, rounds + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x = x - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))
