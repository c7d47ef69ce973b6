"""Score text quality by the labels of the most similar labelled documents.

A bounded sample of labelled documents becomes vectors in a latent-semantic space: hashed
words, character shapes and repeats, weighed by rarity and projected on the main directions
of the sample. The vectors are broadcast; every document is compared with all of them by
exact cosine products, block by block, and its nearest neighbours vote, weighed by similarity.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.shingles import mixed, text_slices, word_hashes
from quaylake.sources.tables import read_table

WORDS, SHAPES = 1 << 11, 1 << 12
REPEATS = 3
TERMS = WORDS + SHAPES + REPEATS + 1
#: Texts weighed at a time; each takes a row of all terms.
ROWS = 500
#: Character kinds: letters of either case, digits and other bytes above ASCII are alike, each punctuation mark is its own.
_KIND = np.arange(256, dtype=np.uint32)
_KIND[[ord(c) for c in string.ascii_lowercase]] = ord("a")
_KIND[128:] = ord("a")
_KIND[[ord(c) for c in string.ascii_uppercase]] = ord("A")
_KIND[[ord(c) for c in string.digits]] = ord("0")


def term_weights(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row per text and a column per term: the square root of how often it occurs per word or character."""
    n = len(offsets) - 1
    out = np.zeros((n, TERMS), np.float32)
    words, first = word_hashes(data, offsets)
    of = np.repeat(np.arange(n), np.diff(first))
    counts = np.maximum(1, np.diff(first))
    out[:, :WORDS] = np.bincount(of * WORDS + (words % np.uint64(WORDS)).astype(np.int64), minlength=n * WORDS).reshape(n, WORDS) / counts[:, None]
    # Shapes are runs of kinds: "Ab, c" is A a , space a, in windows of four.
    kind = _KIND[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    turn = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]])[: len(data)] | edge[: len(data)])
    runs, row = kind[turn].astype(np.uint64), np.searchsorted(offsets, turn, "right") - 1
    if len(runs) > 3:
        window = mixed(runs[:-3] | runs[1:-2] << np.uint64(8) | runs[2:-1] << np.uint64(16) | runs[3:] << np.uint64(24)) % np.uint64(SHAPES)
        same = row[:-3] == row[3:]
        shapes = np.bincount(row[:-3][same] * SHAPES + window[same].astype(np.int64), minlength=n * SHAPES).reshape(n, SHAPES)
        out[:, WORDS : WORDS + SHAPES] = shapes / np.maximum(1, shapes.sum(axis=1, keepdims=True))
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if b - a > 1:
            own = words[a:b]
            pairs = own[1:] * np.uint64(3) + own[:-1]
            out[i, -4:-1] = (own[1:] == own[:-1]).mean(), 1 - len(np.unique(own)) / len(own), 1 - len(np.unique(pairs)) / len(pairs)
    out[:, -1] = 0.01  # so that an empty text has a direction too
    return np.sqrt(out)


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors of unit length and the projection that makes such vectors of term weights."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int

    @classmethod
    def fit(cls, weights: np.ndarray, labels: np.ndarray, dimensions: int, nearest: int) -> Neighbours:
        if not len(labels):
            return cls(np.zeros((TERMS, 0), np.float32), np.zeros((0, 0), np.float32), labels, nearest)
        rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(axis=0))) + 1
        rarity[-1 - REPEATS : -1] *= 4  # few columns that stand for a whole text
        scaled = weights * rarity.astype(np.float32)
        _, turned = np.linalg.eigh(scaled @ scaled.T)
        axes = scaled.T @ turned[:, ::-1][:, :dimensions]
        axes /= np.maximum(np.linalg.norm(axes, axis=0), 1e-9)
        projection = (rarity[:, None] * axes).astype(np.float32)
        return cls(projection, cls.unit(weights @ projection), labels.astype(np.float32), min(nearest, len(labels)))

    @staticmethod
    def unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        alike = self.unit(weights @ self.projection) @ self.vectors.T
        near = np.argpartition(-alike, self.nearest - 1, axis=1)[:, : self.nearest]
        # Similarities of neighbours differ little, so the vote weighs them by a high power.
        votes = np.maximum(np.take_along_axis(alike, near, axis=1), 1e-3) ** 16
        return (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text"), rows=ROWS):
            for label, weights in zip(batch.column("label").to_pylist()[row:], term_weights(data, offsets), strict=False):
                terms = np.flatnonzero(weights).astype(np.int32)
                yield pa.record_batch({"label": pa.array([label], pa.int32()), "terms": pa.array([terms.tobytes()]), "weights": pa.array([weights[terms].tobytes()])})


def fit_neighbours(docs: DataFrame, labels: DataFrame, *, per_label: int = 1000, dimensions: int = 64, nearest: int = 15) -> Neighbours:
    """Fit on ``docs (doc_id, text)`` and ``labels (doc_id, label)``: at most ``per_label`` documents of each label 0 and 1, chosen by hashed id.

    Only ids are shuffled to choose them; their texts are then picked from one scan. Of rows
    sharing an id, the smallest text counts. Without any labelled document, all texts score 0.5.
    """
    known = labels.select("doc_id", "label").join(docs.select("doc_id"), "doc_id", "left_semi")

    def some(label: int) -> DataFrame:
        return known.where(F.col("label") == label).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)

    chosen = F.broadcast(some(0).union(some(1)))  # 2 * per_label ids at most
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = texts.select("label", "text").mapInArrow(_weighed, "label int, terms binary, weights binary").collect()
    rows.sort(key=lambda r: (r.label, r.terms, r.weights))
    weights = np.zeros((len(rows), TERMS), np.float32)
    for i, r in enumerate(rows):
        weights[i, np.frombuffer(r.terms, np.int32)] = np.frombuffer(r.weights, np.float32)
    return Neighbours.fit(weights, np.array([r.label for r in rows]), dimensions, nearest)


def scorer(spark: SparkSession, model: Neighbours) -> Callable[[Column], Column]:
    """A column function that scores whole texts from 0 to 1; a missing text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        found = [shared.value.score(term_weights(data, offsets)) for _, data, offsets in text_slices(column, rows=ROWS)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0), dtype="float64")

    return quality


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their id, from which no label is learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def known_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, label)`` of the rows from which labels may be learned."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label")).dropna()


def good_documents(docs: DataFrame, model: Neighbours, *, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    return docs.where(scorer(docs.sparkSession, model)(F.col(text_col)) >= least)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether its label was held out, its quality score and the prediction."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    score = scorer(spark, fit_neighbours(docs, known_labels(read_table(spark, root, "labels"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
