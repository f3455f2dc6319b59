"""Document quality by a vote of the nearest labelled documents in a latent-semantic space.

A document is described by its words, by how often each pair of neighbouring characters occurs in it, letters
being taken by their case only, and by how much its words repeat. The words tell what it says, the rest tells prose
from lists, shouting, markup remains and repeated text in any language. Whole texts are read at a few operations a byte.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tokens import small_parts, text_slices
from quotelake.llm.words import word_hashes

TRAINING_ROWS = 4096
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK_ROWS = 1024
SLICE_CHARS = 1 << 19
SLICE_ROWS = 512     # a text's terms take 10 KB, however short it is
WORD_TERMS = 1024   # words share this many terms by their hashes

_marks = "\n\t " + string.punctuation
_kinds = np.ones(256, np.int64)  # other bytes belong to letters outside ASCII
for _places, _kind in ((range(65, 91), 2), (range(48, 58), 3), (range(32), 0)):
    _kinds[list(_places)] = _kind
_kinds[list(_marks.encode())] = np.arange(4, 4 + len(_marks))
_width = 4 + len(_marks)
_pairs = _width * _width
_terms = _pairs + 3 + WORD_TERMS


def text_terms(texts: list[str]) -> np.ndarray:
    """A row per text: the square roots of its terms' shares."""
    rows = np.zeros((len(texts), _terms), np.float32)
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    for row, text, end, n in zip(rows, texts, ends.tolist(), counts.tolist()):
        kinds = _kinds[np.frombuffer(f" {text} ".encode(), np.uint8)]
        row[:_pairs] = np.bincount(kinds[:-1] * _width + kinds[1:], minlength=_pairs)
        words = hashes[end - n:end]
        distinct = len(np.unique(words))
        row[_pairs:_pairs + 3] = np.count_nonzero(words[1:] == words[:-1]), n - distinct, distinct
        row[_pairs + 3:] = np.bincount((words % WORD_TERMS).astype(np.int64), minlength=WORD_TERMS)
    return np.sqrt(rows / rows.sum(axis=1, keepdims=True))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """Latent-semantic vectors of labelled documents, and the map that takes terms there."""

    to_space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> NeighbourVote:
        found = np.count_nonzero(terms, axis=0)
        weights, used = 1 + np.log((1 + len(terms)) / (1 + found)), np.flatnonzero(found)
        # The right singular vectors, from the terms' products summed over blocks: no second table of all rows. Terms that
        # occur nowhere have no part in them.
        products = np.zeros((len(used),) * 2)
        for start in range(0, len(terms), BLOCK_ROWS):
            rows = unit_rows(terms[start:start + BLOCK_ROWS, used] * weights[used])
            products += rows.T @ rows
        axes = np.linalg.eigh(products)[1][:, :-1 - min(dimensions, len(terms)):-1]
        to_space = np.zeros((terms.shape[1], axes.shape[1]), np.float32)
        to_space[used] = weights[used, None] * axes
        return cls(to_space, unit_rows(terms @ to_space), labels.astype(np.float32))

    def score(self, terms: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among each row's nearest labelled documents, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        k, scores = min(neighbours, len(self.labels)), []
        for start in range(0, len(terms), BLOCK_ROWS):
            cosines = unit_rows(terms[start:start + BLOCK_ROWS] @ self.to_space) @ self.vectors.T
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64)
            scores.append((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1))
        return np.concatenate(scores) if scores else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are for measuring only."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def term_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[slice, pa.RecordBatch, np.ndarray]]:
    for batch in small_parts(batches):
        texts = batch.column("text").to_pylist()
        for part in text_slices(texts, SLICE_CHARS, SLICE_ROWS):
            yield part, batch, text_terms(texts[part])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> NeighbourVote:
    """Fits on ``rows`` labelled documents at most, drawn by a hash of their id and never from the held-out
    third. Null labels and ids are left out. Without any labelled document every score is 0.5."""
    sample = (labels.select(F.col("doc_id").cast("bigint").alias("_id"), F.col("quality").cast("double").alias("_label"))
              .filter("_id is not null and _label is not null").filter(~held_out(F.col("_id")))
              .orderBy(F.xxhash64("_id"), "_label").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select(
        "_id", "_label", F.coalesce("text", F.lit("")).alias("text"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch, found in term_rows(batches):
            ids, label = (batch.column(i).slice(part.start, part.stop - part.start) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([ids, label, pa.array([r.tobytes() for r in found], pa.binary())],
                                             names=["id", "label", "terms"])

    found = sorted(texts.mapInArrow(terms, "id bigint, label double, terms binary").collect())
    if not found:
        return NeighbourVote(np.zeros((_terms, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    return NeighbourVote.fit(np.array([np.frombuffer(r.terms, np.float32) for r in found]), np.array([r.label for r in found]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for better text) and predicted for every row of ``docs``.

    A null text counts as empty and is scored like any other. Repeated rows are scored each, a null doc_id isn't
    held out, an empty table gives no rows, and no column but the text enters the score.
    """
    model = fit_quality(docs, labels)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch, terms in term_rows(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, part.stop - part.start),
                                              pa.array(model.score(terms), pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scores, "doc_id bigint, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents scored below 0.5."""
    model = fit_quality(docs, labels)

    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array(np.concatenate([model.score(terms) for _, _, terms in term_rows([batch])]), pa.float64())

    return docs.filter(F.arrow_udf(score, "double")(F.coalesce("text", F.lit(""))) >= 0.5)
