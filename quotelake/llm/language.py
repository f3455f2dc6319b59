"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are cut into windows of bytes. Two recurrent layers read each window, one from either end; at every byte a
softmax over both states labels that position, and a document's probabilities are the mean over all its bytes. The
network is small, so it reads whole texts in numpy, with many windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.tokens import text_slices

TRAINING_ROWS = 4096       # documents learnt from, at most
ROWS_PER_LANGUAGE = 1000    # up to this many Spark cuts each language before the shuffle
PIECES, PIECE_CHARS = 4, 64  # of each of them
STATES, FEATURES = 8, 8
WINDOW_BYTES = 128
WINDOWS = 2048             # read side by side, so that a step's values stay in the processor's cache
SLICE_CHARS = 1 << 20
UNKNOWN = "und"
_letter = regex.compile(r"\p{L}").search


def windows_of(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` bytes as columns, the bytes that each really has, and the text it is from."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = -(-lengths // size)
    text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    held = np.minimum(lengths[text] - number * size, size)
    data = np.frombuffer(b"".join(texts) + bytes(size), np.uint8)
    starts = (np.cumsum(lengths) - lengths)[text] + number * size
    return data[starts + np.arange(size)[:, None]], held, text


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    powers = np.exp(values - values.max(axis=axis, keepdims=True))
    return powers / powers.sum(axis=axis, keepdims=True)


@dataclass
class ByteNetwork:
    """Weights; the first axis of ``inputs``, ``recurrent`` and ``offsets`` is the direction. Their rows hold the update
    gate, the reset gate and the candidate state."""

    languages: list[str]
    features: np.ndarray   # (FEATURES, 256)
    inputs: np.ndarray     # (2, 3 * STATES, FEATURES)
    recurrent: np.ndarray  # (2, 3 * STATES, STATES)
    offsets: np.ndarray    # (2, 3 * STATES, 1)
    labels: np.ndarray     # (languages, 2 * STATES)
    priors: np.ndarray     # (languages, 1)

    @classmethod
    def start(cls, languages: list[str], seed: int = 1) -> ByteNetwork:
        random = np.random.default_rng(seed)
        shapes = ((FEATURES, 256), (2, 3 * STATES, FEATURES), (2, 3 * STATES, STATES), (2, 3 * STATES, 1),
                  (len(languages), 2 * STATES), (len(languages), 1))
        scales = (1.0, FEATURES ** -0.5, STATES ** -0.5, 0.0, STATES ** -0.5, 0.0)
        return cls(languages, *((random.normal(size=shape) * scale).astype(np.float32) for shape, scale in zip(shapes, scales)))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.features, self.inputs, self.recurrent, self.offsets, self.labels, self.priors]

    def read(self, windows: np.ndarray, held: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States (time, 2 * STATES, window) of both directions at every byte. ``steps`` collects what learning needs."""
        size, count = windows.shape
        out = np.empty((size, 2, STATES, count), np.float32)
        state = np.zeros((2, STATES, count), np.float32)
        x = np.empty((2, FEATURES, count), np.float32)
        partial = held.min() < size
        for t in range(size):
            np.take(self.features, windows[t], axis=1, out=x[0], mode="clip")
            np.take(self.features, windows[size - 1 - t], axis=1, out=x[1], mode="clip")
            given, kept = self.inputs @ x, self.recurrent @ state
            given += self.offsets
            gates = given[:, :2 * STATES]
            gates += kept[:, :2 * STATES]
            gates *= 0.5               # the logistic function by way of the faster hyperbolic tangent
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, :STATES], gates[:, STATES:]
            if partial:                # behind a text's end the state stays as it is
                update[0][:, t >= held] = 1
                update[1][:, size - 1 - t >= held] = 1
            new = given[:, 2 * STATES:]
            new += reset * kept[:, 2 * STATES:]
            np.tanh(new, out=new)
            if steps is not None:
                steps.append((x.copy(), state, kept[:, 2 * STATES:], update, reset, new))
            state = state - new
            state *= update
            state += new
            out[t, 0], out[size - 1 - t, 1] = state
        return out.reshape(size, 2 * STATES, count)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text: the mean of its positions' probabilities."""
        windows, held, text = windows_of(texts, WINDOW_BYTES)
        total = np.zeros((len(texts), len(self.languages)))
        order = np.argsort(-held, kind="stable")  # full windows first: they need no masks
        for start in range(0, len(order), WINDOWS):
            some = order[start:start + WINDOWS]
            size = int(held[some[0]])
            found = softmax(self.labels @ self.read(windows[:size, some], held[some]) + self.priors, 1)
            if held[some[-1]] < size:
                found *= (np.arange(size)[:, None] < held[some])[:, None]
            np.add.at(total, text[some], found.sum(axis=0).T)
        return total / np.maximum(np.fromiter(map(len, texts), np.int64, len(texts)), 1)[:, None]

    def gradients(self, windows: np.ndarray, held: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        size, count = windows.shape
        steps: list = []
        states = self.read(windows, held, steps)
        error = softmax(self.labels @ states + self.priors, 1)
        error[:, wanted, np.arange(count)] -= 1
        error *= (np.arange(size)[:, None] < held)[:, None] / np.float32(held.sum())
        to_labels, to_priors = np.einsum("tlb,tsb->ls", error, states, optimize=True), error.sum(axis=(0, 2))[:, None]
        to_states = (self.labels.T @ error).reshape(size, 2, STATES, count)
        to_features, to_inputs, to_recurrent, to_offsets = (np.zeros_like(w) for w in self.weights[:4])
        after = np.zeros((2, STATES, count), np.float32)
        for t in range(size - 1, -1, -1):
            x, state, kept, update, reset, new = steps[t]
            after[0] += to_states[t, 0]
            after[1] += to_states[size - 1 - t, 1]
            candidate = after * (1 - update) * (1 - new * new)
            of_update = after * (state - new) * update * (1 - update)
            of_reset = candidate * kept * reset * (1 - reset)
            given = np.concatenate([of_update, of_reset, candidate], axis=1)
            to_inputs += given @ x.transpose(0, 2, 1)
            to_offsets += given.sum(axis=2, keepdims=True)
            back = self.inputs.transpose(0, 2, 1) @ given
            for direction, row in ((0, t), (1, size - 1 - t)):
                for feature in range(FEATURES):
                    to_features[feature] += np.bincount(windows[row], back[direction, feature], 256)
            given[:, 2 * STATES:] *= reset
            to_recurrent += given @ state.transpose(0, 2, 1)
            after = after * update + self.recurrent.transpose(0, 2, 1) @ given
        return [to_features, to_inputs, to_recurrent, to_offsets, to_labels, to_priors]

    def learn(self, texts: Sequence[bytes], wanted: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.02) -> None:
        """Adam over random windows; ``wanted`` has the number of each text's language."""
        random = np.random.default_rng(2)
        windows, held, text = windows_of(texts, PIECE_CHARS)
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in "ms")
        for step in range(1, steps + 1):
            some = random.integers(0, len(held), batch)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, mean, square, slope in zip(self.weights, means, squares,
                                                   self.gradients(windows[:, some], held[some], wanted[text[some]])):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= now * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose languages are for measuring only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS, steps: int = 300) -> ByteNetwork:
    """Learns from ``rows`` documents at most, ``ROWS_PER_LANGUAGE`` of each language, drawn by a hash of their id and
    never from the held-out fifth; of each, ``PIECES`` pieces from all over the text. Rows without language,
    letters or doc_id are left out."""
    text, length = F.col("text"), F.char_length("text")
    pieces = F.array(*[F.substring(text, (length * i / PIECES).cast("int") + 1, F.lit(PIECE_CHARS)) for i in range(PIECES)])
    known = docs.filter("lang is not null and doc_id is not null").filter(~held_out(F.col("doc_id").cast("bigint")))
    known = known.select(F.col("lang").cast("string").alias("lang"), F.xxhash64("doc_id").alias("draw"), pieces.alias("pieces"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", F.xxhash64("pieces")))
    sample = known.withColumn("place", place).filter(F.col("place") <= ROWS_PER_LANGUAGE).orderBy("place", "lang").limit(rows)
    found = [(r.lang, p) for r in sample.collect() for p in r.pieces or () if p and _letter(p)]
    network = ByteNetwork.start(sorted({lang for lang, _ in found}))
    if len(network.languages) > 1:
        network.learn([p.encode() for _, p in found], np.searchsorted(network.languages, [lang for lang, _ in found]), steps)
    return network


def identify_languages(docs: DataFrame, steps: int = 300) -> DataFrame:
    """doc_id, held_out, lang_pred and score (its probability, 0 to 1) for every row of ``docs``.

    A null text, and one without a letter, is ``und`` with score 0, as is every text where no language can be learnt. Repeated rows
    are labelled each, a null doc_id isn't held out, an empty table gives no rows, and only the text enters a prediction.
    """
    network = fit_languages(docs, steps=steps)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts, SLICE_CHARS):
                found, scores = [UNKNOWN] * (part.stop - part.start), np.zeros(part.stop - part.start)
                some = [i for i, t in enumerate(texts[part]) if _letter(t)] if network.languages else []
                if some:
                    odds = network.probabilities([texts[part.start + i].encode() for i in some])
                    scores[some] = np.clip(odds.max(axis=1), 0, 1)
                    for i, best in zip(some, odds.argmax(axis=1).tolist()):
                        found[i] = network.languages[best]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, part.stop - part.start),
                                                  pa.array(found, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(labelled, "doc_id bigint, lang_pred string, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
