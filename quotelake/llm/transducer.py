"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer reads normalised characters and writes piece ids. A state is the piece just written; an
arc reads a further piece, and exists only where merging the two pieces' characters from scratch gives
those two pieces again. Neighbouring pieces of a byte-pair segmentation always pass that test and no other
segmentation passes it throughout, so the composition with an input keeps the segmentation that the
merge rules give, and reaches each place of the input in one state at most. A character outside the vocabulary is read by an arc that writes its bytes. Each arc
weighs the ids it writes; the path of least total weight (tropical semiring) is the encoding.
"""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tokens import ENCODE_CHARS, ODD_SPACES, ChunkCache, distinct_chunks, joined, text_slices

SPACE = "▁"


class PieceTransducer:
    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as format_

        spec = format_.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if (spec.trainer_spec.model_type != format_.TrainerSpec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not spec.trainer_spec.byte_fallback):
            raise ValueError("a BPE model with byte fallback and the identity normaliser is needed")
        kinds = format_.ModelProto.SentencePiece
        self._prefix = SPACE if rules.add_dummy_prefix else ""
        self._ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self._text = {i: p for p, i in self._ids.items()}
        self._score = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self._output = {i: p.replace(SPACE, " ").encode() for p, i in self._ids.items()} | {i: bytes([b]) for b, i in self._bytes.items()}
        # Every beginning of a piece, with the piece's id where it is one.
        self._table = {p[:n]: -1 for p in self._ids for n in range(2, len(p) + 1)} | self._ids
        self._made: dict[int, tuple[float, int, int] | None] = {}
        self._joins: dict[int, bool] = {}
        self._cache = ChunkCache(lambda chunks: [self._new(c) for c in chunks])
        self._neighbours = {p[i:i + 2] for p in self._ids for i in range(len(p) - 1)}
        # A piece holds a space only at its start or throughout: cut before a space between two others.
        self._chunks = re.compile(f"(?<=[^{SPACE}]){SPACE}(?=[^{SPACE}])").split

    def merge(self, text: str) -> list[str]:
        """The segmentation by repeatedly merging the best-scored neighbours, the leftmost of equals."""
        parts = list(text)
        while True:
            scores = [self._score.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=float("-inf"))
            if best == float("-inf"):
                return parts
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _last_merge(self, piece: int) -> tuple[float, int, int] | None:
        """Score of the merge that completes a piece, and the two pieces it joins; a single character has
        none (score infinity). None if merging the piece's characters doesn't go from better to worse
        scores up to the piece."""
        if piece not in self._made:
            text = self._text[piece]
            parts, before = list(text), float("inf")
            self._made[piece] = None
            while len(parts) > 1:
                scores = [self._score.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == float("-inf") or best > before or best == before and len(set(parts)) > 1:
                    return None
                i, before = scores.index(best), best
                if len(parts) == 2:
                    self._made[piece] = best, self._ids.get(parts[0], -1), self._ids.get(parts[1], -1)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if len(text) == 1:
                self._made[piece] = float("inf"), -1, -1
        return self._made[piece]

    def _joinable(self, left: int, right: int) -> bool:
        """Whether some merge reaches over the border between two pieces. Their last merges are undone, the
        latest first; at each stage the two parts at the border must not merge before the next of these
        merges takes one of them away. Of equal scores the left merge goes first."""
        text, score = self._text, self._score
        limit, also = float("-inf"), False
        while True:
            found = score.get(text[left] + text[right]) if left >= 0 and right >= 0 else None
            if found is not None and (found > limit or also and found == limit):
                return True
            a = self._last_merge(left) if left >= 0 else (float("inf"),)
            b = self._last_merge(right) if right >= 0 else (float("inf"),)
            if a is None or b is None:
                whole = text[left] + text[right]
                return self.merge(whole) != [text[left], text[right]]
            if a[0] == b[0] == float("inf"):
                return False
            if a[0] < b[0]:
                limit, also, left = a[0], False, a[2]
            else:
                limit, also, right = b[0], True, b[1]

    def _follows(self, left: int, right: int) -> bool:
        """Whether the transducer has an arc from the state ``left`` that reads ``right``."""
        key = left << 32 | right
        known = self._joins.get(key)
        if known is None:
            if len(self._joins) > 1_000_000:
                self._joins.clear()
            known = self._joins[key] = not self._joinable(left, right)
        return known

    def shortest_path(self, text: str) -> list[int]:
        """Ids of a normalised text. A place of the input is reached in one state at most, and one path leads
        through the whole input, so that path is the shortest. It is looked for along the arcs that read most
        characters; a place from which no arc leads on is not entered again."""
        table, joins, size = self._table, self._joins, len(text)
        at, state, closed = 0, -1, set()
        path: list[tuple[int, int, list[tuple[int, int]]]] = []  # place, state there, arcs not tried
        while at < size:
            piece, to, arcs = table.get(text[at], -1), at + 1, []
            if piece < 0:
                arcs.append((-1, to))
            else:
                while piece is not None:
                    if piece >= 0:
                        arcs.append((piece, to))
                    to += 1
                    piece = table.get(text[at:to]) if to <= size else None
            while True:
                if not arcs:
                    closed.add(at)
                    at, state, arcs = path.pop()
                    continue
                piece, to = arcs.pop()
                if to not in closed:
                    pair = state << 32 | piece
                    if state < 0 or piece < 0 or (joins[pair] if pair in joins else self._follows(state, piece)):
                        break
            path.append((at, state, arcs))
            at, state = to, piece
        states = [s for _, s, _ in path[1:]] + [state] if path else []
        if -1 not in states:
            return states
        return [i for (at, _, _), s in zip(path, states) for i in ([s] if s >= 0 else [self._bytes[b] for b in text[at].encode()])]

    def _new(self, chunk: str) -> bytes:
        """Characters that are neighbours in no piece never come together, so the input is cut between
        them. Words that differ in the marks behind them share their path."""
        if chunk[1:].isalpha():
            return array("I", self.shortest_path(chunk)).tobytes()
        cuts = [0, *(i for i in range(1, len(chunk)) if chunk[i - 1:i + 1] not in self._neighbours), len(chunk)]
        known, parts = self._cache.values, [chunk[a:b] for a, b in zip(cuts, cuts[1:])]
        for part in parts:
            if part not in known:
                known[part] = array("I", self.shortest_path(part)).tobytes()
        return b"".join(map(known.__getitem__, parts))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        for part in text_slices(texts, ENCODE_CHARS):
            places, chunks, codes, counts = distinct_chunks(texts[part], f"{ODD_SPACES}|{SPACE}" if self._prefix else "")
            chunks = [SPACE + c.removeprefix(" ") for c in chunks]
            found = dict(zip(places, joined(self._cache.take(chunks), codes, counts)))
            for i, text in enumerate(texts[part]):
                if i in found:
                    yield found[i] if text else b""
                else:
                    first, *rest = self._chunks(self._prefix + text.replace(" ", SPACE))
                    chunks = [first, *(SPACE + c for c in rest)]
                    yield b"".join(map(self._cache.learn(set(chunks)).__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The text of such ids. The mark that stands for a space in the pieces is read as a space."""
        text = b"".join(map(self._output.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")
        return text[len(self._prefix):] if text else text


@functools.lru_cache(maxsize=2)
def piece_transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, text, and the text's piece ids as little-endian unsigned 32-bit integers in ``ids``.

    A null or empty text has no ids; repeated rows are encoded each; other columns are not read.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(piece_transducer(model).encode(batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=["doc_id", "text", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encoded, "doc_id bigint, text string, ids binary")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encodes and decodes every text: doc_id, n_tokens, ids_crc32 and whether decoding gives the text
    back. Only a text that holds the space mark U+2581 itself does not come back."""
    with open(model_path, "rb") as f:
        model = f.read()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, texts = piece_transducer(model), batch.column(1).to_pylist()
            rows = [(len(ids) // 4, zlib.crc32(ids), codes.decode(ids) == text) for text, ids in zip(texts, codes.encode(texts))]
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.bool_())],
                names=["doc_id", "n_tokens", "ids_crc32", "decodes_back"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_crc32 bigint, decodes_back boolean")
