"""Token ids of a corpus as wavelet matrices: one compressed value per shard that still answers
token access, counts and occurrence look-ups.

A wavelet matrix holds one bit-plane per bit of the ids, from the highest down. Each plane stores that
bit for every token in the plane's order; the next plane's order puts the zeros before the ones, both
in their old order. Ranks within a plane follow a token down, selects follow it up again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.tokens import encoder, read_definition

SHARD_TOKENS = 1 << 21
CACHE_BYTES = 192 << 20
ENCODE_CHARS = 1 << 22
SHARD_SCHEMA = ("part int, shard int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, tokens binary")


class WaveletMatrix:
    """Layout of ``to_bytes``: token count, plane count, then each plane's packed bits, highest bit first."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self._packed = size, planes
        self._bits = self._ones = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max()) if len(ids) else 0
        order = ids.astype(np.uint16 if top < 1 << 16 else np.uint32)
        planes = []
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (order & order.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            order = np.concatenate([np.compress(~ones, order), np.compress(ones, order)])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return struct.pack("<QI", self.size, len(self._packed)) + b"".join(p.tobytes() for p in self._packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, count = struct.unpack_from("<QI", data)
        width = (size + 7) // 8
        return cls(size, [np.frombuffer(data, np.uint8, width, 12 + i * width) for i in range(count)])

    def _plane(self, i: int) -> np.ndarray:
        return np.unpackbits(self._packed[i], count=self.size).view(bool)

    def decode(self) -> np.ndarray:
        """All ids in their order, rebuilt plane by plane from the lowest bit up."""
        values = np.zeros(self.size, np.uint16 if len(self._packed) <= 16 else np.uint32)
        for bit, i in enumerate(range(len(self._packed) - 1, -1, -1)):
            ones = self._plane(i)
            at = np.flatnonzero(ones)
            zeros = self.size - len(at)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[at] = values[zeros:] | values.dtype.type(1 << bit)
            values = above
        return values

    def _index(self) -> None:
        """Counts of ones before each byte of a plane: the directory of the rank queries."""
        if self._ones is None:
            self._ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self._packed]

    def _rank(self, plane: int, at: int) -> int:
        """Ones among the first ``at`` bits of the plane."""
        whole, rest = divmod(at, 8)
        more = int(self._packed[plane][whole]) >> (8 - rest) if rest else 0
        return int(self._ones[plane][whole]) + more.bit_count()

    def access(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        self._index()
        token = 0
        for i, packed in enumerate(self._packed):
            one = packed[at // 8] >> (7 - at % 8) & 1
            before = self._rank(i, at)
            at = self.size - int(self._ones[i][-1]) + before if one else at - before
            token = token << 1 | int(one)
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences among positions start to end lie below the last plane."""
        self._index()
        if token < 0 or token >> len(self._packed):
            return 0, 0
        for i in range(len(self._packed)):
            a, b = self._rank(i, start), self._rank(i, end)
            if token >> (len(self._packed) - 1 - i) & 1:
                zeros = self.size - int(self._ones[i][-1])
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        low, high = self._range(token, start, self.size if end is None else end)
        return max(0, high - low)

    def _select(self, plane: int, nth: int, one: bool) -> int:
        """Position of the nth (from 0) bit of that value."""
        counts = self._ones[plane] if one else np.arange(len(self._ones[plane])) * 8 - self._ones[plane]
        byte = int(np.searchsorted(counts, nth, side="right")) - 1
        rest = nth - int(counts[byte])
        for bit in range(8):
            if bool(self._packed[plane][byte] >> (7 - bit) & 1) == one:
                if not rest:
                    return byte * 8 + bit
                rest -= 1
        raise IndexError(nth)

    def locate(self, token: int, nth: int) -> int:
        """Position of the token's nth occurrence, from 0."""
        low, high = self._range(token, 0, self.size)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        at = low + nth
        for i in range(len(self._packed) - 1, -1, -1):
            one = bool(token >> (len(self._packed) - 1 - i) & 1)
            at = self._select(i, at - (self.size - int(self._ones[i][-1])) if one else at, one)
        return at


def write_token_shards(docs: DataFrame, tokenizer_path: str, end_id: int, path: str,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes the ids of every document, each closed by ``end_id``, as wavelet-matrix shards in
    ascending ``doc_id`` order.

    A null text counts as empty and gives the end id alone; rows with equal ids all stay, ordered by
    text; an empty table writes no shard. Documents are range-partitioned, so shards follow each other
    by (part, shard); a shard closes once it holds ``shard_tokens`` tokens, which bounds a task's memory.
    Parquet is the container: Spark's committer keeps a retried task from leaving a shard twice.
    """
    definition = read_definition(tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size, doc_ids, lengths = TaskContext.get().partitionId(), 0, [], 0, [], []

        def close() -> pa.RecordBatch:
            tokens = WaveletMatrix.build(np.frombuffer(b"".join(held), "<u4")).to_bytes()
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64())), pa.array([size], pa.int64()), pa.array([tokens], pa.binary()),
            ], names=["part", "shard", "doc_ids", "lengths", "n_tokens", "tokens"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(definition, CACHE_BYTES).encode(batch.column(1).to_pylist(), ENCODE_CHARS)):
                held.append(ids + end)
                doc_ids.append(doc_id)
                lengths.append(len(held[-1]) // 4)
                size += lengths[-1]
                if size >= shard_tokens:
                    yield close()
                    number, held, size, doc_ids, lengths = number + 1, [], 0, [], []
        if doc_ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Per document, from the shards alone: doc_id, start (ids before it in the corpus), n_tokens and
    ids_crc32 over the little-endian unsigned 32-bit ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, doc_ids, lengths, tokens in zip(*(c for c in batch.columns)):
                ids = WaveletMatrix.from_bytes(tokens.as_py()).decode().astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.as_py()] * len(sums), pa.int32()), pa.array([shard.as_py()] * len(sums), pa.int32()),
                    doc_ids.values, pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64()),
                ], names=["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = shards.select("part", "shard", "doc_ids", "lengths", "tokens").mapInArrow(
        documents, "part int, shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per shard of millions of tokens: the only step that sees the corpus in one order.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(offsets, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
