"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both encode the same bytes. Wherever tokens of both end at the same byte, the text can be cut; the tokens between
two neighbouring cuts form a group. Groups are found by divide and conquer: a common end near the middle of
a stretch splits it in two, and a stretch without one is a group. Both tokenizers also start anew at a single space
between visible characters, so a text is cut there first and each distinct word is aligned once.

The last tokens of a group are linked. How often two ids are linked in the whole corpus tells how well they
correspond, which takes a second step: texts are aligned in blocks, the links of each block are counted by pair before
they are shuffled, and the totals come back to the blocks.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.tokens import (ODD_SPACES, ChunkCache, Encoder, byte_letters, distinct_chunks,
                                  read_definition, text_slices)
from quotelake.session import scratch_path

SPACE = "▁"
BLOCK_CHARS = 1 << 22
# An aligned word takes two to three times the memory that a cache reckons for it, and the encoder keeps words as well.
WORD_CACHE_BYTES, ENCODER_CACHE_BYTES = 40 << 20, 16 << 20
BLOCK_SCHEMA = ("block bigint, docs array<struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, words: bigint, "
                "groups_sha256: string>>, words binary, links binary, n_links binary, "
                "pairs array<struct<pair: bigint, a: int, b: int, times: bigint>>")
RESULT_SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
                 "groups_sha256 string")
_words = re.compile(r"(?<=[^ ]) (?=\S)").split


@functools.cache
def from_the_middle(count: int) -> tuple[int, ...]:
    """The numbers below ``count``, those near the middle first."""
    return tuple(sorted(range(count), key=lambda x: abs(2 * x - count + 1)))


def common_groups(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """How many tokens of either side lie before the end of each group, from the tokens' ends in ascending order. The last
    ends of both sides are equal."""
    groups, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        i, j, k, l = open_.pop()
        if j - i > 1 and l - k > 1:
            count, last = j - i - 1, l - 1
            for x in from_the_middle(count) if count < 64 else near(count // 2, count):
                y = bisect_left(b, a[i + x], k, last)
                if y < last and b[y] == a[i + x]:
                    open_ += (i + x + 1, j, y + 1, l), (i, i + x + 1, k, y + 1)
                    break
            else:
                groups.append((j, l))
        else:
            groups.append((j, l))
    return groups


def near(middle: int, end: int) -> Iterator[int]:
    """The numbers below ``end``, those near ``middle`` first, one at a time."""
    for step in range(end):
        if middle - step >= 0:
            yield middle - step
        if step and middle + step < end:
            yield middle + step


class Aligned(NamedTuple):
    """One word in both tokenizers. ``groups`` lists the ids as text, ``links`` the linked ids as 4-byte pairs (a, b)."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    links: bytes


NOTHING = Aligned(0, 0, 0, b"", b"")


class Aligner:
    """Aligns a byte-level tokenizer, given each text after one space, with a SentencePiece model that adds that space itself."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._first, self._second = Encoder(definition, False, ENCODER_CACHE_BYTES), SentencePieceProcessor(model_proto=model)
        letters = {c: b for b, c in enumerate(byte_letters())}
        vocabulary = json.loads(definition)["model"]["vocab"]
        self._text_a = {i: bytes(map(letters.get, t)) for t, i in vocabulary.items() if letters.keys() >= set(t)}
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self._text_b = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self._size_a, self._size_b = {i: len(t) for i, t in self._text_a.items()}, list(map(len, self._text_b))
        self._number = list(map(str, range(max(len(pieces), max(self._text_a) + 1))))
        self._cache = ChunkCache(self._new, WORD_CACHE_BYTES)

    def _new(self, words: list[str]) -> list[Aligned | None]:
        plain = [w for w in words if w and w[0] != " "]
        first = dict(zip(plain, self._first.chunk_ids(plain)))
        for w in words:
            if w not in first:  # the encoder takes a leading space for its mark of a first chunk
                first[w] = next(self._first.encode([" " + w]))
        return [self._align(w, memoryview(first[w]).cast("I").tolist(), b) if w else NOTHING
                for w, b in zip(words, self._second.encode(words, num_threads=1))]

    def _align(self, word: str, a: list[int], b: list[int]) -> Aligned | bool:
        text = (" " + word).encode()
        if b"".join(map(self._text_b.__getitem__, b)) != text or b"".join(map(self._text_a.__getitem__, a)) != text:
            return False
        groups = common_groups(list(accumulate(map(self._size_a.__getitem__, a))), list(accumulate(map(self._size_b.__getitem__, b))))
        number, parts, links, i, k = self._number.__getitem__, [], array("I"), 0, 0
        for j, l in groups:
            links.append(a[j - 1])
            links.append(b[l - 1])
            parts.append(f"{number(a[i]) if j - i == 1 else ','.join(map(number, a[i:j]))}|"
                         f"{number(b[k]) if l - k == 1 else ','.join(map(number, b[k:l]))}")
            i, k = j, l
        return Aligned(len(a), len(b), len(groups), ";".join(parts).encode(), links.tobytes())

    def align(self, texts: Sequence[str]) -> tuple[list[int], list[Aligned | bool], np.ndarray, np.ndarray]:
        """An order of the texts, the alignments of their words, the number of the alignment at each place of the texts
        in that order, and how many words each has. False stands for a word that a tokenizer doesn't give back."""
        places, chunks, codes, counts = distinct_chunks(texts, f"{ODD_SPACES}|{SPACE}")
        words, more, sizes = [c.removeprefix(" ") for c in chunks], [], []
        rest = sorted(set(range(len(texts))).difference(places))
        for i in rest:
            own = _words(texts[i])
            more += range(len(words), len(words) + len(own))
            sizes.append(len(own))
            words += own
        return (places + rest, self._cache.take(words), np.concatenate([codes, more]).astype(np.int64),
                np.concatenate([counts, sizes]).astype(np.int64))


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _inputs(docs: DataFrame, tokenizer_path: str, model_path: str) -> tuple[DataFrame, str, bytes]:
    with open(model_path, "rb") as f:
        model = f.read()
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows, read_definition(tokenizer_path), model


def aligned_groups(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """doc_id and ``groups`` of every row of ``docs``: ids of the byte-level tokenizer, a bar and ids of the piece model,
    with commas between ids and semicolons between groups, like ``5,7|12;9|3,4``.

    ``groups`` is empty for a null or empty text and for one whose bytes a tokenizer doesn't give back. Repeated
    rows are aligned each; other columns are not read."""
    rows, definition, model = _inputs(docs, tokenizer_path, model_path)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts, BLOCK_CHARS):
                order, words, codes, counts = aligner(definition, model).align(texts[part])
                found, start = [""] * len(order), 0
                for i, n in zip(order, counts.tolist()):
                    own = [words[c] for c in codes[start:start + n]]
                    found[i] = b";".join(w.groups for w in own).decode() if all(own) else ""
                    start += n
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.start, len(order)), pa.array(found, pa.string())],
                                                 names=["doc_id", "groups"])

    return rows.mapInArrow(groups, "doc_id bigint, groups string")


def align_block(found: Aligner, doc_ids: pa.Array, texts: Sequence[str], block: int) -> pa.RecordBatch:
    """One row for some documents: their figures, the words of all in a row as numbers, and the links of each distinct word as
    numbers of the block's distinct pairs, with how often each pair occurs."""
    order, words, codes, counts = found.align(texts)
    ends = np.cumsum(counts)
    whole = np.fromiter((w is not False for w in words), bool, len(words))
    bad = np.add.reduceat(~whole[codes], ends - counts, dtype=np.int64) > 0 if len(codes) else np.zeros(0, bool)
    words = [w or NOTHING for w in words]
    codes, counts = codes[np.repeat(~bad, counts)], np.where(bad, 0, counts)
    ends = np.cumsum(counts)

    def sums(name: str) -> np.ndarray:
        each = np.fromiter((getattr(w, name) for w in words), np.int64, len(words))
        return np.diff(np.concatenate([[0], np.cumsum(each[codes])])[ends], prepend=0)

    listed, numbers, digests = [w.groups for w in words], codes.tolist(), []
    for a, b in zip((ends - counts).tolist(), ends.tolist()):
        groups = b";".join(map(listed.__getitem__, numbers[a:b]))
        digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
    n_links = np.fromiter((len(w.links) // 8 for w in words), np.int64, len(words))
    pairs, links = np.unique(np.frombuffer(b"".join(w.links for w in words), "<u8"), return_inverse=True)
    times = np.bincount(links, np.repeat(np.bincount(codes, minlength=len(words)), n_links), len(pairs)).astype(np.int64)
    docs = pa.StructArray.from_arrays([doc_ids.take(pa.array(order, pa.int64())), *map(pa.array, (
        sums("n_a"), sums("n_b"), sums("n_groups"), counts)), pa.array(digests, pa.string())],
        names=["doc_id", "n_a", "n_b", "n_groups", "words", "groups_sha256"])
    table = pa.StructArray.from_arrays([pa.array(np.arange(len(pairs))), pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int32)),
                                        pa.array((pairs >> np.uint64(32)).astype(np.int32)), pa.array(times)],
                                       names=["pair", "a", "b", "times"])
    one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
    return pa.RecordBatch.from_arrays([
        pa.array([block], pa.int64()), one(docs), *(pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in (codes, links, n_links)),
        one(table)], names=["block", "docs", "words", "links", "n_links", "pairs"])


def link_totals(pairs: DataFrame) -> DataFrame:
    """a, b, ``total`` links between them, and whether no other id is linked with b more often. An id b meets as many ids as the
    other vocabulary has at most."""
    totals = pairs.groupBy("a", "b").agg(F.sum("times").alias("total"))
    return totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))


def finished_block(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their links."""
    row = {name: blocks.column(name)[0] for name in ("docs", "words", "links", "n_links")}
    words, links, n_links = (np.frombuffer(row[n].as_py(), "<u4").astype(np.int64) for n in ("words", "links", "n_links"))
    total, best = np.zeros((2, totals.num_rows), np.int64)
    total[totals.column("pair").to_numpy()] = totals.column("total").to_numpy()
    best[totals.column("pair").to_numpy()] = totals.column("best").to_numpy()
    docs = row["docs"].values.flatten()
    counts = docs[4].to_numpy()
    ends, last = np.cumsum(counts), np.cumsum(n_links)

    def sums(of_pair: np.ndarray) -> np.ndarray:
        of_link = np.concatenate([[0], np.cumsum(of_pair[links])])
        of_word = of_link[last] - of_link[last - n_links]
        return np.diff(np.concatenate([[0], np.cumsum(of_word[words])])[ends], prepend=0)

    columns = [*docs[:4], sums(np.ones_like(total)), sums(best), sums(total), docs[5]]
    return pa.table([pa.array(c) for c in columns], names=[c.split()[0] for c in RESULT_SCHEMA.split(", ")])


def alignment_figures(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """For every row of ``docs``: tokens of either tokenizer, groups, links, links to the id most often linked with theirs in
    the corpus, the sum over links of such counts, and the hash of the groups as ``aligned_groups`` lists them.

    A null or empty text, and one whose bytes a tokenizer doesn't give back, has zeros and an empty hash. Repeated
    rows count each; an empty table gives no rows; other columns are not read. Blocks are stored, so texts are encoded once.
    """
    rows, definition, model = _inputs(docs, tokenizer_path, model_path)
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "alignment")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts, BLOCK_CHARS):
                ids = batch.column(0).slice(part.start, part.stop - part.start)
                yield align_block(aligner(definition, model), ids, texts[part], block)
                block += 1

    rows.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)
    stored, again = (spark.read.schema(BLOCK_SCHEMA).parquet(path) for _ in "ab")
    pairs = again.select("block", F.inline("pairs"))
    totals = pairs.join(link_totals(pairs), ["a", "b"]).select("block", "pair", "total", "best")
    return (stored.select("block", "docs", "words", "links", "n_links").groupBy("block")
            .cogroup(totals.groupBy("block")).applyInArrow(finished_block, RESULT_SCHEMA))
