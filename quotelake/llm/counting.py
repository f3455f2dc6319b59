"""Token counts of whole texts by byte-pair merging over ragged numpy arrays."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tokens import ChunkCache, byte_letters, chunk_text, read_definition, split_chunks, text_slices

# The split pattern of byte-level tokenizers, with the white space of Unicode's White_Space property.
SPACE = r"\t-\r \x85\xa0  -     　"
PRE_TOKENS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
              rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NONE = np.iinfo(np.int64).max


class MergeCounter:
    """Counts the symbols that are left once no merge rule applies to a byte string."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, pre = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre["add_prefix_space"]:
            raise ValueError("a byte-level BPE tokenizer without normaliser or prefix space is needed")
        vocabulary = model["vocab"]
        self._start = np.array([vocabulary[c] for c in byte_letters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self._width + vocabulary[b] for a, b in pairs], np.int64)
        self._rank = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank]
        self._made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._pattern = regex.compile(PRE_TOKENS)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._cache = ChunkCache(self._new)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._rank[at], NONE)

    def merged_sizes(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word.

        All words lie in one array of symbols with the rank of the pair that begins at each. A round
        merges every occurrence of each word's lowest-ranked pair, from the left where they overlap, and
        looks up only the ranks beside a merge. Words without a mergeable pair leave the arrays.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._start[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(symbols), NONE)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes[word[starts]] = lengths
            open_ = np.repeat(lowest != NONE, lengths)
            hits = np.flatnonzero(open_ & (ranks == np.repeat(lowest, lengths)))
            # In a run such as "aaa" every pair is the same one: take every second, from the left.
            first = np.diff(hits, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self._made[ranks[hits]]
            open_[hits + 1] = False
            place = np.cumsum(open_) - 1
            symbols, word, ranks, hits = symbols[open_], word[open_], ranks[open_], place[hits]
            stale = np.concatenate([hits, hits[hits > 0] - 1])
            inside = stale[stale + 1 < len(word)]
            ranks[stale] = NONE
            inside = inside[word[inside] == word[inside + 1]]
            ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        return sizes

    def _new(self, chunks: list[str]) -> list[int]:
        split = [self._pattern.findall(chunk_text(c)) for c in chunks]
        words = list(set().union(*split))
        sizes = dict(zip(words, self.merged_sizes([w.encode() for w in words]).tolist())) if words else {}
        return [sum(map(sizes.__getitem__, s)) for s in split]

    def count(self, texts: list[str]) -> Iterator[int]:
        for part in text_slices(texts):
            found = [self._special.findall(t) if self._special else [] for t in texts[part]]
            split = [[c for s in (self._special.split(t) if f else [t]) for c in split_chunks(s)]
                     for t, f in zip(texts[part], found)]
            counts = self._cache.learn(set().union(*split))
            for chunks, special in zip(split, found):
                yield sum(map(counts.__getitem__, chunks)) + len(special)


@functools.lru_cache(maxsize=2)
def merge_counter(definition: str) -> MergeCounter:
    return MergeCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``, for every row of ``docs``.

    A null or empty text has no bytes and no tokens. Repeated rows are counted each, a null doc_id
    stays null and other columns are not read. The tokenizer's special strings inside a text count as one token each.
    """
    definition = read_definition(tokenizer_path)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(merge_counter(definition).count(batch.column(2).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    return (rows.mapInArrow(counts, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
