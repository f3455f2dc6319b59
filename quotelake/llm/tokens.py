"""Token ids of whole texts from a ``tokenizers`` file, with each distinct word encoded once.

Both supported kinds of tokenizer start a new pre-token at a single space before a visible character,
so a text's ids are the ids of its space-separated chunks in a row. Corpora repeat most words; a
worker keeps the ids of the chunks it has met and asks the library only for new ones.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 96 << 20
SLICE_CHARS = 1 << 18  # chunks of one slice stay in the processor's cache
ENCODE_CHARS = 1 << 21
PART_ROWS = 1024

LATIN, MARK = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:;=?@*_"
_plain = re.compile(rf"(?:[{LATIN}]++|[{MARK}]{{1,4}}+(?![{MARK}])|\n(?!\s))*+\Z").match
_marked = re.compile(rf"([{LATIN}]++)([{MARK}]{{0,4}}+)\Z").match
_parts = re.compile(rf"[{LATIN}]+|[{MARK}]+|\n").findall
_chunks = re.compile(r" (?=\S)").split

# Texts in which a space stands first, last or beside other white space, or that hold the mark itself.
FIRST = "\x01"
ODD_SPACES = (rf"^ | $|{FIRST}| [\s\x0b\x1c-\x1f\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}"
              r"\x{202f}\x{205f}\x{3000}]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters for
    themselves, the other bytes, in order, for the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def split_chunks(text: str) -> list[str]:
    """The first chunk comes with a leading space as its mark; all others begin with a visible
    character and stand for that chunk after one space."""
    chunks = _chunks(text)
    chunks[0] = " " + chunks[0]
    return chunks


def chunk_text(chunk: str) -> str:
    return chunk[1:] if chunk[0] == " " else " " + chunk


def small_parts[T: (pa.RecordBatch, pa.Array)](batches: Iterable[T], rows: int = PART_ROWS) -> Iterator[T]:
    """The same rows in order, some at a time. Spark sends up to 10,000 at once, whose texts would take as much memory again
    if all were made Python strings together."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_slices(texts: Sequence[str], chars: int = SLICE_CHARS, rows: int | None = None) -> Iterator[slice]:
    """Consecutive slices of about ``chars`` characters and ``rows`` texts at most, one text at least, to bound what is
    held at once."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars or i - start == rows:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def distinct_chunks(texts: Sequence[str], odd: str = ODD_SPACES) -> tuple[list[int], list[str], np.ndarray, np.ndarray]:
    """Places of the texts that were split, their distinct chunks as ``split_chunks`` gives them, the number of the
    chunk at each place of these texts in a row, and how many chunks each has.

    Texts that match ``odd`` are left out. The others are split and their chunks compared without making a
    Python object of each.
    """
    column = pa.array(texts, pa.string())
    even = pc.invert(pc.match_substring_regex(column, odd))
    lists = pc.split_pattern(pc.binary_join_element_wise(FIRST, column.filter(even), ""), " ")
    found = lists.flatten().dictionary_encode()
    words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
    for i in np.flatnonzero(pc.starts_with(found.dictionary, FIRST).to_numpy(zero_copy_only=False)).tolist():
        words[i] = " " + words[i][1:]
    return (np.flatnonzero(even.to_numpy(zero_copy_only=False)).tolist(), words, found.indices.to_numpy(),
            pc.list_value_length(lists).to_numpy())


def joined(parts: Sequence[bytes], codes: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
    """For each count in turn, that many of the following codes' parts as one string. Parts hold 4-byte values."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    values, starts = np.frombuffer(b"".join(parts), "<u4"), np.cumsum(sizes) - sizes
    each = sizes[codes]
    ends = np.cumsum(each)
    out = values[np.repeat(starts[codes] - ends + each, each) + np.arange(ends[-1] if len(ends) else 0)]
    limits = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    for a, b in zip(limits, limits[1:]):
        yield out[a:b].tobytes()


class ChunkCache:
    """Values of chunks, computed in bulk for new ones and forgotten together when they fill up. The
    computation may add values of parts of chunks."""

    def __init__(self, compute, limit: int = CACHE_BYTES):
        self._compute, self._limit, self._size, self.values = compute, limit, 0, {}

    def _add(self, new: list[str]) -> list:
        if self._size > self._limit:
            self.values, self._size = {}, 0
        before, found = len(self.values), self._compute(new)
        self.values.update(zip(new, found, strict=True))
        self._size += sum(map(len, new)) * 4 + 150 * (len(self.values) - before)
        return found

    def learn(self, chunks: set[str]) -> dict:
        if self._size > self._limit:
            self.values, self._size = {}, 0
        self._add(list(chunks.difference(self.values)))
        return self.values

    def take(self, chunks: list[str]) -> list:
        """The value of each of these distinct chunks."""
        found = list(map(self.values.get, chunks))
        if None in found:
            places = [i for i, v in enumerate(found) if v is None]
            for i, value in zip(places, self._add([chunks[i] for i in places]), strict=True):
                found[i] = value
        return found


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without added special tokens. Special strings inside
    a text are tokens of their own, or ordinary text if ``special`` is false."""

    def __init__(self, definition: str, special: bool = True, cache_bytes: int = CACHE_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not special
        self._model = self._tokenizer.model
        self._letters = "".join(byte_letters())
        self._space = self._letters[32] if self._ids(" a") != self._ids("a") else ""
        self._lower = self._ids("A") == self._ids("a")
        self._marks: dict[str, bytes] = {}
        self._cache = ChunkCache(self._new, cache_bytes)
        self._ending = None

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, spaced: bool) -> bytes:
        """Ids of a Latin word, which goes straight to the tokenizer's model, once."""
        word = word.lower() if self._lower else word
        chunk = word if spaced or not self._space else " " + word
        ids = self._cache.values.get(chunk)
        if ids is None:
            letters = word if word.isascii() else codecs.charmap_decode(word.encode(), "strict", self._letters)[0]
            tokens = self._model.tokenize(self._space + letters if spaced else letters)
            self._cache.values[chunk] = ids = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def _part(self, part: str, spaced: bool) -> bytes:
        """Ids of one pre-token."""
        if part[0].isalpha():
            return self._word(part, spaced)
        part = " " + part if spaced else part
        if part not in self._marks:
            self._marks[part] = self._ids(part)
        return self._marks[part]

    def _new(self, chunks: list[str]) -> list[bytes]:
        """Most new chunks are Latin words with marks and line ends between them, each a pre-token of its
        own; the rest goes through the whole tokenizer. Many chunks share a word and differ in marks or
        case only, so a word is encoded once for all of them."""
        found, others = [], []
        for i, chunk in enumerate(chunks):
            if chunk.isascii() and chunk.isalpha():
                found.append(self._word(chunk, True))
            elif match := _marked(chunk):
                word, marks = match.groups()
                found.append(self._word(word, True) + self._part(marks, False) if marks else self._word(word, True))
            elif _plain(chunk, 0 if chunk[0] != " " else 1):
                first, *rest = _parts(chunk) or [""]
                ids = [self._part(first, chunk[0] != " ")] if first else []
                found.append(b"".join([*ids, *(self._part(p, False) for p in rest)]))
            else:
                found.append(b"")
                others.append(i)
        for start in range(0, len(others), 4096):
            part = others[start:start + 4096]
            texts = [chunk_text(chunks[i]) for i in part]
            for i, e in zip(part, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[i] = array("I", e.ids).tobytes()
        return found

    def chunk_ids(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks as ``split_chunks`` gives them."""
        return self._cache.take(chunks)

    def ending_with(self, ends: tuple[str, ...]) -> np.ndarray:
        """For each id, whether its text ends so."""
        if self._ending is None or self._ending[0] != ends:
            vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
            flags = np.zeros(max(vocabulary.values()) + 1, bool)
            for i in vocabulary.values():
                flags[i] = self._tokenizer.decode([i], skip_special_tokens=False).endswith(ends)
            self._ending = ends, flags
        return self._ending[1]

    def _whole(self, text: str) -> Iterator[bytes]:
        chunks = split_chunks(text)
        return map(self._cache.learn(set(chunks)).__getitem__, chunks)

    def encode(self, texts: Sequence[str], chars: int = ENCODE_CHARS) -> Iterator[bytes]:
        """Each text's ids. About ``chars`` characters are encoded at once: more take more memory and repeat fewer words."""
        for part in text_slices(texts, chars):
            places, chunks, codes, counts = distinct_chunks(texts[part])
            found = dict(zip(places, joined(self._cache.take(chunks), codes, counts)))
            for i, text in enumerate(texts[part]):
                yield found[i] if i in found else b"".join(self._whole(text))


@functools.lru_cache(maxsize=2)
def encoder(definition: str, cache_bytes: int = CACHE_BYTES) -> Encoder:
    """One encoder per worker process and tokenizer file, kept between tasks."""
    return Encoder(definition, cache_bytes=cache_bytes)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
