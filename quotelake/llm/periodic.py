"""Periodic runs of words: stretches that repeat a pattern at least twice, and texts without the repeats.

A stretch has period q where every word equals the one q places earlier. Seen as a table of all pairs of words, that
is a stretch of matches on the diagonal of lag q. The words are read once, in order: the earlier occurrences of
a word lengthen the matches on their diagonals, and a diagonal that ends is a run if its match was long enough.

Only few diagonals are kept. A run of period q matches for q words at least, so a diagonal is opened where a whole gram
of words occurs again, grams of k words serving the lags from k to 2k. Grams are compared for many texts at once; most
texts repeat none nearby and are done with that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tokens import text_slices
from quotelake.llm.words import mixed

GRAM = 6            # a run of 12 words matches for 6 at least, whatever its period
SHORTEST = 2 * GRAM
SLICE_CHARS = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def followed(first: np.ndarray, second: np.ndarray, distance: int) -> np.ndarray:
    """A hash of each value of ``first``, ``distance`` places earlier, with that of ``second``."""
    shifted = np.concatenate([first[:distance], first[:-distance]])
    return mixed(shifted * np.uint64(0x9E3779B97F4A7C15) + second)


def near_repeats(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each gram size k: places where a gram ends that occurs again less than 2k words away in its text, ascending,
    and the grams' hashes. ``sizes`` counts the words of each text."""
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    own, place, size = mixed(text.astype(np.uint64) + np.uint64(1)), np.arange(len(words)) - np.repeat(ends - sizes, sizes), sizes[text]
    half = followed(followed(words, words, 1), words, 1)
    half[:2] = 0
    grams, k = followed(half, half, GRAM // 2), GRAM
    open_ = np.flatnonzero((place >= k - 1) & (size >= SHORTEST))
    while len(open_):
        keys = grams[open_] ^ own[open_]
        order = np.argsort(keys, kind="stable")
        at, keys = open_[order], keys[order]
        same = keys[1:] == keys[:-1]
        near = same & (np.diff(at) < 2 * k)
        close = np.zeros(len(at), bool)
        close[1:] |= near
        close[:-1] |= near
        chosen = np.sort(at[close])
        if len(chosen):
            yield k, chosen, grams[chosen]
        again = np.zeros(len(words) + k, bool)  # the part behind the end stands for places before the start
        again[at[1:][same]] = again[at[:-1][same]] = True
        open_ = np.flatnonzero(again[:len(words)] & again[np.arange(len(words)) - k] & (place >= 2 * k - 1) & (size >= 4 * k))
        grams, k = followed(grams, grams, k), 2 * k


class RunFinder:
    """Collects the runs of one text from its words and, for growing k, the places of near repeats."""

    def __init__(self, words: Sequence[int]):
        self.words = words
        self.periods: dict[tuple[int, int], int] = {}            # by first and last word; the smallest period
        self._starting: dict[int, list[tuple[int, int]]] = {}    # period and last word of the runs found, by first word

    def _close(self, lag: int, matched: int, last: int) -> None:
        if matched >= max(lag, SHORTEST - lag):
            first = last - matched - lag + 1
            if lag < self.periods.get((first, last), lag + 1):
                self.periods[first, last] = lag
                self._starting.setdefault(first, []).append((lag, last))

    def _repeats_run(self, first: int, lag: int, last: int) -> bool:
        """Whether a diagonal only follows a run of which its lag is a multiple."""
        return any(lag > q and lag % q == 0 and last <= end for q, end in self._starting.get(first, ()))

    def read(self, k: int, places: Sequence[int], grams: Sequence[int]) -> None:
        words, lowest, limit = self.words, (1 if k == GRAM else k), 2 * k
        matches: dict[int, int] = {}                             # words matched so far, by lag
        seen: dict[int, dict[int | None, list[int]]] = {}        # places of each gram, by the word before it
        last = -1
        for at, gram in zip(places, grams):
            if matches:
                word, here = words[at], at == last + 1
                for lag in list(matches):
                    if here and words[at - lag] == word:
                        matches[lag] += 1
                    else:
                        self._close(lag, matches.pop(lag), last)
            before = words[at - k] if at >= k else None
            earlier = seen.setdefault(gram, {})
            for other, ends in earlier.items():
                if other != before:                              # else the diagonal began further left
                    for end in reversed(ends):
                        if at - end >= limit:
                            break
                        if at - end >= lowest and not self._repeats_run(end - k + 1, at - end, at):
                            matches[at - end] = k
            earlier.setdefault(before, []).append(at)
            last = at
        for lag, matched in matches.items():
            self._close(lag, matched, last)

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) by start, then period."""
        return sorted((first, last - first + 1, period) for (first, last), period in self.periods.items())


def periodic_runs(texts: Sequence[Sequence[bytes]]) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text, given as words, that has any."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.fromiter((hash(w) for t in texts for w in t), np.int64, int(sizes.sum())).view(np.uint64)
    ends, finders = np.cumsum(sizes), {}
    for k, places, grams in near_repeats(words, sizes):
        text = np.searchsorted(ends, places, side="right")
        cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1))
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            i = int(text[a])
            start = int(ends[i] - sizes[i])
            if i not in finders:
                finders[i] = RunFinder(words[start:int(ends[i])].tolist())
            finders[i].read(k, (places[a:b] - start).tolist(), grams[a:b].tolist())
    return {i: finder.runs() for i, finder in finders.items() if finder.periods}


def kept_words(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run contains after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:max(at, start)]
        at = max(at, end)
    return [*kept, *words[at:]]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and smallest period in words, by start and period) and ``text`` with each run
    cut down to its first period and single spaces between words, for every row of ``docs``.

    A run has 12 words and two periods at least. Words are separated by ASCII white space and compared as they
    are. A null or empty text has no runs and an empty text; repeated rows are read each, an empty table gives no
    rows, and other columns are not read. Whole texts are read, at a cost that grows with their length.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts, SLICE_CHARS):
                words = [t.encode().split() for t in texts[part]]
                found = periodic_runs(words)
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in found.get(i, ())] for i in range(len(words))]
                rest = [b" ".join(kept_words(w, found[i]) if i in found else w).decode() for i, w in enumerate(words)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.start, part.stop - part.start),
                    pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                    pa.array(rest, pa.string())], names=["doc_id", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(collapsed, f"doc_id bigint, runs {RUNS}, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """How many runs each document has, its longest one, and hashes of all runs and of the collapsed text."""

    def sha256(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = collapsed.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                            sha256(listed).alias("runs_sha256"), sha256(F.col("text")).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return rows.select("doc_id", "n_runs", (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(length * 1000 / period).cast("bigint").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
