"""Packing documents into training sequences in their order, with cuts chosen by dynamic programming."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tokens import CACHE_BYTES, ENCODE_CHARS, encoder, read_definition, small_parts

SENTENCE_COST = 1     # padding tokens that a cut between two sentences of a document is worth
MID_COST = 6          # and a cut inside a sentence
MID_STEP = 32         # cuts inside a sentence are tried at every so many tokens
BLOCK_TOKENS = 1 << 19
PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")


def best_cuts(places: list[int], costs: list[int], capacity: int) -> list[int]:
    """The cut places, first and last included, with the least padding plus cut costs.

    best[j] = cost[j] + min over i of best[i] + capacity - (place[j] - place[i]), where window i to j
    holds at most ``capacity`` tokens. The minimum of best[i] + place[i] over a window that only moves
    forward is kept in a monotone queue, so each place enters and leaves it once.
    """
    best, back, queue = [0], [0], deque([(places[0], 0)])
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - capacity:
            queue.popleft()
        low, i = queue[0]
        total = low + capacity - place + costs[j]
        best.append(total)
        back.append(i)
        total += place
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [places[i] for i in reversed(cuts)]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray,
               capacity: int) -> tuple[list[int], list[int]]:
    """Places where a cut is allowed, ascending from 0 to the end, and what each costs."""
    cost = np.full(len(ids) + 1, -1, np.int8)
    cost[::min(MID_STEP, capacity)] = MID_COST
    cost[1:][sentence_end[ids]] = SENTENCE_COST
    cost[doc_ends] = cost[0] = 0
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 1024,
                   cache_bytes: int = CACHE_BYTES, encode_chars: int = ENCODE_CHARS) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens; one row per piece.

    Each document gives its ids and ``end_id``; a null or empty text gives the end id alone, and
    repeated rows are packed as often as they occur. An empty table gives no rows. Sequences keep the order
    of the rows within each partition of the input, so nothing is shuffled. Documents are cut at their
    ends, between sentences or, at a higher cost, inside one. A task plans about half a million tokens
    at a time and takes its last, unfinished sequence over into the next plan. A worker keeps ``cache_bytes`` of words
    after its task too and encodes ``encode_chars`` characters at once: less of both takes less memory and more time.
    """
    definition = read_definition(tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(definition, cache_bytes)
        sentence_end = codes.ending_with((".", "!", "?", "\n"))
        sentence_end = np.pad(sentence_end, (0, max(0, end_id + 1 - len(sentence_end))))
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # doc_id, start of the held part, its ids, tokens of the whole document

        def plan(last: bool) -> pa.RecordBatch:
            nonlocal held, sequence
            ids = np.frombuffer(b"".join(h[2] for h in held), "<u4")
            ends = np.cumsum([len(h[2]) // 4 for h in held])
            cuts = best_cuts(*cut_places(ids, ends, sentence_end, capacity), capacity)
            if not last:
                cuts.pop()
            rows, rest, at, k = [], [], 0, 1
            for (doc_id, start, part, total), stop in zip(held, ends.tolist()):
                first = at
                while at < stop:
                    while k < len(cuts) and cuts[k] <= at:
                        k += 1
                    if k == len(cuts):
                        rest.append((doc_id, start + at - first, part[(at - first) * 4:], total))
                        break
                    to = min(stop, cuts[k])
                    rows.append((doc_id, start + at - first, to - at, zlib.crc32(part[(at - first) * 4:(to - first) * 4]),
                                 total, sequence + k - 1, at - cuts[k - 1]))
                    at = to
                at = stop
            held, sequence = rest, sequence + len(cuts) - 1
            columns = zip(*rows) if rows else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

        size = 0
        for batch in small_parts(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), codes.encode(batch.column(1).to_pylist(), encode_chars)):
                held.append((doc_id, 0, ids + end, len(ids) // 4 + 1))
                size += len(ids) // 4 + 1
                if size >= BLOCK_TOKENS:
                    yield plan(last=False)
                    size = sum(len(h[2]) // 4 for h in held)
        if held:
            yield plan(last=True)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(pieces, PIECE_SCHEMA)
