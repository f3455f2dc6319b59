"""Near-duplicate documents by a parity-sketch join on the Jaccard similarity of word shingles.

A set of n shingles can reach a similarity of 0.8 only with sets from which it differs in n / 4 shingles
at most. Its shingles are dealt into pieces by their hashes, and each piece is sketched by the parity (XOR) of
its shingles' hashes. Two sets that differ in d shingles differ in d pieces at most, so similar sets share
whole pieces; a set looked up by its first n / 4 + 1 pieces, in an order that is the same for all sets, meets every
similar one. The order puts pieces with rare shingles first, so passages that many documents share bring
no unrelated documents together. The number of pieces depends on the size band, a power of two.

Sets that share a piece are candidates if their bit sketches are as close as their sizes demand of similar sets. Such
pairs connect documents to groups, within which full shingle sets are compared. A passage in many documents thus costs
a comparison of sketches and brings no unrelated texts together, however large the corpus.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.own_rows import without_rows
from quotelake.llm.tokens import small_parts, text_slices
from quotelake.llm.words import mixed, shingle_sets
from quotelake.session import scratch_path

COUNT_BITS = 20         # shingles are counted in 2**20 classes, whatever the corpus's size
COUNT_CHUNKS = 64
SKETCH_BITS = 1024
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 1024
COMPARED_WORDS = 1 << 18
SLICE_CHARS = 1 << 19
SET_SCHEMA = ("doc_id bigint, n_shingles bigint, set_key bigint, sketch array<bigint>, part bigint, chunk int, counts binary")


def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """doc_ids and shingle sets of some documents at a time."""
    for batch in small_parts(batches):
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for part in text_slices(texts, SLICE_CHARS):
            yield ids[part], shingle_sets(texts[part])


def set_key(shingles: np.ndarray) -> int:
    """One number for the whole set, equal for equal sets."""
    return int(mixed(np.bitwise_xor.reduce(shingles, keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of shingles falls on it, as 64-bit values: sets that differ in d shingles differ in
    d bits at most. There are more bits than shingles, after half as many bits for comparing with the next smaller size."""
    size = max(512, 1 << len(shingles).bit_length())
    odd = np.bincount(((shingles >> np.uint64(20)) % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(np.concatenate([odd[:size // 2] ^ odd[size // 2:], odd]).astype(bool)).view(np.int64)


def describe_sets(texts: DataFrame, path: str) -> None:
    """Writes each document's set size, key and sketch, and each task's counts of shingles by class."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        names = ["doc_id", "n_shingles", "set_key", "sketch", "part", "chunk", "counts"]
        for ids, sets in sets_of(batches):
            if any(map(len, sets)):
                counts += np.bincount(np.concatenate(sets) >> np.uint64(64 - COUNT_BITS), minlength=len(counts))
            nothing = [None] * len(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64()),
                pa.array(map(sketch, sets), pa.list_(pa.int64())), pa.array(nothing, pa.int64()), pa.array(nothing, pa.int32()), pa.array(nothing, pa.binary())], names=names)
        nothing = [None] * COUNT_CHUNKS
        yield pa.RecordBatch.from_arrays([
            *[pa.array(nothing, pa.int64())] * 3, pa.array(nothing, pa.list_(pa.int64())), pa.array([TaskContext.get().partitionId()] * COUNT_CHUNKS, pa.int64()),
            pa.array(range(COUNT_CHUNKS), pa.int32()),
            pa.array([zlib.compress(c.tobytes(), 1) for c in np.split(counts, COUNT_CHUNKS)], pa.binary())], names=names)

    texts.mapInArrow(describe, SET_SCHEMA).withColumn("is_count", F.col("chunk").isNotNull()).write.partitionBy("is_count").parquet(path)


def shingle_counts(tables: DataFrame) -> np.ndarray:
    """The tasks' count tables summed, 64 at a time, into one table of fixed size."""

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(c), np.int64) for c in rows.counts)
        return pd.DataFrame({"part": rows.part[:1] // 64, "chunk": rows.chunk[:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    parts = (tables.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        tables = tables.groupBy("chunk", F.expr("part div 64").alias("_by")).applyInPandas(summed, "part bigint, chunk int, counts binary")
        parts = -(-parts // 64)
    chunks = {r.chunk: np.frombuffer(zlib.decompress(r.counts), np.int64) for r in tables.collect()}
    return np.concatenate([chunks[i] for i in range(COUNT_CHUNKS)]) if chunks else np.zeros(1 << COUNT_BITS, np.int64)


def bands(n: int) -> list[int]:
    """The size bands in which a set of n shingles can meet similar ones: its own, and the one below if
    a set there can be large enough."""
    band = n.bit_length() - 1
    return [band, band - 1] if band and 4 * n <= 5 * ((1 << band) - 1) else [band]


def piece_signatures(shingles: np.ndarray, commonness: np.ndarray) -> np.ndarray:
    """The pieces by which a set is looked up, as 64-bit values."""
    n, found = len(shingles), []
    common = commonness[shingles >> np.uint64(64 - COUNT_BITS)]
    for band in bands(n):
        pieces = 1 << (band if band >= 5 else band + 4)
        piece = shingles & np.uint64(pieces - 1)
        order = np.argsort(piece, kind="stable")
        starts = np.flatnonzero(np.diff(piece[order].astype(np.int64), prepend=-1))
        parity = np.bitwise_xor.reduceat(shingles[order], starts)
        rarest = np.minimum.reduceat(common[order], starts)
        number = piece[order][starts]
        wanted = n // 4 + 1
        first = np.lexsort((number, parity, rarest))[:wanted]
        number, parity = number[first], parity[first]
        if len(first) < wanted:  # empty pieces can match too; they come last in the order
            empty = np.setdiff1d(np.arange(pieces, dtype=np.uint64), number)[:wanted - len(first)]
            number, parity = np.concatenate([number, empty]), np.concatenate([parity, np.zeros(len(empty), np.uint64)])
        found.append(mixed(parity ^ mixed(number + np.uint64(band << 40) + np.uint64(1))))
    return np.concatenate(found)


def shared_pieces(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """piece and key for all sets that share a piece with another one. Pieces shared by the same sets count as one."""
    commonness = np.round(np.log2(counts + 1.0) * 1024).astype(np.uint16)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets count once per task
        for _, sets in sets_of(batches):
            keys, values = [], []
            for s in sets:
                if len(s) and (key := set_key(s)) not in seen:
                    seen.add(key)
                    values.append(piece_signatures(s, commonness))
                    keys.append(np.full(len(values[-1]), key, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(keys))],
                                                 names=["piece", "key"])

    rows = texts.mapInArrow(signatures, "piece bigint, key bigint")
    rows.createOrReplaceTempView("_pieces")
    shared = rows.sparkSession.sql("""
        SELECT DISTINCT xxhash64(low, high, n, mix) AS piece, key FROM (
            SELECT key, min(key) OVER w AS low, max(key) OVER w AS high, count(*) OVER w AS n, bit_xor(xxhash64(key)) OVER w AS mix
            FROM _pieces WINDOW w AS (PARTITION BY piece))
        WHERE low <> high""")
    rows.sparkSession.catalog.dropTempView("_pieces")
    return shared


def near(a: str, b: str) -> Column:
    """Whether two sets (structs of n_shingles and sketch) can be similar by their sizes and sketches."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = F.expr(f"""aggregate(zip_with(
        slice({a}.sketch, if(size({a}.sketch) > size({b}.sketch), 0, size({a}.sketch) div 3) + 1, 2 * least(size({a}.sketch), size({b}.sketch)) div 3),
        slice({b}.sketch, if(size({b}.sketch) > size({a}.sketch), 0, size({b}.sketch) div 3) + 1, 2 * least(size({a}.sketch), size({b}.sketch)) div 3),
        (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)""")
    return (5 * F.least(n, m) >= 4 * F.greatest(n, m)) & (9 * differ <= n + m)


def links_apart(roots: np.ndarray, loose: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links between roots that connect whatever near pairs connect among the sets of one piece. One set of each pair is
    loose. Sets of two blocks are compared between the blocks only."""
    group, links, across = np.unique(roots, return_inverse=True)[1], [], blocks.min() < blocks.max()
    widths = np.fromiter(map(len, sketches), np.int64, len(sketches))
    found = np.unique(widths).tolist()

    def bits(places: np.ndarray, width: int, other: int) -> np.ndarray:
        """Sketches in the form in which they are compared with those of the other width: the first third is for smaller ones."""
        rows = np.stack(sketches[places]).view(np.uint64)
        return rows[:, :width // 3] if width > other else rows[:, width // 3:]

    for width, other in ((w, v) for w in found for v in found if w <= 2 * v and v <= 2 * w):
        rows, columns = np.flatnonzero(loose & (widths == width)), np.flatnonzero(widths == other)
        if not len(rows):
            continue
        own, others, m = bits(rows, width, other), bits(columns, other, width), sizes[columns]
        step = max(1, COMPARED_WORDS // others.size)
        for start in range(0, len(rows), step):
            part = rows[start:start + step]
            n = sizes[part, None]
            differ = np.bitwise_count(own[start:start + step, None] ^ others).sum(axis=2, dtype=np.int64)
            near = (group[part, None] != group[columns]) & (9 * differ <= n + m) & (5 * np.minimum(n, m) >= 4 * np.maximum(n, m))
            if across:
                near &= blocks[part, None] != blocks[columns]
            i, j = np.nonzero(near)
            i, j = part[i], columns[j]
            while len(i):
                links.append((int(roots[i[0]]), int(roots[j[0]])))
                group[group == group[i[0]]] = group[j[0]]
                still = group[i] != group[j]
                i, j = i[still], j[still]
    return links


def compare_apart(rooted: DataFrame) -> DataFrame:
    """Links (a, b) between the roots of each piece's sets (piece, blocks, block, root, loose, n_shingles, sketch). Each pair of a
    piece's blocks is compared for itself, so a task holds two blocks at most."""
    order = ["piece", "low", "high"]
    rows = (rooted.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("piece", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
                    "block", "root", "loose", "n_shingles", "sketch"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # rows of a group that the next batch may go on with
        for batch in itertools.chain(batches, [None]):
            held += [] if batch is None else [pa.Table.from_batches([batch])]
            if not held:
                return
            rows, links = pa.concat_tables(held).combine_chunks(), []
            names = np.stack([rows[c].to_numpy() for c in order])
            ends = (np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1).tolist()
            if batch is None and len(rows):
                ends.append(len(rows))
            columns = [rows[c].to_numpy() for c in ("root", "loose", "n_shingles", "sketch", "block")]
            for start, end in zip([0, *ends], ends):
                links += links_apart(*(c[start:end] for c in columns))
            held = [rows.slice(ends[-1] if ends else 0)]
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "a bigint, b bigint")


def candidate_groups(sharing: DataFrame, sketches: DataFrame, path: str) -> DataFrame:
    """node (a set's key) and root for all sets connected by pairs that share a piece and have near sketches, from the sets
    of each piece (piece, key), which are stored under ``path``, and each set's key, n_shingles and sketch.

    Each set is first compared with the first one of each of its pieces, which connects most near copies. Only sets
    of one piece that are still apart are then compared with each other. Near copies that differ widely can be near in
    very many pairs, so these comparisons return the links that connect them, not the pairs. A pair usually shares many
    pieces, so pieces are matched by keys alone, and sketches, which are many times larger, join the distinct pairs.
    """
    sharing.select("piece", "key").write.parquet(path)
    members = sharing.sparkSession.read.schema("piece bigint, key bigint").parquet(path)
    sketch_of = sketches.select("key", F.struct("n_shingles", "sketch").alias("own"))
    piece = Window.partitionBy("piece")
    firsts = members.select("key", F.min("key").over(piece).alias("first")).filter("key <> first").distinct()
    stars = connected_components(
        firsts.join(sketch_of, "key").join(sketch_of.select(F.col("key").alias("first"), F.col("own").alias("other")), "first")
        .filter(near("own", "other")).select(F.col("key").alias("a"), F.col("first").alias("b")))
    rooted = (members.join(stars, F.col("key") == F.col("node"), "left").select("piece", "key", F.coalesce("root", "key").alias("root"))
              .withColumn("_apart", F.min("root").over(piece) < F.max("root").over(piece)).filter("_apart")
              .withColumn("_size", F.count("*").over(Window.partitionBy("piece", "root")))
              .withColumn("loose", F.col("root") != F.max(F.struct("_size", "root")).over(piece)["root"])
              .withColumn("blocks", F.ceil(F.count("*").over(piece) / BLOCK_SETS).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
              .join(sketches.select("key", "n_shingles", "sketch"), "key"))
    return connected_components(stars.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(compare_apart(rooted)))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 80 * (len(a) + len(b) - shared)


def linked_pairs(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by similar pairs: of the documents of one block, or
    between those of two. Pairs that are connected already aren't compared."""
    sizes = np.array([len(s) for s in sets])
    signs = np.empty((len(sets), SKETCH_BITS), np.float32)
    for sign, s in zip(signs, sets):
        sign[:] = 1 - 2 * (np.bincount(((s >> np.uint64(20)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1)
    group, links, across = np.arange(len(sets)), [], len(set(blocks.tolist())) > 1
    for start in range(0, len(sets), 512):
        rows = slice(start, start + 512)
        differ = (SKETCH_BITS - signs[rows] @ signs.T) / 2
        near = 9 * differ <= sizes[rows, None] + sizes
        near &= 5 * np.minimum(sizes[rows, None], sizes) >= 4 * np.maximum(sizes[rows, None], sizes)
        if across:
            near &= blocks[rows, None] != blocks
        for i, row in enumerate(near, start):
            for j in np.flatnonzero(row[:i]).tolist():
                if group[i] != group[j] and similar(sets[i], sets[j]):
                    group[group == group[i]] = group[j]
                    links.append((int(ids[i]), int(ids[j])))
    return links


def compare_groups(members: DataFrame) -> DataFrame:
    """Links (a, b) within each root's members (doc_id, text, n_shingles). A group is split into blocks
    of bounded size, and each pair of blocks is a task's work of its own."""
    weight = F.col("n_shingles") + 64
    blocks = members.groupBy("root").agg(F.ceil(F.sum(weight) / BLOCK_SHINGLES).cast("int").alias("_blocks"))
    rows = members.join(blocks, "root").withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    rows = rows.select("root", "doc_id", "text", F.col("_block").alias("block"),
                       F.least("_block", "_other").alias("low"), F.greatest("_block", "_other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.text.tolist()
        sets = [s for part in text_slices(texts, SLICE_CHARS) for s in shingle_sets(texts[part])]
        links = linked_pairs(group.doc_id.to_numpy(), group.block.to_numpy(), sets)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.groupBy("root", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def similar_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links, itself included).

    Two documents link when 100 * shared shingles >= 80 * shingles of either. Texts with fewer than
    five words have all their words as one shingle; null and empty texts have none and link with nothing.
    Rows that repeat a text link with each other; a row with a null doc_id is described but gives no
    component its name. An empty table gives no rows; other columns are not read.
    """
    spark: SparkSession = docs.sparkSession
    path = scratch_path(spark, "parity-join")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    describe_sets(texts, path)
    stored = spark.read.schema(f"{SET_SCHEMA}, is_count boolean").parquet(path)
    sets = stored.filter("not is_count").select("doc_id", "n_shingles", "set_key")
    shared = shared_pieces(texts, shingle_counts(stored.filter("is_count").select("part", "chunk", "counts")))

    equal = ["n_shingles", "set_key"]
    firsts = sets.filter("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("_copies"))
    known = firsts.filter("first_id is not null")
    sketches = (stored.filter("not is_count and n_shingles > 0").select(F.col("set_key").alias("key"), "n_shingles", "sketch")
                .dropDuplicates(["key"]))
    groups = candidate_groups(shared, sketches, scratch_path(spark, "shared-pieces"))
    members = known.join(groups, F.col("set_key") == F.col("node")).select(
        F.col("first_id").alias("doc_id"), "n_shingles", F.min("first_id").over(Window.partitionBy("root")).alias("root"))
    # Stored, so that their size is known: where they are few, they go to the texts, and no text is shuffled to find them.
    path = scratch_path(spark, "group-members")
    members.write.parquet(path)
    links = compare_groups(texts.join(spark.read.schema("doc_id bigint, n_shingles bigint, root bigint").parquet(path), "doc_id"))
    roots = connected_components(links)
    named = (firsts.join(roots, F.col("first_id") == F.col("node"), "left").filter("_copies > 1 or root is not null")
             .select(*equal, F.coalesce("root", "first_id").alias("_component")))
    return sets.join(named, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, with only the first document of each component."""
    return without_rows(docs, lambda rows: similar_components(rows).filter("component_id <> doc_id"), F.asc_nulls_last)
