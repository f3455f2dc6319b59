"""Shards that all hold the corpus's mixture of sources, by proportional interleaving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root


def global_position(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Adds the place of each row, from 0, in a total order over all rows.

    Rows are range-partitioned, sorted and checkpointed, so that their places within the partitions
    and the partitions' sizes (one row each) come from the same data. No task holds more than a range.
    """
    checkpoint_root(rows.sparkSession)
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.col("_place") - F.shiftleft(F.col("_part"), 33)
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, within + F.col("_before")).drop("_place", "_part", "_before"))


def interleaved_shards(docs: DataFrame, shards: int = 24, seed: int = 7) -> DataFrame:
    """Deals all rows into ``shards`` shards of equal count (at most one apart) and equal mixture.

    Rows are shuffled within their source by a seeded hash and get the fractional rank
    (rank + 0.5) / rows of the source. In the order of these ranks every stretch holds each source in
    its share of the corpus; the order is cut into ``shards`` stretches. A source's rows come from one
    global order, so a source with most of the rows is still ranked by many tasks.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law (``rows``), shard, slot (from
    0 within the shard) and grown_shard (null: another shard count deals anew). A null text has no
    bytes, null sources form one source, repeated rows each get a slot, an empty table gives no rows,
    and other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source",
                       (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    shuffled = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(0)), "text_crc32")
    ranked = global_position(rows.withColumn("_hash", shuffled),
                             [F.col(c) for c in ("source", "_hash", "doc_id", "text_crc32", "size")], "_at")
    sources = ranked.groupBy(F.col("source").alias("_source")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    fraction = (F.col("_at") - F.col("_first") + 0.5) / F.col("_rows")
    mixed = (ranked.join(sources, F.col("source").eqNullSafe(F.col("_source")))
             .select("doc_id", "size", "text_crc32", fraction.alias("_fraction"), "_hash", "_at"))
    dealt = global_position(mixed, [F.col(c) for c in ("_fraction", "_hash", "_at")], "_place_of_all")
    total = dealt.agg(F.count("*").alias("_total"))
    shard = F.expr(f"_place_of_all * {int(shards)} div _total")
    first = F.expr(f"(shard * _total + {int(shards) - 1}) div {int(shards)}")
    return (dealt.join(F.broadcast(total)).withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("_place_of_all") - first).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
