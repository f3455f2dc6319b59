"""Row-frame windows over a key's ordered history, however much of the table one key holds.

A plain ``Window.partitionBy(key)`` sorts a key's whole history in one task, so a symbol with a third of all rows
holds up the stage. Here every history is cut into blocks of about one shuffle partition's share of the table. A block
also reads the rows just before it that its lags and frames look back to; they are dropped afterwards. Small keys
make one block, and cut or not, the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

LOWEST, HIGHEST = -(1 << 62), 1 << 62   # outside all chunk numbers
MIN_BLOCK = 8                           # a block holds at least this many times the rows that it looks back to


def hours(column: str) -> Column:
    """The number of the UTC hour that holds a timestamp."""
    return F.floor(F.unix_micros(column) / F.lit(3_600_000_000))


def key_blocks(rows: DataFrame, halo: int) -> DataFrame:
    """The blocks of each ``_owner`` whose rows are worth cutting, from its rows' ``_chunk`` numbers.

    A block covers the chunks from ``_since`` up to ``_until`` and reads from chunk ``_start`` on, before which its
    owner has ``_before`` rows. With p shuffle partitions there are at most 2 p blocks.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy("_owner", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    share = F.greatest(F.ceil(sizes.agg(F.sum("_n")).scalar() / partitions), F.lit(MIN_BLOCK * halo))
    by_chunk = Window.partitionBy("_owner").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = sizes.select("_owner", "_chunk", F.coalesce(F.sum("_n").over(by_chunk), F.lit(0)).alias("_rows"))
    # The last chunk that begins at least ``halo`` rows earlier; without one, the block reads from the first row.
    far_enough = Window.partitionBy("_owner").orderBy("_rows").rangeBetween(Window.unboundedPreceding, -halo)
    chunks = chunks.select("_owner", "_chunk", F.coalesce(F.max("_chunk").over(far_enough), F.lit(LOWEST)).alias("_start"),
                           F.coalesce(F.max("_rows").over(far_enough), F.lit(0)).alias("_before"),
                           F.floor(F.col("_rows") / share).alias("_block"))
    blocks = chunks.groupBy("_owner", "_block").agg(
        F.min("_chunk").alias("_since"), F.min("_start").alias("_start"), F.min("_before").alias("_before"))
    following = F.lead("_since").over(Window.partitionBy("_owner").orderBy("_since"))
    blocks = blocks.withColumns({"_until": F.coalesce(following, F.lit(HIGHEST)),
                                 "_count": F.count(F.lit(1)).over(Window.partitionBy("_owner"))})
    return blocks.filter("_count > 1").select("_owner", "_since", "_until", "_start", "_before")


def over_rows(df: DataFrame, key: str, order: Sequence[str], columns: Callable[[WindowSpec], list[Column]], halo: int,
              chunk: Column | None = None, place: str | None = None) -> DataFrame:
    """Adds ``columns(w)`` computed over ``w = Window.partitionBy(key).orderBy(*order)``.

    ``columns`` may only look back (lags, frames ending at the current row) by at most ``halo`` rows. ``place`` names
    a column for each row's number in its key's order, from 1; of rows that tie on the order it tells which the other
    columns took to come first. ``chunk`` is a whole number that never falls along ``order``, at whose changes a
    history may be cut (default: the hour of the first order column).
    """
    chunk = F.coalesce((hours(order[0]) if chunk is None else chunk).cast("bigint"), F.lit(LOWEST))
    blocks = key_blocks(df.select(F.col(key).alias("_owner"), chunk.alias("_chunk")), halo)
    # A row meets its own block and those that look back to it; a row of an uncut key meets none and stays once.
    reads = (F.col(key) == F.col("_owner")) & (F.col("_start") <= F.col("_chunk")) & (F.col("_chunk") < F.col("_until"))
    rows = df.withColumn("_chunk", chunk).join(F.broadcast(blocks), reads, "left")
    w = Window.partitionBy(key, "_since").orderBy(*order)
    number = [(F.coalesce("_before", F.lit(0)) + F.row_number().over(w)).alias(place)] if place else []
    out = rows.select(*df.columns, "_chunk", "_since", *columns(w), *number)
    return out.filter(F.col("_since").isNull() | (F.col("_chunk") >= F.col("_since"))).drop("_chunk", "_since")
