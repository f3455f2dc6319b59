"""Plan-shape helpers shared by the operators: checked broadcasts, latest-value filters and
dense sequence numbers that do not route a whole group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import checkpoint_root

# Largest row count a side may have to be broadcast after a size check.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcasts ``df`` only when a count proves it holds at most ``max_rows`` rows; otherwise the
    join falls back to the planner's shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def on_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its maximum over the whole frame (a scalar subquery as a
    semi join against a one-row aggregate, so the broadcast side is bounded by construction)."""
    top = df.agg(F.max(column).alias(column))
    return df.join(F.broadcast(top), on=column, how="left_semi")


def sequence_number(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                    name: str = "seq", start: int = 1, few_groups: bool = True) -> DataFrame:
    """Adds ``name`` = start, start + 1, ... in ``order`` within each ``group``.

    The rows are range-partitioned on (group, order) and sorted inside each partition, so a large
    group spreads over many tasks. Each partition's row counts give its offset (a table with one
    row per group and partition), and the number is offset + place inside the partition.
    The offset table has at most (groups + partitions) rows; with ``few_groups`` it is broadcast
    directly, otherwise it is joined by the planner.
    """
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The counts and the rows must see the same partitioning, so the tagged rows are checkpointed
    # (written to the shared checkpoint folder) before both are derived from them.
    checkpoint_root(df.sparkSession)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_pid", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets) if few_groups else offsets, on=[*group, "_pid"])
    out = out.withColumn(name, (F.col("_off") + F.col("_idx") - F.col("_first") + F.lit(start)).cast("bigint"))
    return out.drop("_mid", "_pid", "_idx", "_off", "_first")
