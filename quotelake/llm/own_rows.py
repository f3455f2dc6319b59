"""Dropping rows from a table of documents whose doc_ids may be missing or repeated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import scratch_path


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as it takes not to be a column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without_rows(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame], by_id: Callable[[str], Column]) -> DataFrame:
    """``docs`` with all its columns, without the rows whose doc_id is in the table that ``dropped`` returns.

    Where a doc_id is null or repeated it doesn't tell rows apart. All rows are then numbered in the
    order ``by_id`` gives doc_ids, stored, and dropped by their numbers.
    """
    row, gone_id = unused_name(docs, "row"), unused_name(docs, "dropped")
    counts = docs.select("doc_id").groupBy("doc_id").agg(F.count("*").alias("_rows"))
    if counts.filter("doc_id is null or _rows > 1").isEmpty():
        rows, own = docs, F.col("doc_id")
    else:
        path, order = scratch_path(docs.sparkSession, "own-rows"), [by_id("doc_id"), F.xxhash64("text")]
        # Range partitions are in order, and so are the numbers.
        (docs.repartitionByRange(*order).sortWithinPartitions(*order)
         .withColumn(row, F.monotonically_increasing_id()).write.parquet(path))
        rows, own = docs.sparkSession.read.parquet(path), F.col(row)
    gone = dropped(rows.select(own.alias("doc_id"), "text")).select(F.col("doc_id").alias(gone_id))
    return rows.join(gone, own == F.col(gone_id), "left_anti").select(*docs.columns)
