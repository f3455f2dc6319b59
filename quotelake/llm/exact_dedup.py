"""Exact de-duplication of documents as a stateful stream whose state never expires."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.own_rows import without_rows
from quotelake.session import DISK_STATE, scratch_path, sql_conf


def folded(text: Column) -> Column:
    """The text with A to Z in lower case; null counts as empty. ``lower`` does just that where all
    characters are ASCII, and is much faster than ``translate``."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


class DedupStore:
    """Documents seen so far, in a shared folder: arrivals, the stream's state and the groups it found.

    ``add`` appends documents and runs the stream over what is new. Its state keeps one row per digest
    on disk: the largest doc_id, which identifies the document that stays and locates its content in
    the input, and the number of documents. A stopped run goes on from the last finished batch.
    """

    def __init__(self, spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256):
        self.spark, self.path, self._digest = spark, path, digest

    def add(self, docs: DataFrame) -> None:
        (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), self._digest(folded(F.col("text"))).alias("digest"))
         .write.mode("append").parquet(f"{self.path}/arrivals"))
        arrivals = self.spark.readStream.schema("doc_id bigint, digest string").parquet(f"{self.path}/arrivals")
        groups = arrivals.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

        def store(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.path}/groups/batch={batch}")

        with sql_conf(self.spark, DISK_STATE):
            (groups.writeStream.outputMode("update").option("checkpointLocation", f"{self.path}/state")
             .trigger(availableNow=True).foreachBatch(store).start().awaitTermination())

    def arrivals(self) -> DataFrame:
        return self.spark.read.schema("doc_id bigint, digest string").parquet(f"{self.path}/arrivals")

    def groups(self) -> DataFrame:
        """Each digest's newest state: both values only ever grow."""
        schema = "digest string, keep_id bigint, group_size bigint, batch int"
        return (self.spark.read.schema(schema).parquet(f"{self.path}/groups")
                .groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")))


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and digest.

    Texts are equal when they are identical after lower-casing A to Z; null counts as empty. Of equal
    texts the one with the largest doc_id stays, a null doc_id being the smallest. Rows that repeat a
    doc_id and text are all reported as kept or not together. An empty table gives no rows.

    A digest met again is only a hint: the full texts of such documents are compared, by the smallest
    and largest text of each digest, which Spark combines before the shuffle however many copies there are.
    Documents that share a digest but not their text are grouped by the text itself.
    """
    spark = docs.sparkSession
    store = DedupStore(spark, scratch_path(spark, "exact-dedup"), digest)
    store.add(docs)
    arrivals, groups = store.arrivals(), store.groups()
    repeated = groups.filter("group_size > 1")
    hits = arrivals.join(repeated.select("digest"), "digest").filter("doc_id is not null").distinct()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), folded(F.col("text")).alias("text")).join(hits, "doc_id")
    clashes = (texts.filter(digest(F.col("text")) == F.col("digest")).groupBy("digest")
               .agg(F.min("text").alias("low"), F.max("text").alias("high")).filter("low <> high").select("digest"))
    clashes.write.parquet(f"{store.path}/clashes")
    clashes = spark.read.schema("digest string").parquet(f"{store.path}/clashes")
    plain = arrivals.join(groups, "digest")
    if clashes.isEmpty():
        found = plain
    else:
        own = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), folded(F.col("text")).alias("text"))
               .withColumn("digest", digest(F.col("text"))).join(clashes, "digest"))
        exact = own.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        found = plain.join(clashes, "digest", "left_anti").unionByName(own.join(exact, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, with one row of each group of equal texts: that with the largest doc_id."""
    return without_rows(docs, lambda rows: exact_groups(rows).filter("not kept"), F.asc_nulls_first)
