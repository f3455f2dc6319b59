"""Ticker mentions over sliding 24-hour windows of post creation time, refreshed every 6 hours,
from post listings and comment threads arriving as file streams.

Posts are refetched and sometimes edited. One stream keeps each post's latest text as its state and stores the post's
mentions anew whenever that changes; the newest stored version of a post replaces the older ones, so an edit takes
the old text's mentions back. A second stream keeps each comment once and stores its mentions by post. The window
counts follow from both stores: comments are placed at their post's time, whichever of the two came first.

State lies on disk and never expires, so nothing is dropped as late. Each micro-batch is written under ``batch_id=``
and overwritten when it is replayed, so a restart neither loses nor doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake import schemas
from quotelake.operators import mentions as mn
from quotelake.session import DISK_STATE, prepare, sql_conf
from quotelake.sources.files import read_or_empty

WINDOW, SLIDE = "24 hours", "6 hours"
POST = ["community", "post_id"]
TEXTS = "community string, post_id string, created_at timestamp, text string"
TIMES = "community string, post_id string, created_at timestamp, batch_id bigint"
COUNTS = "community string, post_id string, ticker string, mentions bigint, batch_id bigint"


def latest_posts(listings: DataFrame) -> DataFrame:
    """Each post's creation time and text from the latest listing that holds it; works on streams too."""
    kids = mn.listing_children(listings).withColumn("text", mn.post_text())
    latest = kids.groupBy(*POST).agg(F.max_by(F.struct("created_at", "text"), F.struct("fetched_at", "listing_id")).alias("p"))
    return latest.select(*POST, "p.created_at", "p.text")


def new_comments(threads: DataFrame, limit: int) -> DataFrame:
    kids = mn.thread_children(threads, limit).filter(F.col("comment_id").isNotNull())
    return kids.select(*POST, "comment_id", F.col("body").alias("text")).dropDuplicates([*POST, "comment_id"])


def _store_batch(texts: DataFrame, exclude: DataFrame, out: str, kind: str, batch_id: int) -> DataFrame:
    """Stores a batch's texts, then their mentions by post from there: the stream's state is read once."""
    texts.write.mode("overwrite").parquet(f"{out}/{kind}_texts/batch_id={batch_id}")
    stored = exclude.sparkSession.read.schema(TEXTS).parquet(f"{out}/{kind}_texts/batch_id={batch_id}")
    found = mn.text_mentions(stored.select(*POST, "text"), POST, exclude).groupBy(*POST, "ticker").agg(F.sum("mentions").alias("mentions"))
    found.write.mode("overwrite").parquet(f"{out}/{kind}_counts/batch_id={batch_id}")
    return stored


def start_mention_stream(spark: SparkSession, listings: str, threads: str, exclude: DataFrame, out: str,
                         checkpoint: str, available_now: bool = True, comments_per_post: int = 20) -> list[StreamingQuery]:
    """Starts both streams over folders of listings and threads; ``read_window_counts`` reads what they store."""
    prepare(spark)

    def store_posts(batch: DataFrame, batch_id: int) -> None:
        stored = _store_batch(batch, exclude, out, "post", batch_id)
        # Written last: a version counts once its time is there.
        stored.select(*POST, "created_at").write.mode("overwrite").parquet(f"{out}/posts/batch_id={batch_id}")

    def store_comments(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch.select(*POST, "text"), exclude, out, "comment", batch_id)

    posts = latest_posts(spark.readStream.schema(schemas.POST_LISTING).parquet(listings))
    comments = new_comments(spark.readStream.schema(schemas.COMMENT_THREAD).parquet(threads), comments_per_post)
    queries = []
    with sql_conf(spark, DISK_STATE):
        for rows, mode, store, name in ((posts, "update", store_posts, "posts"), (comments, "append", store_comments, "comments")):
            writer = rows.writeStream.outputMode(mode).foreachBatch(store).option("checkpointLocation", f"{checkpoint}/{name}")
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=SLIDE)
            queries.append(writer.start())
    return queries


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Mentions per sliding window, community and ticker over everything stored so far."""
    posts = read_or_empty(spark, "parquet", f"{out}/posts", TIMES).groupBy(*POST).agg(
        F.max_by(F.struct("created_at", "batch_id"), "batch_id").alias("p")).select(*POST, "p.created_at", "p.batch_id")
    own = read_or_empty(spark, "parquet", f"{out}/post_counts", COUNTS).join(posts, [*POST, "batch_id"])
    comments = read_or_empty(spark, "parquet", f"{out}/comment_counts", COUNTS).drop("batch_id").join(posts.drop("batch_id"), POST)
    columns = ["community", "created_at", "ticker", "mentions"]
    rows = own.select(*columns).unionByName(comments.select(*columns))
    windows = rows.select(F.window("created_at", WINDOW, SLIDE).alias("w"), "community", "ticker", "mentions")
    return windows.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "community", "ticker").agg(
        F.sum("mentions").alias("mentions"))
