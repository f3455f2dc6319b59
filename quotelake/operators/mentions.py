"""Forum posts and comments to ticker mention counts.

Posts come from listing fetches, comments from thread fetches; both are refetched, so posts are
kept once per (community, post_id) from their latest listing and comments only from each post's
latest thread.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.payload import STRICT, is_one_value
from quotelake.functions.text import clean_ticker
from quotelake.functions.tickers import STOP_WORDS, mention_entries
from quotelake.functions.timeparts import epoch_seconds_to_ts
from quotelake.operators.common import small_side
from quotelake.settings import MentionSettings

TEXT_KEYS = ["community", "post_id", "position"]


def listing_children(listings: DataFrame) -> DataFrame:
    """One row per child with an id of every parseable listing: community, post_id, created_at,
    title, selftext, and the fetch it came from. Bad documents give no rows."""
    doc = F.when(is_one_value(F.col("listing")), F.from_json("listing", schemas.LISTING_JSON, STRICT))
    kids = listings.select("listing_id", "community", "fetched_at",
                           F.explode(doc["data"]["children"]).alias("c"))
    d = F.col("c.data")
    return kids.filter(d["id"].isNotNull()).select(
        "listing_id", "community", "fetched_at", d["id"].alias("post_id"),
        epoch_seconds_to_ts(d["created_utc"]).alias("created_at"),
        d["title"].alias("title"), d["selftext"].alias("selftext"))


def post_text() -> F.Column:
    return F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("selftext", F.lit("")))


def parse_posts(listings: DataFrame) -> DataFrame:
    """One row per distinct (community, post_id) from the latest listing holding it (ties: larger
    listing_id). text = title, a space, selftext, with NULL parts as empty text."""
    kids = listing_children(listings)
    latest = kids.groupBy("community", "post_id").agg(F.max_by(
        F.struct("created_at", "title", "selftext"), F.struct("fetched_at", "listing_id")).alias("p"))
    out = latest.select("community", "post_id", "p.created_at", "p.title", "p.selftext")
    return out.withColumn("text", post_text())


def thread_children(threads: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` children of the second listing of each thread document, with position."""
    doc = F.when(is_one_value(F.col("thread")), F.from_json("thread", schemas.THREAD_JSON, STRICT))
    staged = threads.select("community", "post_id", "fetched_at", "thread_id", doc.alias("d"))
    staged = staged.filter(F.size("d") >= 2)
    kids = F.slice(F.get(F.col("d"), 1)["data"]["children"], 1, limit)
    out = staged.select("community", "post_id", "fetched_at", "thread_id", F.posexplode(kids).alias("position", "c"))
    return out.select("community", "post_id", "fetched_at", "thread_id", F.col("position").cast("int"),
                      F.col("c.data.id").alias("comment_id"),
                      F.coalesce(F.col("c.data.body"), F.lit("")).alias("body"))


def parse_comments(threads: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` top-level comments of each post's latest thread (ties: larger thread_id).
    A latest thread that is not a JSON array of two or more listings gives no rows for its post."""
    latest = threads.groupBy("community", "post_id").agg(
        F.max_by(F.struct("thread_id", "fetched_at", "thread"), F.struct("fetched_at", "thread_id")).alias("t"))
    latest = latest.select("community", "post_id", "t.thread_id", "t.fetched_at", "t.thread")
    return thread_children(latest, limit).select("community", "post_id", "position", "comment_id", "body")


def recent_posts(posts: DataFrame, as_of: datetime, hours: int = 24, limit: int = 100) -> DataFrame:
    """Posts created in [as_of - hours, as_of], the newest ``limit`` per community (ties by post_id)."""
    start = as_of - timedelta(hours=hours)
    window = posts.filter(F.col("created_at").between(F.lit(start), F.lit(as_of)))
    w = Window.partitionBy("community").orderBy(F.col("created_at").desc(), F.col("post_id"))
    top = window.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit)
    return top.select("community", "post_id", "created_at", "text")


def comments_of_recent_posts(comments: DataFrame, recent: DataFrame) -> DataFrame:
    """Comments whose post is in ``recent``, carrying the post's creation time."""
    posts = recent.select("community", "post_id", F.col("created_at").alias("post_created_at"))
    # Adaptive execution knows the size of the shuffled posts and broadcasts them where they are small.
    return comments.join(posts, ["community", "post_id"]).select(
        "community", "post_id", "position", "body", "post_created_at")


def exclusions(spark, ignore: DataFrame | None) -> DataFrame:
    """Built-in stop words plus the ignore list, stripped and upper-cased: one column ``ticker``."""
    stop = spark.createDataFrame([(w,) for w in STOP_WORDS], "ticker string")
    if ignore is None:
        return stop
    user = ignore.select(clean_ticker(F.col("symbol")).alias("ticker"))
    return stop.unionByName(user).distinct()


def text_mentions(texts: DataFrame, keys: list[str], exclude: DataFrame) -> DataFrame:
    """Per text (``keys`` plus a ``text`` column): one row per ticker with its mentions."""
    per_text = texts.select(*keys, F.explode(mention_entries(F.col("text"))).alias("m"))
    per_text = per_text.select(*keys, F.col("m.ticker").alias("ticker"), F.col("m.mentions").alias("mentions"))
    return per_text.join(small_side(exclude), "ticker", "left_anti").select(*keys, "ticker", "mentions")


def all_texts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Post texts (position NULL) and comment bodies as (community, post_id, position, text)."""
    p = posts.select("community", "post_id", F.lit(None).cast("int").alias("position"), "text")
    c = comments.select("community", "post_id", "position", F.col("body").alias("text"))
    return p.unionByName(c)


def extract_tickers(posts: DataFrame, comments: DataFrame, exclude: DataFrame) -> DataFrame:
    return text_mentions(all_texts(posts, comments), TEXT_KEYS, exclude)


def mention_counts(recent: DataFrame, recent_comments: DataFrame, exclude: DataFrame) -> DataFrame:
    """Mentions per (community, ticker) over recent posts and their comments."""
    texts = recent.select("community", "text").unionByName(
        recent_comments.select("community", F.col("body").alias("text")))
    per_text = text_mentions(texts, ["community"], exclude)
    return per_text.groupBy("community", "ticker").agg(F.sum("mentions").alias("mentions"))


def scan_counts(posts: DataFrame, comments: DataFrame, exclude: DataFrame, as_of: datetime,
                settings: MentionSettings = MentionSettings()) -> DataFrame:
    recent = recent_posts(posts, as_of, settings.lookback_hours, settings.posts_per_community)
    return mention_counts(recent, comments_of_recent_posts(comments, recent), exclude)


def trending_tickers(counts: DataFrame, min_mentions: int = 2) -> DataFrame:
    """Tickers by mentions summed over communities, at or above the floor, ranked 1, 2, ...
    (mentions descending, then ticker)."""
    totals = counts.groupBy("ticker").agg(F.sum("mentions").alias("mentions"))
    totals = totals.filter(F.col("mentions") >= min_mentions)
    # One row per distinct ticker: bounded by the ticker alphabet (1-5 capitals), not by post volume,
    # so a single ordered window over it stays small however many texts are scanned.
    w = Window.orderBy(F.col("mentions").desc(), F.col("ticker"))
    return totals.select("ticker", "mentions", F.row_number().over(w).alias("rank"))


def top_tickers_per_community(counts: DataFrame, k: int = 50) -> DataFrame:
    w = Window.partitionBy("community").orderBy(F.col("mentions").desc(), F.col("ticker"))
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("community", "ticker", "mentions", "rank")


def snapshot_rows(trending: DataFrame, per_community: DataFrame, top_n: int = 20) -> DataFrame:
    """The trending snapshot in long form: scope 'total', 'top_20' and 'community' rows."""
    total = trending.select(F.lit("total").alias("scope"), F.lit(None).cast("string").alias("community"),
                            "ticker", "mentions", "rank")
    top = total.filter(F.col("rank") <= top_n).withColumn("scope", F.lit("top_20"))
    comm = per_community.select(F.lit("community").alias("scope"), "community", "ticker", "mentions", "rank")
    return total.unionByName(top).unionByName(comm)


def snapshot_documents(rows: DataFrame, by: str = "scan_timestamp") -> DataFrame:
    """Snapshots in long form as one document for each ``by``: total_unique_tickers and maps ordered by rank."""

    def ordered(entries: F.Column) -> F.Column:
        return F.map_from_entries(F.transform(F.array_sort(entries), lambda x: F.struct(x["ticker"], x["mentions"])))

    def entries(scope: str) -> F.Column:
        return F.collect_list(F.when(F.col("scope") == scope, F.struct("rank", "ticker", "mentions")))

    communities = rows.filter(F.col("scope") == "community").groupBy(by, "community").agg(
        ordered(F.collect_list(F.struct("rank", "ticker", "mentions"))).alias("e"))
    communities = communities.groupBy(by).agg(F.map_from_entries(F.collect_list(F.struct("community", "e"))).alias("by_subreddit"))
    main = rows.groupBy(by).agg(F.count_if(F.col("scope") == "total").alias("total_unique_tickers"),
                                ordered(entries("total")).alias("tickers"), ordered(entries("top_20")).alias("top_20"))
    return main.join(communities, by, "left").select(by, "total_unique_tickers", "tickers", "by_subreddit", "top_20")


def snapshot_document(rows: DataFrame, as_of: datetime) -> DataFrame:
    """One scan's snapshot as a document row; a scan without tickers gives empty maps."""
    spark = rows.sparkSession
    at = spark.range(1).select(F.lit(as_of).alias("scan_timestamp"))
    return complete_documents(at, snapshot_documents(rows.withColumn("scan_timestamp", F.lit(as_of))))


def complete_documents(scans: DataFrame, documents: DataFrame) -> DataFrame:
    """A document for every scan, with empty maps where it found nothing."""
    counts = F.create_map().cast("map<string,bigint>")
    return scans.join(documents, "scan_timestamp", "left").select(
        "scan_timestamp", F.coalesce("total_unique_tickers", F.lit(0)).cast("bigint").alias("total_unique_tickers"),
        F.coalesce("tickers", counts).alias("tickers"),
        F.coalesce("by_subreddit", F.create_map().cast("map<string,map<string,bigint>>")).alias("by_subreddit"),
        F.coalesce("top_20", counts).alias("top_20"))


def scheduled_scans(created: F.Column, settings: MentionSettings = MentionSettings()) -> F.Column:
    """The scheduled scan times whose window holds a post created at ``created``."""
    zone, day = settings.scan_zone, F.to_date(F.from_utc_timestamp(created, settings.scan_zone))
    days = settings.lookback_hours // 24 + 2  # a day can have 23 hours
    times = [F.to_utc_timestamp(F.date_add(day, d).cast("timestamp") + F.make_interval(hours=F.lit(h)), zone)
             for d in range(days) for h in settings.scan_hours]
    end = created + F.make_interval(hours=F.lit(settings.lookback_hours))
    return F.filter(F.array(*times), lambda t: (t >= created) & (t <= end))


def mentions_by_post(posts: DataFrame, comments: DataFrame, exclude: DataFrame) -> DataFrame:
    """Mentions per (community, post_id, ticker) over a post's text and its comments."""
    keys = ["community", "post_id"]
    return text_mentions(all_texts(posts, comments).select(*keys, "text"), keys, exclude).groupBy(*keys, "ticker").agg(
        F.sum("mentions").alias("mentions"))


def scan_series(posts: DataFrame, found: DataFrame, settings: MentionSettings = MentionSettings(),
                after: datetime | None = None, until: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The scheduled scans with ``after`` < time <= ``until`` that have a post in their window, and the mentions
    that each counts per (scan_timestamp, community, ticker).

    Each post goes to the few scans whose window holds it, so all scans are counted in one plan.
    ``found`` has each post's mentions.
    """
    rows = posts.select("community", "post_id", "created_at", F.explode(scheduled_scans(F.col("created_at"), settings)).alias("scan_timestamp"))
    if after is not None:
        rows = rows.filter(F.col("scan_timestamp") > F.lit(after))
    if until is not None:
        rows = rows.filter(F.col("scan_timestamp") <= F.lit(until))
    newest = Window.partitionBy("scan_timestamp", "community").orderBy(F.col("created_at").desc(), F.col("post_id"))
    kept = rows.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= settings.posts_per_community)
    counts = kept.select("scan_timestamp", "community", "post_id").join(found, ["community", "post_id"]).groupBy(
        "scan_timestamp", "community", "ticker").agg(F.sum("mentions").alias("mentions"))
    return rows.select("scan_timestamp").distinct(), counts


def series_snapshots(counts: DataFrame, settings: MentionSettings = MentionSettings()) -> DataFrame:
    """Every scan's trending snapshot in long form, as ``snapshot_rows`` gives that of one."""
    totals = counts.groupBy("scan_timestamp", "ticker").agg(F.sum("mentions").alias("mentions"))
    order = [F.col("mentions").desc(), F.col("ticker")]
    ranked = totals.filter(F.col("mentions") >= settings.min_mentions).withColumn(
        "rank", F.row_number().over(Window.partitionBy("scan_timestamp").orderBy(*order)))
    each = counts.withColumn("rank", F.row_number().over(Window.partitionBy("scan_timestamp", "community").orderBy(*order)))
    total = ranked.select("scan_timestamp", F.lit("total").alias("scope"), F.lit(None).cast("string").alias("community"),
                          "ticker", "mentions", "rank")
    return (total.unionByName(total.filter(F.col("rank") <= settings.overall_top).withColumn("scope", F.lit("top_20")))
            .unionByName(each.filter(F.col("rank") <= settings.per_community_top).withColumn("scope", F.lit("community"))))


def comment_texts_by_post(threads: DataFrame, limit: int = 20) -> DataFrame:
    """Distinct comments with an id among the first ``limit`` children of any thread."""
    kids = thread_children(threads, limit).filter(F.col("comment_id").isNotNull())
    return kids.dropDuplicates(["community", "post_id", "comment_id"]).select(
        "community", "post_id", "comment_id", F.col("body").alias("text"))


def window_counts(post_texts: DataFrame, comment_texts: DataFrame, exclude: DataFrame,
                  length: str = "24 hours", slide: str = "6 hours") -> DataFrame:
    """Mentions per sliding window of post creation time, community and ticker. Comments are
    placed at their post's time; comments of unknown posts are not counted."""
    posts = post_texts.select("community", "post_id", "created_at", "text")
    comments = comment_texts.join(posts.select("community", "post_id", "created_at"), ["community", "post_id"])
    texts = posts.select("community", "created_at", "text").unionByName(
        comments.select("community", "created_at", "text"))
    per_text = text_mentions(texts, ["community", "created_at"], exclude)
    win = per_text.select(F.window("created_at", length, slide).alias("w"), "community", "ticker", "mentions")
    return win.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "community", "ticker").agg(F.sum("mentions").alias("mentions"))


def daily_unique_tickers(mentions: DataFrame, posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tickers per UTC date of the post's creation, from mergeable HLL sketches
    (relative error about 1 % at lg_k 14; exact for small counts)."""
    dated = mentions.join(posts.select("community", "post_id", F.to_date("created_at").alias("date")),
                          ["community", "post_id"])
    return dated.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_k)).cast("bigint").alias("unique_tickers"))


def mention_surges(mentions: DataFrame, posts: DataFrame) -> DataFrame:
    """Each UTC date's tickers by how far their mentions rise above the daily mean of the seven dates before.

    A mention belongs to the date on which its post was created. The first seven dates have no full week behind them and
    give no rows. Mentions are summed up per ticker and date before any window sees them.
    """
    dated = mentions.join(posts.select("community", "post_id", F.to_date("created_at").alias("date")), ["community", "post_id"])
    daily = dated.filter(F.col("date").isNotNull()).groupBy("date", "ticker").agg(F.sum("mentions").alias("mentions"))
    week = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-7, -1)
    before = daily.withColumn("week_before", F.coalesce(F.sum("mentions").over(week), F.lit(0)))
    whole = before.filter(F.col("date") >= F.date_add(daily.agg(F.min("date")).scalar(), 7))
    # Sevenfold rises are whole numbers, so equal rises tie exactly. A date has one row per ticker at most.
    sevenfold = F.col("mentions") * 7 - F.col("week_before")
    rank = F.row_number().over(Window.partitionBy("date").orderBy(sevenfold.desc(), "ticker"))
    return whole.select("date", "ticker", "mentions", "week_before", (sevenfold / 7).alias("rise"), rank.alias("rank"))
