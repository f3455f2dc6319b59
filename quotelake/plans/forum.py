"""Forum mention jobs: parse listings and threads, count ticker mentions, store the day's trending
snapshot and grow the watchlist from it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import tables
from quotelake.operators import lists as lst
from quotelake.operators import mentions as mn
from quotelake.session import scratch_path
from quotelake.settings import DEFAULT, EXAMPLE_SCAN_TIME, MentionSettings
from quotelake.sources.lists import (append_history, latest_version, read_changes, read_latest_list, write_changes,
                                     write_list_file, write_list_version)
from quotelake.sources.trending import read_trending, write_trending

AS_OF = EXAMPLE_SCAN_TIME


def _posts(spark, tables_dir):
    return mn.parse_posts(tables.listings(spark, tables_dir))


def _comments(spark, tables_dir):
    return mn.parse_comments(tables.threads(spark, tables_dir), DEFAULT.mentions.comments_per_post)


def _exclude(spark, tables_dir):
    return mn.exclusions(spark, tables.ignore_list(spark, tables_dir))


def _recent(spark, tables_dir):
    m = DEFAULT.mentions
    return mn.recent_posts(_posts(spark, tables_dir), AS_OF, m.lookback_hours, m.posts_per_community)


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _posts(spark, tables_dir)


def parse_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _comments(spark, tables_dir)


def recent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recent(spark, tables_dir)


def comments_of_recent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.comments_of_recent_posts(_comments(spark, tables_dir), _recent(spark, tables_dir))


def extract_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.extract_tickers(_posts(spark, tables_dir), _comments(spark, tables_dir), _exclude(spark, tables_dir))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.scan_counts(_posts(spark, tables_dir), _comments(spark, tables_dir), _exclude(spark, tables_dir),
                          AS_OF, DEFAULT.mentions)


def trending_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.trending_tickers(mention_counts(spark, tables_dir), DEFAULT.mentions.min_mentions)


def top_tickers_per_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mn.top_tickers_per_community(mention_counts(spark, tables_dir), DEFAULT.mentions.per_community_top)


def mention_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _posts(spark, tables_dir)
    found = mn.extract_tickers(posts, _comments(spark, tables_dir), _exclude(spark, tables_dir))
    return mn.mention_surges(found, posts)


def approx_unique_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _posts(spark, tables_dir)
    found = mn.extract_tickers(posts, _comments(spark, tables_dir), _exclude(spark, tables_dir))
    return mn.daily_unique_tickers(found, posts)


def flag_watchlisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.flag_watchlisted(trending_tickers(spark, tables_dir), tables.watchlist(spark, tables_dir),
                                DEFAULT.mentions.overall_top)


def grow_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decides the day's automatic additions, writes the enlarged watchlist as a new version and
    appends the additions to the list history."""
    m = DEFAULT.mentions
    root = scratch_path(spark, "lists")
    return _grow(spark, tables.watchlist(spark, tables_dir), trending_tickers(spark, tables_dir), root, m)


def _grow(spark, watchlist: DataFrame, trending: DataFrame, root: str, m: MentionSettings,
          as_of: datetime = AS_OF) -> DataFrame:
    decisions = lst.grow_watchlist(watchlist, trending, m.auto_add_top_n, m.auto_add_min_mentions)
    decisions.write.mode("overwrite").parquet(f"{root}/decisions/{as_of:%Y%m%dT%H%M%S}")
    decided = spark.read.parquet(f"{root}/decisions/{as_of:%Y%m%dT%H%M%S}")
    write_list_version(lst.enlarged_watchlist(watchlist, decided), root, "watchlist")
    added = decided.filter(F.col("status") == "added").select(
        F.lit(as_of.date()).alias("date"), "rank", "ticker", F.lit("reddit").alias("source"))
    append_history(added, root, "auto_additions")
    return decided


def scan_snapshot(spark, counts: DataFrame, m: MentionSettings) -> DataFrame:
    trending = mn.trending_tickers(counts, m.min_mentions)
    per_comm = mn.top_tickers_per_community(counts, m.per_community_top)
    return mn.snapshot_rows(trending, per_comm, m.overall_top)


def mention_scan_job(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """Counts mentions at the scan time ``as_of``, stores the snapshot (long rows and the day's document) under
    ``root``, grows the watchlist, and returns the snapshot rows. A later scan of the same UTC date into the same
    store replaces that date's snapshot."""
    m = DEFAULT.mentions
    root = root or scratch_path(spark, "mention_scan")
    counts = mn.scan_counts(_posts(spark, tables_dir), _comments(spark, tables_dir), _exclude(spark, tables_dir),
                            as_of, m)
    counts_path = f"{root}/counts/{as_of:%Y%m%dT%H%M%S}"
    counts.write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    rows = scan_snapshot(spark, counts, m)
    day = F.lit(as_of.date())
    (rows.withColumn("scan_date", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("scan_date").parquet(f"{root}/snapshot_rows"))
    stored = spark.read.parquet(f"{root}/snapshot_rows").filter(F.col("scan_date") == day).drop("scan_date")
    doc = mn.snapshot_document(stored, as_of).withColumn("scan_date", day)
    write_trending(doc, f"{root}/trending")
    trending = stored.filter(F.col("scope") == "total").select("ticker", "mentions", "rank")
    _grow(spark, tables.watchlist(spark, tables_dir), trending, f"{root}/lists", m, as_of)
    return stored.select("scope", "community", "ticker", "mentions", F.col("rank").cast("int"))


# ---------------------------------------------------------------------------------------------
# All scheduled scans over the archive, and the watchlist that they and the user change

def _series(spark: SparkSession, listings: DataFrame, threads: DataFrame, ignore: DataFrame | None, m: MentionSettings,
            after: datetime | None, until: datetime | None) -> tuple[DataFrame, DataFrame]:
    """Times and snapshots (long form) of the scheduled scans. Posts and their mentions are stored first: listings and
    threads are parsed once, whatever is counted from them."""
    root = scratch_path(spark, "scan_series")
    mn.parse_posts(listings).select("community", "post_id", "created_at", "text").write.parquet(f"{root}/posts")
    posts = spark.read.parquet(f"{root}/posts")
    mn.mentions_by_post(posts, mn.parse_comments(threads, m.comments_per_post), mn.exclusions(spark, ignore)).write.parquet(f"{root}/found")
    scans, counts = mn.scan_series(posts, spark.read.parquet(f"{root}/found"), m, after, until)
    counts.write.parquet(f"{root}/counts")
    return scans, mn.series_snapshots(spark.read.parquet(f"{root}/counts"), m)


def run_scans(spark: SparkSession, listings: DataFrame, threads: DataFrame, ignore: DataFrame | None, store: str,
              after: datetime | None = None, until: datetime | None = None, m: MentionSettings = DEFAULT.mentions) -> None:
    """Runs every scheduled scan with ``after`` < time <= ``until`` against one lasting store of daily snapshots.

    A date keeps its last scan, also one that found no ticker; dates without a scan in this run are left as they are.
    So runs over consecutive stretches of time leave the same store as one run over all of them."""
    scans, snapshots = _series(spark, listings, threads, ignore, m, after, until)
    last = scans.groupBy(F.to_date("scan_timestamp").alias("scan_date")).agg(F.max("scan_timestamp").alias("scan_timestamp"))
    documents = mn.snapshot_documents(snapshots.join(last.select("scan_timestamp"), "scan_timestamp", "left_semi"))
    write_trending(mn.complete_documents(last.select("scan_timestamp"), documents).withColumn(
        "scan_date", F.to_date("scan_timestamp")), store)


def stored_trending(spark: SparkSession, store: str) -> DataFrame:
    """The stored snapshots' tickers: scan_date, scan_timestamp, ticker, mentions and rank."""
    rows = read_trending(spark, store).select("scan_date", "scan_timestamp", F.posexplode("tickers").alias("rank", "ticker", "mentions"))
    return rows.select("scan_date", "scan_timestamp", "ticker", "mentions", (F.col("rank") + 1).cast("int").alias("rank"))


def mention_scan_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled scan over the whole archive; returns the store's tickers."""
    store = scratch_path(spark, "trending")
    run_scans(spark, tables.listings(spark, tables_dir), tables.threads(spark, tables_dir), tables.ignore_list(spark, tables_dir), store)
    return stored_trending(spark, store)


def run_upkeep(spark: SparkSession, edits: DataFrame, listings: DataFrame, threads: DataFrame, ignore: DataFrame | None,
               root: str, until: datetime, m: MentionSettings = DEFAULT.mentions) -> DataFrame:
    """Brings the watchlist kept under ``root`` up to ``until`` and returns all changes so far.

    Starts from the list's latest version, whose name says up to when it holds, and applies the user's edits and the
    scheduled scans since then in time order. The changes are stored before the new version; a run that is
    stopped between the two is repeated as a whole."""
    after = latest_version(spark, root)
    if after is None or after < until:
        current = read_latest_list(spark, root)
        _, snapshots = _series(spark, listings, threads, ignore, m, after, until)
        recent = edits.filter(F.col("requested_at") <= F.lit(until))
        recent = recent if after is None else recent.filter(F.col("requested_at") > F.lit(after))
        changes = lst.upkeep_changes(current, recent, snapshots.filter(F.col("scope") == "total"), m.auto_add_top_n, m.auto_add_min_mentions)
        write_changes(changes, root, after, until)
        new = read_changes(spark, root).filter(F.col("version") == F.lit(until))
        write_list_file(lst.changed_list(current, new), root, until)
    return lst.numbered_changes(read_changes(spark, root))


def watchlist_upkeep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored watchlist under all user edits and scheduled scans; returns the changes that took effect."""
    root, edits, listings = scratch_path(spark, "watchlist"), tables.list_edits(spark, tables_dir), tables.listings(spark, tables_dir)
    write_list_file(tables.watchlist(spark, tables_dir), root, datetime(1, 1, 2, tzinfo=timezone.utc))
    last = edits.agg(F.max("requested_at").alias("t")).unionByName(mn.parse_posts(listings).agg(F.max("created_at").alias("t")))
    until = last.agg(F.date_format(F.max("t") + F.make_interval(days=F.lit(2)), "yyyy-MM-dd")).first()[0] or "2000-01-01"
    return run_upkeep(spark, edits, listings, tables.threads(spark, tables_dir), tables.ignore_list(spark, tables_dir), root,
                      datetime.fromisoformat(until).replace(tzinfo=timezone.utc))
