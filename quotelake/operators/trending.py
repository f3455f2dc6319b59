"""Archived trending snapshot documents: keep one per UTC date and unnest them into ranked rows.

A document holds ``tickers`` (ticker to count), ``by_subreddit`` (community to ticker to count) and
``top_20``; map entries keep their document order, which is their rank.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.numeric import pct_change
from quotelake.functions.payload import top_level
from quotelake.operators.common import on_max, small_side


def kept_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest valid scan of each scan_date (ties: larger scan_id) with its parsed document."""
    valid = snapshots.filter(top_level(F.col("document")).isNotNull())
    kept = valid.groupBy("scan_date").agg(F.max_by(
        F.struct("scan_id", "scan_timestamp", "document"), F.struct("scan_timestamp", "scan_id")).alias("k"))
    kept = kept.select("scan_date", "k.scan_id", "k.scan_timestamp", "k.document")
    return kept.withColumn("doc", F.from_json("document", schemas.SNAPSHOT_JSON))


def snapshot_summary(kept: DataFrame) -> DataFrame:
    return kept.select("scan_date", "scan_id", "scan_timestamp",
                       F.col("doc.total_unique_tickers").alias("total_unique_tickers"),
                       F.coalesce(F.size(F.col("doc.tickers")), F.lit(-1)).cast("bigint").alias("_n")) \
        .withColumn("tickers_count", F.when(F.col("_n") >= 0, F.col("_n"))).drop("_n")


def unnest(kept: DataFrame) -> DataFrame:
    """scan_date, scope ('tickers', 'top_20', 'community'), community, ticker, mentions, position."""
    def scope(name: str, col: str) -> DataFrame:
        e = kept.select("scan_date", F.posexplode(F.col(f"doc.{col}")).alias("pos", "ticker", "mentions"))
        return e.select("scan_date", F.lit(name).alias("scope"), F.lit(None).cast("string").alias("community"),
                        "ticker", "mentions", (F.col("pos") + 1).cast("int").alias("position"))

    comm = kept.select("scan_date", F.explode(F.col("doc.by_subreddit")).alias("community", "m"))
    comm = comm.select("scan_date", "community", F.posexplode("m").alias("pos", "ticker", "mentions"))
    comm = comm.select("scan_date", F.lit("community").alias("scope"), "community", "ticker", "mentions",
                       (F.col("pos") + 1).cast("int").alias("position"))
    return scope("tickers", "tickers").unionByName(scope("top_20", "top_20")).unionByName(comm)


def current_snapshot_date(rows: DataFrame, as_of: date, fallback_days: int = 1) -> DataFrame:
    """Rows of the latest snapshot date within [as_of - fallback_days, as_of]."""
    window = rows.filter(F.col("scan_date").between(F.lit(as_of - timedelta(days=fallback_days)), F.lit(as_of)))
    return on_max(window, "scan_date")


def current_trending(kept: DataFrame, as_of: date, fallback_days: int = 1) -> DataFrame:
    """Tickers of the current snapshot; a kept snapshot without tickers is current all the same."""
    rows = unnest(current_snapshot_date(kept, as_of, fallback_days)).filter(F.col("scope") == "tickers")
    return rows.select(F.col("scan_date").alias("snapshot_date"), "ticker", "mentions", "position")


def top_trending(rows: DataFrame, as_of: date, n: int = 10) -> DataFrame:
    """The day's ``n`` most-mentioned tickers (ties by ticker); no fallback to earlier days."""
    day = rows.filter((F.col("scope") == "tickers") & (F.col("scan_date") == F.lit(as_of)))
    # At most n rows reach the ordered window (a window group limit cuts them first).
    w = Window.orderBy(F.col("mentions").desc(), F.col("ticker"))
    top = day.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return top.select("ticker", "mentions", "rank")


def trending_history(kept: DataFrame, as_of: date, days: int = 7, top: int = 10) -> DataFrame:
    """Grid of snapshot dates in the last ``days`` days x tickers that reached a day's top ``top``;
    mentions from that day's top_20, else 0. Fewer than two dates give no rows."""
    start = as_of - timedelta(days=days - 1)
    kept = kept.filter(F.col("scan_date").between(F.lit(start), F.lit(as_of)))
    t20 = unnest(kept).filter(F.col("scope") == "top_20")
    dates = kept.select(F.col("scan_date").alias("date"))
    tickers = t20.filter(F.col("position") <= top).select("ticker").distinct()
    # Every ticker meets every date of the (parameter-bounded) day range; absent dates drop out below.
    grid = tickers.select("ticker", F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("date"))
    grid = grid.join(dates, "date", "left_semi")
    counts = t20.select(F.col("scan_date").alias("date"), "ticker", F.col("mentions").alias("_m"))
    out = grid.join(counts, ["date", "ticker"], "left").select(
        "date", "ticker", F.coalesce("_m", F.lit(0)).cast("bigint").alias("mentions"))
    n_dates = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return out.withColumn("_n", n_dates).filter(F.col("_n") >= 2).drop("_n")


def mentions_by_community(kept: DataFrame, watchlist: DataFrame, as_of: date, fallback_days: int = 1) -> DataFrame:
    """For the current snapshot: every (top_20 ticker, community) with the ticker's total, its
    watchlist flag and the community's count for it (0 when absent)."""
    snap = current_snapshot_date(kept, as_of, fallback_days)
    cells = snap.select(F.explode(F.col("doc.top_20")).alias("ticker", "total"), F.col("doc.by_subreddit").alias("b"))
    cells = cells.select("ticker", "total", F.explode(F.map_keys("b")).alias("community"), "b")
    cells = cells.select("ticker", "community", "total",
                         F.coalesce(F.col("b")[F.col("community")][F.col("ticker")], F.lit(0)).cast("bigint").alias("mentions"))
    present = watchlist.select(F.col("symbol").alias("ticker"), F.lit(True).alias("_in")).distinct()
    j = cells.join(small_side(present), "ticker", "left")
    return j.select("ticker", "community", "total", F.col("_in").isNotNull().alias("on_watchlist"), "mentions")


def price_moves(rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Each trending ticker with its symbol's last daily price up to the snapshot's date and the first one after it.

    Snapshots are set among the symbol's daily prices in order of date, and take the nearest on either side. A symbol
    has one price a day at most, however many quotes it has.
    """
    asked = rows.filter(F.col("scope") == "tickers").select(
        F.col("ticker").alias("symbol"), F.col("scan_date").alias("date"), F.lit(1).alias("_asks"), "mentions", F.lit(None).alias("_day"))
    days = daily.select("symbol", "date", F.lit(0).alias("_asks"), F.lit(None).cast("bigint").alias("mentions"),
                        F.struct("date", F.col("avg_price").alias("price")).alias("_day"))
    order = Window.partitionBy("symbol").orderBy("date", "_asks")
    both = days.unionByName(asked.withColumn("_day", F.col("_day").cast(days.schema["_day"].dataType)))
    found = both.withColumn("_now", F.last("_day", True).over(order)).withColumn(
        "_next", F.first("_day", True).over(order.rowsBetween(1, Window.unboundedFollowing))).filter("_asks = 1")
    price, later = F.col("_now.price"), F.col("_next.price")
    return found.select(F.col("date").alias("scan_date"), F.col("symbol").alias("ticker"), "mentions",
                        F.col("_now.date").alias("price_date"), price.alias("price"), F.col("_next.date").alias("next_date"),
                        later.alias("next_price"), pct_change(later, price).alias("change_pct"))
