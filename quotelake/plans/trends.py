"""Archived trending snapshots: keep one per day, unnest, and the read-side trending views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake import tables
from quotelake.operators import trending as tr
from quotelake.operators.analytics import daily_stats
from quotelake.session import scratch_path
from quotelake.sources.trending import read_trending as read_stored
from quotelake.sources.trending import write_trending

AS_OF = date(2026, 3, 16)


def _kept(spark, tables_dir):
    return tr.kept_snapshots(tables.snapshots(spark, tables_dir))


def _rows(spark, tables_dir):
    return tr.unnest(_kept(spark, tables_dir))


def daily_trend_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the latest scan of each date as JSON under scan_date= (replacing only those dates)
    and returns one summary row per stored date."""
    kept = _kept(spark, tables_dir)
    path = scratch_path(spark, "trending")
    docs = kept.select("scan_id", "scan_timestamp", "doc.total_unique_tickers", "doc.tickers",
                       "doc.by_subreddit", "doc.top_20", "scan_date")
    write_trending(docs, path)
    stored = read_stored(spark, path)
    return tr.snapshot_summary(stored.selectExpr(
        "scan_date", "scan_id", "scan_timestamp",
        "named_struct('total_unique_tickers', total_unique_tickers, 'tickers', tickers) AS doc"))


def read_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(spark, tables_dir)


def current_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.current_trending(_kept(spark, tables_dir), AS_OF, 1)


def top_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.top_trending(_rows(spark, tables_dir), AS_OF, 10)


def trending_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.trending_history(_kept(spark, tables_dir), AS_OF, 7, 10)


def mentions_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.mentions_by_community(_kept(spark, tables_dir), tables.watchlist(spark, tables_dir), AS_OF, 1)


def trending_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's trending tickers beside their prices then and on the next trading day."""
    return tr.price_moves(_rows(spark, tables_dir), daily_stats(tables.quotes(spark, tables_dir)))
