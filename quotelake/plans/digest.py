"""The daily digest job: stored results in, digest rows out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake import tables
from quotelake.operators import analytics, digest, lists, signals, trending, views
from quotelake.session import scratch_path
from quotelake.settings import DEFAULT
from quotelake.sources.results import read_result, write_result

AS_OF = date(2026, 3, 16)


def digest_from_store(spark: SparkSession, results_root: str, snapshots: DataFrame, edits: DataFrame,
                      as_of: date = AS_OF) -> DataFrame:
    """Assembles the digest from stored result tables (a missing table counts as empty)."""
    feats = read_result(spark, results_root, "ml_features", more=True)
    daily = read_result(spark, results_root, "daily_stats")
    sig = signals.buy_signals(feats, DEFAULT.signals)
    movers = views.price_movers(daily, DEFAULT.digest_top_n, "range_pct")
    top = trending.top_trending(trending.unnest(trending.kept_snapshots(snapshots)), as_of, DEFAULT.digest_top_n)
    adds = lists.additions_on(edits, as_of)
    return digest.daily_digest(sig, movers, top, adds)


def daily_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "digest")
    quotes = tables.quotes(spark, tables_dir)
    write_result(analytics.daily_stats(quotes), root, "daily_stats")
    write_result(analytics.ml_features(quotes, DEFAULT.features), root, "ml_features")
    out = digest_from_store(spark, root, tables.snapshots(spark, tables_dir), tables.list_edits(spark, tables_dir))
    out.write.mode("overwrite").parquet(f"{root}/digest")
    return spark.read.parquet(f"{root}/digest").orderBy(
        digest_order(), "position")


def digest_order():
    from pyspark.sql import functions as F
    return F.array_position(F.array(*[F.lit(s) for s in digest.SECTIONS]), F.col("section"))


def digest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return digest.digest_summary(daily_digest_job(spark, tables_dir))
