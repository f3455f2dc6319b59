"""Reports over the analytic tables and the buy-signal jobs.

Reports compute the tables they need from the stored quotes in the same plan, so Catalyst prunes
columns and pushes symbol and date filters into the quote scan where the report allows it.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import tables
from quotelake.operators import analytics, bars, signals, views
from quotelake.session import scratch_path
from quotelake.settings import DEFAULT
from quotelake.sources.results import read_result, write_result

REPORT_DATE = date(2026, 4, 3)       # as-of date of the weekly statistics report
FEATURE_SYMBOL = "QRLX"
MOMENTUM_SYMBOLS = ["QRLX", "VNTA", "KSTR"]


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.quotes(spark, tables_dir)


def _daily(spark, tables_dir):
    return analytics.daily_stats(_quotes(spark, tables_dir))


def _features(spark, tables_dir, quotes: DataFrame | None = None):
    return analytics.ml_features(quotes if quotes is not None else _quotes(spark, tables_dir), DEFAULT.features)


def _vol(spark, tables_dir, quotes: DataFrame | None = None):
    return analytics.volatility_metrics(quotes if quotes is not None else _quotes(spark, tables_dir), DEFAULT.features)


def _latest_daily(spark, tables_dir):
    return analytics.daily_stats(views.latest_day(_quotes(spark, tables_dir)))


def _latest_vol(spark, tables_dir):
    return _vol(spark, tables_dir, views.latest_day_and_previous(_quotes(spark, tables_dir)))


def recent_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    since = REPORT_DATE.toordinal() - 7
    start = datetime.fromordinal(since).replace(tzinfo=timezone.utc)
    # Daily rows depend only on their own day, so the date bound can reach the quote scan.
    quotes = _quotes(spark, tables_dir).filter(F.col("timestamp") >= F.lit(start))
    return views.recent_daily_stats(analytics.daily_stats(quotes), REPORT_DATE, 7)


def most_volatile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.most_volatile(_latest_vol(spark, tables_dir))


def feature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Features are per symbol, so filtering quotes first gives the same rows.
    quotes = _quotes(spark, tables_dir).filter(F.col("symbol") == FEATURE_SYMBOL)
    return views.feature_history(_features(spark, tables_dir, quotes), FEATURE_SYMBOL, 100)


def symbol_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = _quotes(spark, tables_dir).filter(F.col("symbol") == FEATURE_SYMBOL)
    return views.symbol_chart(_features(spark, tables_dir, quotes), FEATURE_SYMBOL)


def daily_volume_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.volume_leaders(_daily(spark, tables_dir))


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.market_summary(_latest_daily(spark, tables_dir))


def cross_symbol_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.cross_symbol_comparison(_latest_daily(spark, tables_dir), _latest_vol(spark, tables_dir))


def momentum_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = _quotes(spark, tables_dir).filter(F.col("symbol").isin(MOMENTUM_SYMBOLS))
    return views.momentum_trend(_features(spark, tables_dir, quotes), MOMENTUM_SYMBOLS)


def watchlist_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = bars.price_bars(_quotes(spark, tables_dir)).filter("bar = 'day'")
    return bars.watchlist_correlations(daily, tables.watchlist(spark, tables_dir))


def price_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.price_movers(_daily(spark, tables_dir), DEFAULT.digest_top_n, "range_pct")


def format_report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.format_report_columns(price_movers(spark, tables_dir))


def trend_and_risk_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.trend_and_risk_labels(_features(spark, tables_dir), _vol(spark, tables_dir), DEFAULT.risk_bands)


def portfolio_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    wl = tables.watchlist(spark, tables_dir)
    # Only watchlist symbols matter: a checked broadcast semi join cuts the quotes first.
    quotes = views.restrict_symbols(_quotes(spark, tables_dir), wl)
    daily, feats, vol = analytics.daily_stats(quotes), _features(spark, tables_dir, quotes), _vol(spark, tables_dir, quotes)
    return views.portfolio_overview(wl, daily, feats, vol, DEFAULT.risk_bands)


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.data_freshness(_latest_daily(spark, tables_dir), _features(spark, tables_dir), _latest_vol(spark, tables_dir))


def newest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.newest_rows(_vol(spark, tables_dir), 10)


# ---------------------------------------------------------------------------------------------
# Buy signals

def _last_two(spark, tables_dir):
    return signals.last_two(_features(spark, tables_dir))


def buy_signal_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes ml_features, reads the stored table back (symbol from folder names), evaluates the
    rules on each symbol's last two rows, and writes the signal table and its summary."""
    root = scratch_path(spark, "buy_signals")
    write_result(_features(spark, tables_dir), root, "ml_features")
    feats = read_result(spark, root, "ml_features", more=True)
    out = signals.buy_signals(feats, DEFAULT.signals)
    out.write.mode("overwrite").parquet(f"{root}/signals")
    stored = spark.read.parquet(f"{root}/signals")
    signals.signal_summary(stored).write.mode("overwrite").parquet(f"{root}/signal_summary")
    return stored


def _one_rule(spark, tables_dir, rule: str, columns: list[str]) -> DataFrame:
    out = signals.evaluate(_last_two(spark, tables_dir), signals.only(rule, DEFAULT.signals))
    return out.select(*columns)


_BASE = ["symbol", "signal", "description", "price", "timestamp", "strength"]


def golden_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_rule(spark, tables_dir, signals.GOLDEN_CROSS, _BASE + ["ma_7d", "ma_30d"])


def momentum_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_rule(spark, tables_dir, signals.MOMENTUM_SURGE, _BASE + ["momentum_7d"])


def oversold_bounce(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_rule(spark, tables_dir, signals.OVERSOLD_BOUNCE, _BASE + ["ma_30d"])


def low_vol_uptrend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_rule(spark, tables_dir, signals.LOW_VOL_UPTREND, _BASE + ["volatility_7d", "momentum_7d"])


def signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.signal_summary(signals.buy_signals(_features(spark, tables_dir), DEFAULT.signals))


def signal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.signal_history(_features(spark, tables_dir), DEFAULT.signals)


def signal_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price moves after each kind of buy signal; the features are stored first, since both directions of time read them."""
    root = scratch_path(spark, "signal_outcomes")
    write_result(_features(spark, tables_dir), root, "ml_features")
    return signals.signal_outcomes(read_result(spark, root, "ml_features", more=True), DEFAULT.signals)
