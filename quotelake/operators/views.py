"""Read-side views over the result tables: latest-date reports, per-symbol latest rows, labels,
the watchlist portfolio and report text."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import report
from quotelake.functions.numeric import nan_to_null
from quotelake.operators.analytics import QUOTE_ORDER
from quotelake.operators.common import on_max, small_side

DAILY_COLUMNS = ["symbol", "date", "avg_price", "min_price", "max_price", "volatility", "total_volume",
                 "data_points", "daily_range", "range_pct"]
VOL_COLUMNS = ["symbol", "date", "daily_volatility", "intraday_range_pct", "atr_approx", "volume_volatility",
               "large_moves_count", "annualized_volatility", "volatility_rank"]

# What a day's volatility needs of each quote.
_VOL_INPUT = ["symbol", *QUOTE_ORDER, "high", "low", "previous_close", "price_change_pct"]


def _latest_day_start(quotes: DataFrame) -> F.Column:
    """Start of the latest quoted UTC day, as a subquery whose value reaches the scan as a filter."""
    return quotes.agg(F.date_trunc("day", F.max("timestamp"))).scalar()


def latest_day(quotes: DataFrame) -> DataFrame:
    """Quotes of the latest UTC day; daily statistics of that day need no others."""
    return quotes.filter(F.col("timestamp") >= _latest_day_start(quotes))


def latest_day_and_previous(quotes: DataFrame) -> DataFrame:
    """Quotes of the latest UTC day and each symbol's last quote before it, from which the day's first
    return is taken. Only the latest date's volatility metrics are whole over these rows."""
    earlier = quotes.filter(F.col("timestamp").isNull() | (F.col("timestamp") < _latest_day_start(quotes)))
    last = earlier.groupBy("symbol").agg(F.max_by(F.struct(*_VOL_INPUT[1:]), F.struct(*QUOTE_ORDER)).alias("q"))
    return latest_day(quotes).select(*_VOL_INPUT).unionByName(last.select("symbol", "q.*"))


def recent_daily_stats(daily: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    out = daily.filter(F.col("date") >= F.lit(as_of - timedelta(days=days)))
    return out.select(*DAILY_COLUMNS).orderBy(F.col("date").desc(), F.col("symbol"))


def most_volatile(vol: DataFrame, by: str = "annualized_volatility") -> DataFrame:
    latest = on_max(vol, "date")
    return latest.select("symbol", "date", "annualized_volatility", "daily_volatility", "atr_approx",
                         "intraday_range_pct", "volatility_rank").orderBy(F.col(by).desc_nulls_last(), F.col("symbol"))


def feature_history(features: DataFrame, symbol: str, limit: int = 100) -> DataFrame:
    one = features.filter(F.col("symbol") == symbol)
    return one.select("symbol", "timestamp", "price", "volume", "ma_7d", "ma_30d", "volatility_7d",
                      "price_momentum_7d").orderBy(F.col("timestamp").desc()).limit(limit)


def symbol_chart(features: DataFrame, symbol: str) -> DataFrame:
    """One symbol's whole price and moving-average history, oldest first."""
    return features.filter(F.col("symbol") == symbol).orderBy("place").select("symbol", "timestamp", "price", "ma_7d", "ma_30d")


def volume_leaders(daily: DataFrame) -> DataFrame:
    """Every symbol's rank by total volume within each date, ties by symbol."""
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.col("total_volume").desc(), "symbol"))
    return daily.select("date", "symbol", "total_volume", "avg_price", rank.alias("rank"))


def market_summary(daily: DataFrame, by: str = "symbol") -> DataFrame:
    latest = on_max(daily, "date").select(*DAILY_COLUMNS)
    return latest.orderBy("symbol") if by == "symbol" else latest.orderBy(F.col(by).desc(), "symbol")


def cross_symbol_comparison(daily: DataFrame, vol: DataFrame) -> DataFrame:
    """Symbols with a row on the latest daily date in both tables, most volatile first."""
    d = on_max(daily, "date").select("symbol", "date", "avg_price", "volatility")
    j = d.join(vol.select("symbol", "date", "daily_volatility", "annualized_volatility", "volatility_rank"),
               ["symbol", "date"])
    return j.select("symbol", "avg_price", "volatility", "daily_volatility", "annualized_volatility",
                    "volatility_rank").orderBy(F.col("annualized_volatility").desc_nulls_last(), "symbol")


def momentum_trend(features: DataFrame, symbols: list[str]) -> DataFrame:
    f = features.filter(F.col("symbol").isin(symbols))
    agg = f.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.avg("price_momentum_7d").alias("avg_momentum"), F.max("price_momentum_7d").alias("max_momentum"),
        F.min("price_momentum_7d").alias("min_momentum"))
    return agg.orderBy(F.col("date").desc(), "symbol")


def latest_daily(daily: DataFrame) -> DataFrame:
    """Each symbol's row with its latest date (a stale symbol keeps its old row)."""
    cols = [c for c in DAILY_COLUMNS if c != "symbol"]
    last = daily.groupBy("symbol").agg(F.max_by(F.struct(*cols), "date").alias("r"))
    return last.select("symbol", *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_features(features: DataFrame, columns: list[str]) -> DataFrame:
    """Each symbol's last feature row by place."""
    last = features.groupBy("symbol").agg(F.max_by(F.struct(*columns), "place").alias("r"))
    return last.select("symbol", *[F.col(f"r.{c}").alias(c) for c in columns])


def latest_volatility(vol: DataFrame, columns: list[str]) -> DataFrame:
    last = vol.groupBy("symbol").agg(F.max_by(F.struct(*columns), "date").alias("r"))
    return last.select("symbol", *[F.col(f"r.{c}").alias(c) for c in columns])


def price_movers(daily: DataFrame, n: int = 10, change: str = "range_pct") -> DataFrame:
    """The ``n`` symbols with the largest absolute change on their latest daily row."""
    last = latest_daily(daily).filter(F.col(change).isNotNull())
    out = last.select("symbol", "date", F.col("avg_price").alias("price"), F.col(change).alias("change_pct"),
                      F.col("total_volume").alias("volume"))
    return out.orderBy(F.abs("change_pct").desc(), "symbol").limit(n)


def trend_and_risk_labels(features: DataFrame, vol: DataFrame, bands: tuple[float, float] = (20.0, 40.0),
                          vol_scale: float = 1.0) -> DataFrame:
    """Bullish or Bearish from the last feature row's averages (none when either is 0 or missing);
    Low, Medium or High risk from the latest annualised volatility times ``vol_scale``."""
    f = latest_features(features, ["ma_7d", "ma_30d"])
    v = latest_volatility(vol, ["annualized_volatility"])
    j = f.join(v, "symbol", "left")
    return j.select("symbol", "ma_7d", "ma_30d", trend_label().alias("trend"), "annualized_volatility",
                    risk_label(bands, vol_scale).alias("risk"))


def trend_label() -> F.Column:
    ma7, ma30 = nan_to_null("ma_7d"), nan_to_null("ma_30d")
    return (F.when(ma7.isNull() | ma30.isNull() | (ma7 == 0) | (ma30 == 0), F.lit(None).cast("string"))
            .when(ma7 > ma30, F.lit("Bullish")).otherwise(F.lit("Bearish")))


def risk_label(bands: tuple[float, float] = (20.0, 40.0), vol_scale: float = 1.0) -> F.Column:
    av = nan_to_null("annualized_volatility") * F.lit(vol_scale)
    return (F.when(av.isNull(), F.lit(None).cast("string")).when(av < bands[0], F.lit("Low"))
            .when(av < bands[1], F.lit("Medium")).otherwise(F.lit("High")))


def portfolio_overview(watchlist: DataFrame, daily: DataFrame, features: DataFrame, vol: DataFrame,
                       bands: tuple[float, float] = (20.0, 40.0)) -> DataFrame:
    """One row per watchlist entry in position order with that symbol's latest figures; trend and
    risk come from the same latest feature and volatility rows (as in trend_and_risk_labels)."""
    d = latest_daily(daily).select("symbol", "date", "avg_price", "daily_range", "total_volume")
    f = latest_features(features, ["price", "ma_7d", "ma_30d", "price_momentum_7d", "volatility_7d"])
    v = latest_volatility(vol, ["annualized_volatility", "atr_approx"])
    out = watchlist.select("position", "symbol")
    for part in (d, f, v):
        out = out.join(part, "symbol", "left")
    out = out.withColumn("trend", trend_label()).withColumn("risk", risk_label(bands))
    return out.select("position", "symbol", "date", "avg_price", "daily_range", "total_volume", "price", "ma_7d",
                      "ma_30d", "price_momentum_7d", "volatility_7d", "annualized_volatility", "atr_approx",
                      "trend", "risk").orderBy("position")


def data_freshness(daily: DataFrame, features: DataFrame, vol: DataFrame) -> DataFrame:
    parts = [
        daily.agg(F.lit("daily_stats").alias("table_name"), F.max("date").alias("latest_date")),
        features.agg(F.lit("ml_features").alias("table_name"), F.to_date(F.max("timestamp")).alias("latest_date")),
        vol.agg(F.lit("volatility_metrics").alias("table_name"), F.max("date").alias("latest_date")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("latest_date").isNotNull())


def newest_rows(vol: DataFrame, n: int = 10) -> DataFrame:
    return vol.select(*VOL_COLUMNS).orderBy(F.col("date").desc(), F.col("volatility_rank")).limit(n)


def format_report_columns(movers: DataFrame) -> DataFrame:
    return movers.select("symbol", report.dollars(F.col("price")).alias("price_text"),
                         report.signed_pct(F.col("change_pct")).alias("change_text"),
                         report.grouped_int(F.col("volume")).alias("volume_text"))


def restrict_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol is in ``symbols`` (a checked broadcast semi join)."""
    return df.join(small_side(symbols.select("symbol").distinct()), "symbol", "left_semi")
