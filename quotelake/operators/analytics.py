"""The three analytic tables over stored quotes: daily statistics, per-quote features and daily
volatility metrics, plus the per-quote log returns they share.

Each symbol's quotes are ordered by timestamp, then processed_at, price and volume. "7d" and "30d"
frames count quotes, not days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.numeric import nan_to_null, pct_change
from quotelake.operators.windows import over_rows
from quotelake.settings import FeatureSettings

QUOTE_ORDER = ["timestamp", "processed_at", "price", "volume"]
QUOTE_COLUMNS = [f.name for f in schemas.PROCESSED_QUOTE.fields]
FEATURE_NAMES = [f.name for f in schemas.FEATURE_COLUMNS.fields]


def daily_stats(quotes: DataFrame) -> DataFrame:
    """One row per (symbol, UTC date): price mean, min, max and sample stddev, summed volume,
    row count, range and range as a percentage of the mean. NaN prices count as NULL."""
    q = quotes.select("symbol", F.to_date("timestamp").alias("date"),
                      nan_to_null("price").alias("price"), "volume")
    agg = q.groupBy("symbol", "date").agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.stddev_samp("price").alias("volatility"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("data_points"),
    )
    rng = F.col("max_price") - F.col("min_price")
    return agg.select(
        "symbol", "date", "avg_price", "min_price", "max_price", "volatility", "total_volume",
        "data_points", rng.alias("daily_range"),
        (F.try_divide(rng, F.col("avg_price")) * F.lit(100.0)).alias("range_pct"),
    )


def ml_features(quotes: DataFrame, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Every quote column plus lags, moving averages, rolling stddevs, momentum and price change.

    Features are computed over the full history; then each symbol's first ``momentum_lag`` rows and
    any row with a NULL (or NaN) price, volume or feature are dropped. ``place`` is the row's number in its
    symbol's sequence; it alone tells apart two copies of one quote, whose features differ.
    """
    s, l, k = settings.short_rows, settings.long_rows, settings.momentum_lag

    def columns(w):
        short, long_ = w.rowsBetween(-(s - 1), 0), w.rowsBetween(-(l - 1), 0)
        return [
            F.lag("price", 1).over(w).alias("price_lag_1"),
            F.lag("price", k).over(w).alias("price_lag_7"),
            F.lag("volume", 1).over(w).alias("volume_lag_1"),
            F.avg("price").over(short).alias("ma_7d"),
            F.avg("price").over(long_).alias("ma_30d"),
            F.stddev_samp("price").over(short).alias("volatility_7d"),
            F.stddev_samp("price").over(long_).alias("volatility_30d"),
            F.avg("volume").over(short).alias("volume_ma_7d"),
            F.avg("volume").over(long_).alias("volume_ma_30d"),
        ]

    base = quotes.select(*QUOTE_COLUMNS)
    out = over_rows(base, "symbol", QUOTE_ORDER, columns, halo=max(l - 1, k, 1), place="place")
    out = out.withColumn("price_momentum_7d", pct_change(F.col("price"), F.col("price_lag_7")))
    out = out.withColumn("price_change", F.col("price") - F.col("price_lag_1"))
    return out.select(*QUOTE_COLUMNS, *FEATURE_NAMES, "place").dropna(subset=["price", "volume", *FEATURE_NAMES])


def _with_previous_price(quotes: DataFrame, keep: list[str]) -> DataFrame:
    base = quotes.select(*dict.fromkeys(["symbol", *QUOTE_ORDER, *keep]))
    return over_rows(base, "symbol", QUOTE_ORDER,
                     lambda w: [F.lag("price", 1).over(w).alias("_prev_price")], halo=1)


def _log_return() -> F.Column:
    ratio = F.try_divide(nan_to_null("price"), nan_to_null("_prev_price"))
    return F.when(ratio > 0, F.ln(ratio))


def log_returns(quotes: DataFrame) -> DataFrame:
    """Every quote with ln(price / previous quote's price); NULL on a symbol's first quote and
    when either price is NULL or NaN or the ratio is not positive."""
    df = _with_previous_price(quotes, [])
    return df.select("symbol", "timestamp", "processed_at", "price", _log_return().alias("log_return"))


def volatility_metrics(quotes: DataFrame, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Per (symbol, UTC date): stddev of log returns and its annualised form, intraday range,
    approximate true range, volume stddev, large-move count; ranked within each date."""
    df = _with_previous_price(quotes, ["high", "low", "previous_close", "price_change_pct"])
    df = df.withColumn("log_return", _log_return())
    high, low, pc = F.col("high"), F.col("low"), F.col("previous_close")
    true_range = F.greatest(high - low, F.abs(high - pc), F.abs(low - pc))
    agg = df.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.stddev_samp("log_return").alias("daily_volatility"),
        (F.try_divide(F.max("high") - F.min("low"), F.avg("price")) * F.lit(100.0)).alias("intraday_range_pct"),
        F.avg(true_range).alias("atr_approx"),
        F.stddev_samp("volume").alias("volume_volatility"),
        F.count_if(F.abs(F.col("price_change_pct")) > F.lit(settings.large_move_pct)).alias("large_moves_count"),
    )
    agg = agg.withColumn("annualized_volatility",
                         F.col("daily_volatility") * F.lit(math.sqrt(settings.periods_per_year)))
    return rank_volatility(agg)


def rank_volatility(vol: DataFrame) -> DataFrame:
    """volatility_rank: 1, 2, ... within each date by annualised volatility, NULLs last, then symbol."""
    w = Window.partitionBy("date").orderBy(F.col("annualized_volatility").desc_nulls_last(), F.col("symbol"))
    return vol.select(
        "symbol", "date", "daily_volatility", "intraday_range_pct", "atr_approx", "volume_volatility",
        "large_moves_count", "annualized_volatility", F.row_number().over(w).alias("volatility_rank"),
    )
