"""Price bars per hour, day and week, and how closely the daily moves of two symbols go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import pct_change
from quotelake.operators.analytics import QUOTE_ORDER

BARS = ("hour", "day", "week")


def price_bars(quotes: DataFrame) -> DataFrame:
    """One row per symbol, kind of bar and UTC period that holds a quote; weeks begin on Monday.

    Quotes without a price or with a NaN price don't count. The quotes are read once, into hourly bars, from which the
    longer ones are made; change_pct compares a bar's close with that of the symbol's preceding bar of the same kind.
    """
    priced = quotes.filter(F.col("price").isNotNull() & ~F.isnan("price"))
    quote = F.struct(*QUOTE_ORDER)
    hourly = priced.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.min(quote).alias("first"), F.max(quote).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count(F.lit(1)).alias("quotes"))
    periods = F.array(*[F.struct(F.lit(bar).alias("bar"), F.date_trunc(bar, "hour").alias("bar_start")) for bar in BARS])
    bars = hourly.select("*", F.inline(periods)).groupBy("symbol", "bar", "bar_start").agg(
        F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last")["price"].alias("close"), F.sum("quotes").alias("quotes"))
    before = F.lag("close").over(Window.partitionBy("symbol", "bar").orderBy("bar_start"))
    return bars.withColumn("change_pct", pct_change(F.col("close"), before))


def watchlist_correlations(daily_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pearson correlation of each watchlist symbol's daily log returns with those of every other symbol.

    Two returns belong together when they end on the same date and begin on the same one. Pairs with fewer than two
    shared dates have no row; the correlation is NULL when either symbol moved alike on all of them.
    """
    w = Window.partitionBy("symbol").orderBy("bar_start")
    closes = daily_bars.select("symbol", F.col("bar_start").alias("date"), F.lag("bar_start").over(w).alias("since"),
                               "close", F.lag("close").over(w).alias("before"))
    returns = closes.filter("close > 0 and before > 0").select(
        "symbol", "date", "since", F.ln(F.col("close") / F.col("before")).alias("r"))
    watched = returns.join(watchlist.select("symbol").distinct(), "symbol", "left_semi").select(
        F.col("symbol").alias("watchlist_symbol"), "date", "since", F.col("r").alias("watched"))
    pairs = returns.join(watched, ["date", "since"]).filter("symbol != watchlist_symbol").groupBy("watchlist_symbol", "symbol")
    varied = (F.min("r") < F.max("r")) & (F.min("watched") < F.max("watched"))
    correlation = F.try_divide(F.covar_pop("r", "watched"), F.stddev_pop("r") * F.stddev_pop("watched"))
    out = pairs.agg(F.count(F.lit(1)).alias("shared_days"), F.when(varied, correlation).alias("correlation"))
    return out.filter("shared_days >= 2")
