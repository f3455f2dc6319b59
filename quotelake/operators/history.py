"""What the quote store lacked and when it learned it: missing trading days, and versions of daily statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import nan_to_null


def quote_gaps(quotes: DataFrame) -> DataFrame:
    """Each longest run of trading days on which a symbol has no quote, after its first day with one.

    Trading days are the UTC weekdays on which any symbol has a quote. ``days`` lists a gap's dates; ``still_open`` says
    that it reaches the latest trading day. Only distinct symbols and dates are shuffled.
    """
    seen = quotes.select("symbol", F.to_date("timestamp").alias("date")).filter(F.weekday("date") < 5).distinct()
    calendar = seen.agg(F.array_sort(F.collect_set("date")).alias("dates"))
    # One row per trading day, so it may be broadcast.
    numbered = calendar.select("dates", F.posexplode("dates").alias("n", "date")).select("n", "date", F.size("dates").alias("end"))
    placed = seen.join(F.broadcast(numbered), "date")
    following = F.lead("n").over(Window.partitionBy("symbol").orderBy("n"))
    gaps = placed.select("symbol", "n", (F.coalesce(following, "end") - F.col("n") - 1).alias("missing"), following.isNull().alias("still_open"))
    days = F.slice(calendar.scalar(), F.col("n") + 2, F.col("missing"))
    return gaps.filter("missing > 0").select("symbol", "still_open", days.alias("days")).select(
        "symbol", F.get("days", F.lit(0)).alias("first_missing"), F.element_at("days", -1).alias("last_missing"),
        F.size("days").cast("bigint").alias("missing_days"), "still_open", "days")


def _merged(a: Column, b: Column) -> Column:
    """Price statistics of two sets of quotes together; ``squares`` sums the squared distances from the mean."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    share = F.when(n > 0, b["n"] / n).otherwise(0.0)
    return F.struct(
        n.alias("n"), (a["mean"] + apart * share).alias("mean"), (a["squares"] + b["squares"] + apart * apart * a["n"] * share).alias("squares"),
        F.least(a["low"], b["low"]).alias("low"), F.greatest(a["high"], b["high"]).alias("high"),
        F.when(a["volume"].isNull() | b["volume"].isNull(), F.coalesce(a["volume"], b["volume"])).otherwise(a["volume"] + b["volume"]).alias("volume"),
        (a["points"] + b["points"]).alias("points"))


def daily_stats_revisions(quotes: DataFrame) -> DataFrame:
    """Every version of each symbol's daily statistics, as quotes processed later changed them.

    A version holds from ``known_from``, the UTC date on which some quotes of its day were processed, until
    ``known_to``, when the next one replaced it (NULL: it still holds). The quotes are summed up once by day and date of
    processing; a version merges the sums known by then.
    """
    price = nan_to_null("price")
    n = F.count(price)
    arrived = quotes.groupBy("symbol", F.to_date("timestamp").alias("date"), F.to_date("processed_at").alias("known_from")).agg(F.struct(
        n.alias("n"), F.coalesce(F.avg(price), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop(price) * n, F.lit(0.0)).alias("squares"),
        F.min(price).alias("low"), F.max(price).alias("high"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("points")).alias("new"))
    w = Window.partitionBy("symbol", "date").orderBy("known_from")
    parts = F.collect_list("new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    versions = arrived.select("symbol", "date", "known_from", F.lead("known_from").over(w).alias("known_to"), parts.alias("parts"))
    versions = versions.withColumn("s", F.aggregate(F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0)), _merged))
    mean, spread = F.when(F.col("s.n") > 0, F.col("s.mean")), F.col("s.high") - F.col("s.low")
    return versions.select(
        "symbol", "date", "known_from", "known_to", mean.alias("avg_price"), F.col("s.low").alias("min_price"), F.col("s.high").alias("max_price"),
        F.when(F.col("s.n") > 1, F.sqrt(F.col("s.squares") / (F.col("s.n") - 1))).alias("volatility"), F.col("s.volume").alias("total_volume"),
        F.col("s.points").alias("data_points"), spread.alias("daily_range"), (F.try_divide(spread, mean) * 100.0).alias("range_pct"))
