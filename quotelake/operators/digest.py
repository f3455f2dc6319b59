"""The daily digest as rows of (section, position, symbol, line), and its summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import report
from quotelake.operators.common import sequence_number

SECTIONS = ["signals", "movers", "trending", "additions"]
PLACEHOLDERS = {
    "signals": "No buy signals today",
    "movers": "No price movers today",
    "trending": "No trending tickers today",
    "additions": "No watchlist additions today",
}


def _section(df: DataFrame, name: str, order: list, line: F.Column, symbol: str) -> DataFrame:
    """``order`` is a list of (expression, descending) pairs."""
    rows = df.select(F.col(symbol).alias("symbol"), line.alias("line"), *[o.alias(f"_o{i}") for i, (o, _) in enumerate(order)])
    keys = [F.col(f"_o{i}").desc() if d else F.col(f"_o{i}") for i, (_, d) in enumerate(order)]
    numbered = sequence_number(rows, keys, name="position")
    return numbered.select(F.lit(name).alias("section"), F.col("position").cast("int"), "symbol", "line")


def daily_digest(signals: DataFrame, movers: DataFrame, trending: DataFrame, additions: DataFrame) -> DataFrame:
    """Sections in order signals, movers, trending, additions; an empty section gets one placeholder
    row at position 0 with no symbol."""
    sig = _section(signals, "signals", [(F.col("symbol"), False), (F.col("signal"), False)], F.concat(
        F.col("symbol"), F.lit(": "), F.col("signal"), F.lit(" ("), F.col("strength"), F.lit(") at "),
        report.dollars(F.col("price")), F.lit(" - "), F.col("description")), "symbol")
    mov = _section(movers, "movers", [(F.abs(F.col("change_pct")), True), (F.col("symbol"), False)], F.concat(
        F.col("symbol"), F.lit(": "), report.dollars(F.col("price")), F.lit(" ("),
        report.signed_pct(F.col("change_pct")), F.lit("), volume "), report.grouped_int(F.col("volume"))), "symbol")
    trd = _section(trending, "trending", [(F.col("rank"), False)], F.concat(
        F.col("ticker"), F.lit(": "), F.col("mentions").cast("string"), F.lit(" mentions")), "ticker")
    add = _section(additions, "additions", [(F.col("position"), False)], F.concat(
        F.col("ticker"), F.lit(" added to the watchlist")), "ticker")
    body = sig.unionByName(mov).unionByName(trd).unionByName(add)
    spark = body.sparkSession
    empty = spark.createDataFrame([(s, 0, None, PLACEHOLDERS[s]) for s in SECTIONS],
                                  "section string, position int, symbol string, line string")
    empty = empty.join(body.select("section").distinct(), "section", "left_anti")
    order = F.array_position(F.array(*[F.lit(s) for s in SECTIONS]), F.col("section"))
    return body.unionByName(empty).orderBy(order, "position")


def digest_summary(digest: DataFrame) -> DataFrame:
    has = F.col("symbol").isNotNull()
    return digest.agg(
        F.count_if((F.col("section") == "signals") & has).alias("signal_count"),
        F.count_if((F.col("section") == "movers") & has).alias("mover_count"),
        F.count_if((F.col("section") == "trending") & has).alias("trending_count"),
        F.transform(F.array_sort(F.collect_list(F.when((F.col("section") == "additions") & has,
                                                       F.struct("position", "symbol")))),
                    lambda x: x["symbol"]).alias("additions"),
    )


