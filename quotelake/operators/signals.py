"""Rule-based buy signals over feature rows.

Each rule looks at a symbol's previous (``prev``) and current (``curr``) feature rows:
- Golden Cross: prev.ma_7d <= prev.ma_30d and curr.ma_7d > curr.ma_30d; strong.
- Momentum Surge: momentum nonzero and >= min_pct; strong from 2 * min_pct, else moderate.
- Oversold Bounce: prev.price < prev.ma_30d and curr.price > curr.ma_30d; moderate.
- Low Vol Uptrend: volatility_7d < max_vol and momentum nonzero and >= min_pct; moderate.
NaN counts as NULL and a comparison with NULL is false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import fixed_text, nan_to_null, pct_change
from quotelake.operators.windows import over_rows
from quotelake.schemas import SIGNAL
from quotelake.settings import SignalSettings

SIGNAL_COLUMNS = ["symbol", "signal", "description", "price", "timestamp", "strength",
                  "ma_7d", "ma_30d", "momentum_7d", "volatility_7d"]
_SNAPSHOT = ["price", "ma_7d", "ma_30d", "volatility_7d", "price_momentum_7d"]

CHUNK_BITS = 10  # a long history may be cut at every 2**10 places

GOLDEN_CROSS = "Golden Cross"
MOMENTUM_SURGE = "Momentum Surge"
OVERSOLD_BOUNCE = "Oversold Bounce"
LOW_VOL_UPTREND = "Low Vol Uptrend"


def _snapshot() -> Column:
    return F.struct(*[nan_to_null(c).alias(c) for c in _SNAPSHOT], "timestamp", "processed_at")


def last_two(features: DataFrame) -> DataFrame:
    """(symbol, prev, curr) from each symbol's last two feature rows by place; symbols with one row drop out.
    The per-symbol top-2 is a window group limit, so it is cut before the shuffle."""
    w = Window.partitionBy("symbol").orderBy(F.col("place").desc())
    top = features.select("symbol", _snapshot().alias("s"), F.row_number().over(w).alias("rn"))
    top = top.filter(F.col("rn") <= 2)
    pairs = top.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("s", "rn").alias("curr"), F.max_by("s", "rn").alias("prev"))
    return pairs.filter(F.col("n") == 2).drop("n")


def consecutive_pairs(features: DataFrame) -> DataFrame:
    """(symbol, prev, curr) for every feature row that has a preceding row of its symbol."""
    base = features.select("symbol", "place", _snapshot().alias("curr"))
    out = over_rows(base, "symbol", ["place"], lambda w: [F.lag("curr", 1).over(w).alias("prev")],
                    halo=1, chunk=F.shiftright("place", CHUNK_BITS))
    return out.filter(F.col("prev").isNotNull()).select("symbol", "place", "prev", "curr")


def _fired(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _signal(cond: Column, name: str, description: Column, strength: Column, ma_7d=None, ma_30d=None,
            momentum=None, volatility=None) -> Column:
    null = F.lit(None).cast("double")
    return F.when(_fired(cond), F.struct(
        F.col("symbol").alias("symbol"),
        F.lit(name).alias("signal"),
        description.alias("description"),
        F.col("curr.price").alias("price"),
        F.col("curr.timestamp").alias("timestamp"),
        strength.alias("strength"),
        (ma_7d if ma_7d is not None else null).alias("ma_7d"),
        (ma_30d if ma_30d is not None else null).alias("ma_30d"),
        (momentum if momentum is not None else null).alias("momentum_7d"),
        (volatility if volatility is not None else null).alias("volatility_7d"),
    ))


def rule_columns(settings: SignalSettings) -> list[Column]:
    """One nullable signal struct per enabled rule, evaluated on (prev, curr) columns."""
    if not settings.enabled:
        return []
    prev, curr = F.col("prev"), F.col("curr")
    m, v = curr["price_momentum_7d"], curr["volatility_7d"]
    rules = []
    if settings.golden_cross:
        rules.append(_signal(
            (prev["ma_7d"] <= prev["ma_30d"]) & (curr["ma_7d"] > curr["ma_30d"]), GOLDEN_CROSS,
            F.lit("7-day MA crossed above 30-day MA"), F.lit("strong"), ma_7d=curr["ma_7d"], ma_30d=curr["ma_30d"]))
    if settings.momentum_surge:
        t = float(settings.surge_min_pct)
        rules.append(_signal(
            (m != 0) & (m >= t), MOMENTUM_SURGE,
            F.concat(F.lit("7-day momentum at "), fixed_text(m, 1), F.lit(f"% (threshold: {t!r}%)")),
            F.when(m >= 2 * t, F.lit("strong")).otherwise(F.lit("moderate")), momentum=m))
    if settings.oversold_bounce:
        rules.append(_signal(
            (prev["price"] < prev["ma_30d"]) & (curr["price"] > curr["ma_30d"]), OVERSOLD_BOUNCE,
            F.lit("Price recovered above 30-day MA"), F.lit("moderate"), ma_30d=curr["ma_30d"]))
    if settings.low_vol_uptrend:
        rules.append(_signal(
            v.isNotNull() & (v < float(settings.low_vol_max)) & (m != 0) & (m >= float(settings.low_vol_min_pct)),
            LOW_VOL_UPTREND,
            F.concat(F.lit("Stable uptrend (vol: "), fixed_text(v, 2), F.lit(", momentum: "), fixed_text(m, 1), F.lit("%)")),
            F.lit("moderate"), momentum=m, volatility=v))
    return rules


def evaluate(pairs: DataFrame, settings: SignalSettings = SignalSettings()) -> DataFrame:
    """All firing rules of each (prev, curr) pair, as signal rows, in one pass over the pairs."""
    rules = rule_columns(settings)
    if not rules:
        return pairs.sparkSession.createDataFrame([], SIGNAL)
    fired = F.filter(F.array(*rules), lambda x: x.isNotNull())
    return pairs.select(F.inline(fired)).select(*SIGNAL_COLUMNS)




def buy_signals(features: DataFrame, settings: SignalSettings = SignalSettings()) -> DataFrame:
    """Signals of each symbol's last two feature rows: zero to four rows per symbol."""
    return evaluate(last_two(features), settings)


def only(rule: str, settings: SignalSettings = SignalSettings()) -> SignalSettings:
    """Settings with just one rule switched on."""
    from dataclasses import replace
    return replace(settings, enabled=True, golden_cross=rule == GOLDEN_CROSS,
                   momentum_surge=rule == MOMENTUM_SURGE, oversold_bounce=rule == OVERSOLD_BOUNCE,
                   low_vol_uptrend=rule == LOW_VOL_UPTREND)


def signal_history(features: DataFrame, settings: SignalSettings = SignalSettings()) -> DataFrame:
    """Rule firings at every point of each symbol's feature history."""
    pairs = consecutive_pairs(features)
    rules = rule_columns(settings)
    fired = F.filter(F.array(*rules), lambda x: x.isNotNull())
    out = pairs.select("curr", F.explode(fired).alias("s"))
    return out.select(F.col("s.symbol").alias("symbol"), F.col("curr.timestamp").alias("timestamp"),
                      F.col("curr.processed_at").alias("processed_at"), F.col("s.signal").alias("signal"),
                      F.col("s.strength").alias("strength"), F.col("s.price").alias("price"))


def signal_outcomes(features: DataFrame, settings: SignalSettings = SignalSettings(), horizons: tuple[int, ...] = (7, 30)) -> DataFrame:
    """How prices moved over the next feature rows of the symbol after each kind of signal, and after any row.

    One row per signal, strength and horizon. A row's outcome is the price change in percent up to the row
    ``horizon`` places later; it has none when fewer rows follow, its price is 0 or the result is NaN.
    """
    base = features.select("symbol", "place", "price").withColumn("_back", -F.col("place"))
    later = over_rows(base, "symbol", ["_back"], lambda w: [F.lag("price", h).over(w).alias(f"_later{h}") for h in horizons],
                      halo=max(horizons), chunk=F.shiftright("_back", CHUNK_BITS))
    outcome = F.array(*[nan_to_null(pct_change(F.col(f"_later{h}"), F.col("price"))) for h in horizons])
    later = later.select("symbol", "place", outcome.alias("outcomes"))
    fired = F.filter(F.array(*rule_columns(settings)), lambda x: x.isNotNull())
    found = consecutive_pairs(features).select("symbol", "place", F.transform(
        fired, lambda s: F.struct(s["signal"].alias("signal"), s["strength"].alias("strength"))).alias("fired"))
    # Each row counts once for the baseline, whose signal is null, and once for each signal that it fires.
    none = F.array(F.struct(F.lit(None).cast("string").alias("signal"), F.lit(None).cast("string").alias("strength")))
    rows = later.join(found.filter(F.size("fired") > 0), ["symbol", "place"], "left").select(
        "outcomes", F.inline(F.concat(none, F.coalesce("fired", F.array().cast("array<struct<signal:string,strength:string>>")))))
    sums = [F.count(F.lit(1)).alias("firings")]
    for i, h in enumerate(horizons):
        value = F.col("outcomes")[i]
        sums.append(F.struct(F.lit(h).alias("horizon"), F.count(value).alias("measured"), F.avg(value).alias("mean_return_pct"),
                             (F.avg((value > 0).cast("double")) * 100).alias("positive_pct")).alias(f"_h{h}"))
    groups = rows.groupBy("signal", "strength").agg(*sums).select(
        "signal", "strength", "firings", F.inline(F.array(*[f"_h{h}" for h in horizons])))
    # A few rows only: one per kind of signal, strength and horizon.
    baseline = F.max(F.when(F.col("signal").isNull(), F.col("mean_return_pct"))).over(Window.partitionBy("horizon"))
    return groups.withColumn("baseline_return_pct", baseline).filter("signal is not null").select(
        "signal", "strength", "horizon", "firings", "measured", "mean_return_pct", "positive_pct", "baseline_return_pct")


def signal_summary(signals: DataFrame) -> DataFrame:
    """One row: signal count, distinct symbols, sorted symbols and sorted 'symbol|signal|strength'."""
    return signals.agg(
        F.count(F.lit(1)).alias("signal_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.sort_array(F.collect_set("symbol")).alias("symbols"),
        F.sort_array(F.collect_list(F.concat_ws("|", "symbol", "signal", "strength"))).alias("signals"),
    )
