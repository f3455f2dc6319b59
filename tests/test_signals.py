"""The buy-signal rules on the two-row feature fixtures."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotelake.operators import signals, windows
from quotelake.settings import SignalSettings

PREV = dt.datetime(2025, 1, 14, tzinfo=dt.timezone.utc)
CURR = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)

# symbol: (prev, curr) with price, ma_7d, ma_30d, volatility_7d, price_momentum_7d
CASES = {
    "AAPL": ((180, 175, 178, 1.5, 2), (185, 182, 179, 1.2, 4)),
    "MSFT": ((400, 405, 402, 3, 0.5), (398, 403, 404, 3.5, -0.5)),
    "TEST": ((100, 105, 100, 1, 1), (102, 106, 101, 1, 1)),
    "TSLA": ((200, 195, 200, 3, 1), (220, 210, 205, 3, 7)),
    "SLOW": ((50, 49, 50, 1, 0.5), (51, 50, 50, 1, 2)),
    "BOUNCE": ((95, 96, 100, 2, -1), (102, 98, 100, 2, 5)),
    "STABLE": ((105, 103, 100, 1, 1), (107, 104, 100, 1, 1)),
    "WILD": ((100, 99, 98, 5, 2), (105, 101, 99, 4.5, 3)),
    "HOT": ((95, 96, 100, 1, 1), (105, 103, 100, 1, 5)),
}
EXPECTED = {
    ("AAPL", "Golden Cross", "strong"), ("AAPL", "Momentum Surge", "moderate"), ("AAPL", "Low Vol Uptrend", "moderate"),
    ("TEST", "Low Vol Uptrend", "moderate"),
    ("TSLA", "Golden Cross", "strong"), ("TSLA", "Momentum Surge", "strong"),
    ("SLOW", "Low Vol Uptrend", "moderate"),
    ("BOUNCE", "Momentum Surge", "moderate"), ("BOUNCE", "Oversold Bounce", "moderate"),
    ("STABLE", "Low Vol Uptrend", "moderate"),
    ("WILD", "Momentum Surge", "moderate"),
    ("HOT", "Golden Cross", "strong"), ("HOT", "Momentum Surge", "moderate"), ("HOT", "Oversold Bounce", "moderate"),
    ("HOT", "Low Vol Uptrend", "moderate"),
}


def features(spark, extra=()):
    rows = []
    for sym, (p, c) in CASES.items():
        for ts, v in ((PREV, p), (CURR, c)):
            rows.append((sym, ts, ts, float(v[0]), 1, float(v[1]), float(v[2]), float(v[3]), float(v[4])))
    rows += list(extra)
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, processed_at timestamp, price double, "
                                       "volume long, ma_7d double, ma_30d double, volatility_7d double, "
                                       "price_momentum_7d double").withColumn("place", F.unix_seconds("timestamp"))


def test_rules(spark):
    lone = [("LONE", CURR, CURR, 100.0, 1, 105.0, 100.0, 1.0, 5.0)]
    got = signals.buy_signals(features(spark, lone)).collect()
    assert {(r.symbol, r.signal, r.strength) for r in got} == EXPECTED
    surge = [r for r in got if r.symbol == "AAPL" and r.signal == "Momentum Surge"][0]
    assert surge.description == "7-day momentum at 4.0% (threshold: 3.0%)" and surge.momentum_7d == 4
    low = [r for r in got if r.symbol == "AAPL" and r.signal == "Low Vol Uptrend"][0]
    assert low.description == "Stable uptrend (vol: 1.20, momentum: 4.0%)" and low.ma_7d is None


def test_switches(spark):
    assert signals.buy_signals(features(spark), SignalSettings(enabled=False)).count() == 0
    only = signals.buy_signals(features(spark), signals.only(signals.GOLDEN_CROSS))
    assert {r.symbol for r in only.collect()} == {"AAPL", "TSLA", "HOT"}
    empty = features(spark).limit(0)
    assert signals.buy_signals(empty).count() == 0


def outcomes_by_hand(rows, horizons):
    """rows: symbol, place, price, ma_7d, ma_30d, volatility and momentum in order of place."""
    firings, everything = {}, {h: [] for h in horizons}
    for i, (symbol, _, price, ma7, ma30, vol, momentum) in enumerate(rows):
        own = [r for r in rows[i:] if r[0] == symbol]
        moves = {h: (own[h][2] - price) / price * 100 if h < len(own) and price else None for h in horizons}
        for h in horizons:
            everything[h] += [moves[h]] * (moves[h] is not None)
        before = [r for r in rows[:i] if r[0] == symbol][-1:]
        fired = []
        if before:
            (_, _, p_price, p_ma7, p_ma30, _, _), = before
            fired += [("Golden Cross", "strong")] * (p_ma7 <= p_ma30 and ma7 > ma30)
            fired += [("Momentum Surge", "strong" if momentum >= 6 else "moderate")] * (momentum >= 3)
            fired += [("Oversold Bounce", "moderate")] * (p_price < p_ma30 and price > ma30)
            fired += [("Low Vol Uptrend", "moderate")] * (vol < 2 and momentum >= 1)
        for kind in fired:
            for h in horizons:
                firings.setdefault((*kind, h), []).append(moves[h])
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    out = {}
    for (signal, strength, h), moves in firings.items():
        known = [m for m in moves if m is not None]
        out[signal, strength, h] = (len(moves), len(known), mean(known), mean([100.0 * (m > 0) for m in known]), mean(everything[h]))
    return out


@pytest.mark.parametrize("bits", [4, 10])
def test_outcomes_equal_plain_python(spark, monkeypatch, bits):
    """Made-up features; also with a symbol cut at every 16 rows."""
    monkeypatch.setattr(signals, "CHUNK_BITS", bits)
    monkeypatch.setattr(windows, "MIN_BLOCK", 0)
    pick, rows = random.Random(3), []
    for symbol, n in (("A", 70), ("B", 9), ("C", 1)):
        rows += [(symbol, i + 8, float(pick.choice([0, 98, 99, 101, 102])), pick.uniform(99, 101), 100.0, pick.uniform(1, 3), pick.uniform(-4, 8))
                 for i in range(n)]
    table = spark.createDataFrame(rows, "symbol string, place bigint, price double, ma_7d double, ma_30d double, volatility_7d double, "
                                        "price_momentum_7d double").withColumns({c: F.lit(CURR) for c in ("timestamp", "processed_at")})
    got = {tuple(r)[:3]: tuple(r)[3:] for r in signals.signal_outcomes(table, horizons=(3, 30)).collect()}
    want = outcomes_by_hand(rows, (3, 30))
    assert got.keys() == want.keys()
    for kind, values in want.items():
        assert got[kind] == pytest.approx(values), kind


def test_nan_is_not_a_signal(spark):
    nan = [("NAN", PREV, PREV, 1.0, 1, 1.0, 1.0, 1.0, 1.0), ("NAN", CURR, CURR, 1.0, 1, 1.0, 1.0, float("nan"), float("nan"))]
    got = signals.buy_signals(features(spark, nan)).filter("symbol = 'NAN'").count()
    assert got == 0


def test_summary(spark):
    s = signals.signal_summary(signals.buy_signals(features(spark))).collect()[0]
    assert s.signal_count == 15 and s.symbol_count == 8 and s.symbols == sorted(s.symbols)
    e = signals.signal_summary(signals.buy_signals(features(spark).limit(0))).collect()[0]
    assert (e.signal_count, e.symbol_count, e.symbols, e.signals) == (0, 0, [], [])
