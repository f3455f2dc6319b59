"""Daily statistics, volatility and features on hand-derived series, and histories cut into blocks."""

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators import analytics, signals, windows
from quotelake.schemas import PROCESSED_QUOTE

DAY = dt.datetime(2026, 3, 2, 14, 0, tzinfo=dt.timezone.utc)


def quotes(spark, symbol, prices, volumes=None, step=dt.timedelta(minutes=5), pc=100.0, start=DAY):
    rows = []
    for i, p in enumerate(prices):
        ts = start + i * step
        v = volumes[i] if volumes else 1000
        rows.append((symbol, ts, float(p), v, float(p), p + 1.0, p - 1.0, pc, p - pc,
                     round((p - pc) / pc * 100, 4), ts.date(), ts.hour, ts.strftime("%A"), "1.0.0", ts))
    return spark.createDataFrame(rows, PROCESSED_QUOTE)


def test_daily_stats(spark):
    r = analytics.daily_stats(quotes(spark, "X", [100, 102, 104], [10, 20, 30])).collect()[0]
    assert (r.avg_price, r.volatility, r.total_volume, r.data_points, r.daily_range) == (102, 2, 60, 3, 4)
    assert r.range_pct == pytest.approx(3.921569, abs=1e-6)
    one = analytics.daily_stats(quotes(spark, "Y", [100])).collect()[0]
    assert one.volatility is None and one.daily_range == 0


def test_volatility_metrics(spark):
    r = analytics.volatility_metrics(quotes(spark, "X", [100, 102, 104], [10, 20, 30])).collect()[0]
    assert r.daily_volatility == pytest.approx(0.000272, abs=1e-6)
    assert r.annualized_volatility == pytest.approx(0.004316, abs=1e-6)
    assert r.intraday_range_pct == pytest.approx(5.882353, abs=1e-6)
    assert r.atr_approx == pytest.approx(3.333333, abs=1e-6)
    assert r.volume_volatility == 10 and r.large_moves_count == 2 and r.volatility_rank == 1


def test_features_and_surge(spark):
    f = analytics.ml_features(quotes(spark, "X", range(100, 109))).orderBy("timestamp").collect()
    assert [r.price for r in f] == [107, 108]
    assert [(r.price_lag_7, r.ma_7d, r.ma_30d) for r in f] == [(100, 104, 103.5), (101, 105, 104.0)]
    assert f[0].volatility_7d == pytest.approx(2.160247, abs=1e-6)
    assert f[1].volatility_30d == pytest.approx(2.738613, abs=1e-6)
    assert f[1].price_momentum_7d == pytest.approx(6.930693, abs=1e-6)
    s = signals.buy_signals(analytics.ml_features(quotes(spark, "X", range(100, 109)))).collect()
    assert [(r.signal, r.strength) for r in s] == [("Momentum Surge", "strong")]


def test_row_count_invariant(spark):
    df = quotes(spark, "A", range(100, 103)).unionByName(quotes(spark, "B", range(50, 70)))
    counts = {r.symbol: r["count"] for r in analytics.ml_features(df).groupBy("symbol").count().collect()}
    assert counts == {"B": 13}


@pytest.mark.parametrize("partitions", [2, 7, 187])
def test_cut_histories_equal_plain_windows(spark, monkeypatch, partitions):
    """One symbol's single day over many blocks, some shorter than a frame, with bursts, a gap and repeated quotes."""
    monkeypatch.setattr(windows, "MIN_BLOCK", 0)
    pick = random.Random(partitions)
    parts = [quotes(spark, "HOT", [100 + pick.uniform(-5, 5) for _ in range(n)], step=dt.timedelta(minutes=60 / n),
                    start=DAY.replace(hour=h)) for h, n in ((0, 3), (1, 1), (2, 40), (5, 25), (6, 1), (7, 60), (8, 12))]
    df = reduce(DataFrame.unionByName, [*parts, parts[3], quotes(spark, "COLD", range(10, 30), step=dt.timedelta(minutes=2))])
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        blocks = windows.key_blocks(df.select(F.col("symbol").alias("_owner"), windows.hours("timestamp").alias("_chunk")), 29).collect()
        got = analytics.ml_features(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert {b._owner for b in blocks} == {"HOT"} and len(blocks) == {2: 2, 7: 4, 187: 7}[partitions]
    w = Window.partitionBy("symbol").orderBy(*analytics.QUOTE_ORDER)
    plain = df.select("symbol", F.row_number().over(w).alias("place"), F.lag("price", 7).over(w).alias("price_lag_7"),
                      F.avg("price").over(w.rowsBetween(-29, 0)).alias("ma_30d")).filter("place > 7").collect()
    values = lambda rows: sorted((r.symbol, r.place, r.price_lag_7, r.ma_30d) for r in rows)
    assert values(got) == values(plain) and len(got) == 167 - 7 + 13


def test_results_do_not_depend_on_partitioning(spark):
    df = quotes(spark, "A", range(100, 140)).unionByName(quotes(spark, "B", range(140, 100, -1)))
    a = analytics.ml_features(df.repartition(7))
    b = analytics.ml_features(df.coalesce(1))
    assert a.exceptAll(b).count() == 0
