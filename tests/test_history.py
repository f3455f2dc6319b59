"""Gaps, bars, revisions, correlations and mention surges on small tables made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.operators import bars, history, mentions

MONDAY = dt.datetime(2026, 3, 2, 15, 0, tzinfo=dt.timezone.utc)
NAN = float("nan")


def quotes(spark, rows):
    """Rows of (symbol, days after Monday, price, days until processed)."""
    day = dt.timedelta(days=1)
    return spark.createDataFrame([(s, MONDAY + d * day, MONDAY + (d + late) * day, p, 10) for s, d, p, late in rows],
                                 "symbol string, timestamp timestamp, processed_at timestamp, price double, volume bigint")


def test_gaps_skip_weekends_and_reach_the_latest_day(spark):
    # B is seen on Monday, Thursday and Saturday; A on every day but Wednesday, when nobody is, up to next Tuesday.
    table = quotes(spark, [("A", d, 1.0, 0) for d in (0, 1, 3, 4, 7, 8)] + [("B", d, 1.0, 9) for d in (0, 3, 3, 5)])
    got = [(r.symbol, r.first_missing.day, r.last_missing.day, r.missing_days, r.still_open, [d.day for d in r.days])
           for r in history.quote_gaps(table).orderBy("first_missing").collect()]
    assert got == [("B", 3, 3, 1, False, [3]), ("B", 6, 10, 3, True, [6, 9, 10])]
    assert history.quote_gaps(table.limit(0)).collect() == []


def test_revisions_merge_what_was_known(spark):
    table = quotes(spark, [("A", 0, 1.0, 0), ("A", 0, 3.0, 2), ("A", 0, NAN, 2), ("A", 0, 8.0, 5), ("N", 0, NAN, 0), ("N", 0, 4.0, 1)])
    got = {(r.symbol, r.known_from.day): r for r in history.daily_stats_revisions(table).collect()}
    assert {k: (r.known_to and r.known_to.day, r.avg_price, r.data_points, r.total_volume) for k, r in got.items()} == {
        ("A", 2): (4, 1.0, 1, 10), ("A", 4): (7, 2.0, 3, 30), ("A", 7): (None, 4.0, 4, 40), ("N", 2): (3, None, 1, 10), ("N", 3): (None, 4.0, 2, 20)}
    assert got["A", 2].volatility is None and got["A", 7].volatility == pytest.approx(13 ** 0.5)


def test_bars_and_correlations(spark):
    table = quotes(spark, [("W", 0, 1.0, 0), ("W", 0, 2.0, 1), ("W", 1, 4.0, 0), ("W", 2, 4.0, 0), ("W", 7, 8.0, 0), ("W", 7, NAN, 1)]
                   + [("X", d, p, 0) for d, p in ((0, 8.0), (1, 4.0), (2, 4.0), (7, 2.0))] + [("ONE", 0, 5.0, 0)]
                   + [("FLAT", d, 3.0, 0) for d in (0, 1, 2)])
    made = bars.price_bars(table)
    weeks = [(r.bar_start.day, r.open, r.high, r.low, r.close, r.quotes, r.change_pct)
             for r in made.filter("symbol = 'W' and bar = 'week'").orderBy("bar_start").collect()]
    assert weeks == [(2, 1.0, 4.0, 1.0, 4.0, 4, None), (9, 8.0, 8.0, 8.0, 8.0, 1, 100.0)]
    watch = spark.createDataFrame([("W",), ("W",), ("ABSENT",)], "symbol string")
    got = {(r.watchlist_symbol, r.symbol): (r.shared_days, r.correlation)
           for r in bars.watchlist_correlations(made.filter("bar = 'day'"), watch).collect()}
    assert got == {("W", "X"): (3, pytest.approx(-1.0)), ("W", "FLAT"): (2, None)}


def test_surges_equal_plain_python(spark):
    seen = Counter({(d, t): (d * k) % 5 for d in range(12) for k, t in enumerate("ABCD", 1) if (d * k) % 5})
    posts = spark.range(12).select(F.lit("c").alias("community"), F.col("id").cast("string").alias("post_id"),
                                   (F.lit(MONDAY) + F.make_dt_interval(F.col("id").cast("int"))).alias("created_at"))
    found = spark.createDataFrame([("c", str(d), t, n) for (d, t), n in seen.items()] + [("c", "unknown post", "A", 99)],
                                  "community string, post_id string, ticker string, mentions bigint")
    want = []
    for day in range(min(d for d, _ in seen) + 7, 12):
        rows = [(7 * n - sum(seen[b, t] for b in range(day - 7, day)), t, n) for (d, t), n in seen.items() if d == day]
        want += [(day, t, n, 7 * n - s, s / 7, i) for i, (s, t, n) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), 1)]
    got = [((r.date - MONDAY.date()).days, *r[1:]) for r in mentions.mention_surges(found, posts).orderBy("date", "rank").collect()]
    assert got == want
