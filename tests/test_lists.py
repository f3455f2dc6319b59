"""List edits as set operations, watchlist growth and the numbering helper."""

import datetime as dt

from pyspark.sql import functions as F

from quotelake.operators import lists as lst
from quotelake.operators.common import sequence_number

T0 = dt.datetime(2026, 3, 16, 9, tzinfo=dt.timezone.utc)


def lists_df(spark, watch, ignore=()):
    w = spark.createDataFrame(list(enumerate(watch)), "position int, symbol string")
    i = spark.createDataFrame(list(enumerate(ignore)), "position int, symbol string")
    return lst.stored_lists(w, i)


def edits_df(spark, edits):
    rows = [(i, name, t, a, "user", T0 + dt.timedelta(seconds=s)) for i, (name, t, a, s) in enumerate(edits)]
    return spark.createDataFrame(rows, "edit_id long, list_name string, ticker string, action string, source string, requested_at timestamp")


def test_edits(spark):
    stored = lists_df(spark, ["AAPL", "VNTA ", "MSFT"], ["BRQ"])
    e = edits_df(spark, [
        ("watchlist", " nvda\n", "add", 1), ("watchlist", "NVDA", "add", 2), ("watchlist", "\t", "add", 3),
        ("watchlist", "aapl", "remove", 4), ("watchlist", "ZZZ", "remove", 5), ("watchlist", "AAPL", "add", 6),
        ("ignore", "brq", "remove", 7), ("ignore", "wsb", "add", 8), ("watchlist", "vnta", "remove", 9),
    ])
    eff = lst.effective_edits(stored, e)
    final = {(r.list_name, r.position): r.symbol for r in lst.final_lists(stored, eff).collect()}
    assert final == {("watchlist", 0): "VNTA ", ("watchlist", 1): "MSFT", ("watchlist", 2): "NVDA",
                     ("watchlist", 3): "AAPL", ("ignore", 0): "WSB"}
    log = lst.change_log(eff).orderBy("list_name", "seq").collect()
    assert [(r.list_name, r.seq, r.ticker, r.action) for r in log] == [
        ("ignore", 1, "BRQ", "un-ignored"), ("ignore", 2, "WSB", "ignored"),
        ("watchlist", 1, "NVDA", "enabled"), ("watchlist", 2, "AAPL", "disabled"), ("watchlist", 3, "AAPL", "enabled")]


def test_grow_watchlist(spark):
    def run(watch, trending, top_n):
        w = spark.createDataFrame(list(enumerate(watch)), "position int, symbol string")
        t = spark.createDataFrame([(s, m, i + 1) for i, (s, m) in enumerate(trending)], "ticker string, mentions long, rank int")
        d = lst.grow_watchlist(w, t, top_n, 10)
        return {r.ticker: r.status for r in d.collect()}, [r.symbol for r in lst.enlarged_watchlist(w, d).orderBy("position").collect()]
    assert run(["AAPL", "MSFT"], [("NVDA", 50), ("TSLA", 30), ("AAPL", 20)], 5)[1] == ["AAPL", "MSFT", "NVDA", "TSLA"]
    assert run(["AAPL", "TSLA"], [("AAPL", 50), ("TSLA", 30)], 5)[0] == {"AAPL": "already_in_watchlist", "TSLA": "already_in_watchlist"}
    assert run([], [("NVDA", 5)], 5)[0] == {"NVDA": "below_threshold"}
    assert run([], [(f"T{i}", 100 - 10 * i) for i in range(6)], 3)[1] == ["T0", "T1", "T2"]
    assert run(["AAPL"], [("AAPL", 50), ("NVDA", 40)], 1)[1] == ["AAPL"]


def test_sequence_number_spans_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("k")).repartition(9)
    out = sequence_number(df, [F.col("k")], group=["g"], name="n")
    bad = out.groupBy("g").agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("*").alias("c"),
                               F.count_distinct("n").alias("d")).filter("lo != 1 or hi != c or d != c")
    assert bad.count() == 0
    w = out.filter("g = 1").orderBy("k").select("n").collect()
    assert [r.n for r in w] == list(range(1, len(w) + 1))
