"""Ticker extraction, mention counting and snapshot ranking on small made-up posts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from quotelake.operators import mentions as mn

AS_OF = dt.datetime(2026, 3, 16, 12, tzinfo=dt.timezone.utc)


def found(spark, texts, ignore=()):
    df = spark.createDataFrame([("c", f"p{i}", None, t) for i, t in enumerate(texts)],
                               "community string, post_id string, position int, text string")
    ign = spark.createDataFrame([(i, s) for i, s in enumerate(ignore)], "position int, symbol string")
    rows = mn.text_mentions(df, ["post_id"], mn.exclusions(spark, ign)).collect()
    out = {}
    for r in rows:
        out.setdefault(r.post_id, {})[r.ticker] = r.mentions
    return [out.get(f"p{i}", {}) for i in range(len(texts))]


def test_extraction_rules(spark):
    got = found(spark, [
        "$AAPL, $TSLA. MSFT! GOOGL?", "$F", "F", "CEO IPO YOLO DD", "$AAPL and AAPL", "Aapl aapl ABCDEF",
        "$TSLA $TSLA TSLA", "GME GME $AMD", "$AI BRK.B éAB GME2", "", "$$AB x$CD", "ＡＢＣ 株AB AB株 (XY)",
    ])
    assert got[0] == {"AAPL": 1, "TSLA": 1, "MSFT": 1, "GOOGL": 1}
    assert got[1] == {"F": 1} and got[2] == {} and got[3] == {}
    assert got[4] == {"AAPL": 1} and got[5] == {}
    assert got[6] == {"TSLA": 2} and got[7] == {"AMD": 1, "GME": 1}
    assert got[8] == {"BRK": 1} and got[9] == {}
    assert got[10] == {"AB": 1, "CD": 1}
    assert got[11] == {"XY": 1}


def test_ignore_list_is_cleaned(spark):
    assert found(spark, ["$NVDA PLTR"], ignore=[" nvda\t"]) == [{"PLTR": 1}]


def test_trending_floor_and_ranks(spark):
    counts = spark.createDataFrame([("wsb", "AAPL", 10), ("wsb", "TSLA", 5), ("stocks", "AAPL", 3), ("stocks", "MSFT", 7),
                                    ("stocks", "RARE", 1)], "community string, ticker string, mentions long")
    t = [(r.ticker, r.mentions, r.rank) for r in mn.trending_tickers(counts, 2).orderBy("rank").collect()]
    assert t == [("AAPL", 13, 1), ("MSFT", 7, 2), ("TSLA", 5, 3)]
    top = mn.top_tickers_per_community(counts, 1).collect()
    assert {(r.community, r.ticker) for r in top} == {("wsb", "AAPL"), ("stocks", "MSFT")}


def test_snapshot_keeps_top_20(spark):
    counts = spark.createDataFrame([("c", f"T{i:02d}", 100 - i) for i in range(25)], "community string, ticker string, mentions long")
    rows = mn.snapshot_rows(mn.trending_tickers(counts, 1), mn.top_tickers_per_community(counts, 50), 20)
    by_scope = {r.scope: r["count"] for r in rows.groupBy("scope").count().collect()}
    assert by_scope == {"total": 25, "top_20": 20, "community": 25}
    doc = mn.snapshot_document(rows, AS_OF).select("total_unique_tickers", "top_20",
                                                   F.to_json("tickers").alias("text")).collect()[0]
    # The map keeps rank order, which is the order the JSON document lists its tickers in.
    assert doc.total_unique_tickers == 25 and len(doc.top_20) == 20 and doc.text.startswith('{"T00":100,"T01":99')
    empty = mn.snapshot_document(rows.limit(0), AS_OF).collect()[0]
    assert empty.total_unique_tickers == 0 and empty.tickers == {}


def test_posts_comments_and_lookback(spark):
    # Made-up forum listings and threads, one of them deliberately truncated.
    def post(pid, hours_ago, title, body=None):
        d = {"id": pid, "title": title, "created_utc": (AS_OF - dt.timedelta(hours=hours_ago)).timestamp()}
        if body is not None:
            d["selftext"] = body
        return {"kind": "t3", "data": d}
    listing = json.dumps({"kind": "Listing", "data": {"children": [post("a", 1, "$AAPL up", "and up"), post("b", 48, "$OLD")]}})
    refetch = json.dumps({"kind": "Listing", "data": {"children": [post("a", 1, "$AAPL up", "and up")]}})
    listings = spark.createDataFrame([(1, "wsb", AS_OF, listing), (2, "wsb", AS_OF, refetch), (3, "wsb", AS_OF, '{"kind": "Lis')],
                                     "listing_id long, community string, fetched_at timestamp, listing string")
    thread = json.dumps([{"kind": "Listing", "data": {"children": []}},
                         {"kind": "Listing", "data": {"children": [{"kind": "t1", "data": {"id": "x", "body": "NVDA"}},
                                                                   {"kind": "t1", "data": {"id": "y"}}]}}])
    threads = spark.createDataFrame([(1, "wsb", "a", AS_OF, thread), (2, "wsb", "b", AS_OF, thread),
                                     (3, "wsb", "z", AS_OF, '{"error": 500}')],
                                    "thread_id long, community string, post_id string, fetched_at timestamp, thread string")
    posts = mn.parse_posts(listings)
    assert {(r.post_id, r.text) for r in posts.collect()} == {("a", "$AAPL up and up"), ("b", "$OLD ")}
    comments = mn.parse_comments(threads)
    assert {(r.post_id, r.position, r.body) for r in comments.collect()} == {
        ("a", 0, "NVDA"), ("a", 1, ""), ("b", 0, "NVDA"), ("b", 1, "")}
    ex = mn.exclusions(spark, None)
    counts = {(r.ticker, r.mentions) for r in mn.scan_counts(posts, comments, ex, AS_OF).collect()}
    assert counts == {("AAPL", 1), ("NVDA", 1)}
