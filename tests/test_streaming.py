"""Streams equal their batch forms, also across a stop and restart from the checkpoint."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from quotelake import schemas, tables
from quotelake.operators import ingest
from quotelake.operators import mentions as mn
from quotelake.streaming import mentions as smn
from quotelake.streaming import quotes as sq


def _halves(df, col):
    mid = df.select(F.percentile_approx(col, 0.5)).first()[0]
    return df.filter(F.col(col) <= mid), df.filter(F.col(col) > mid)


def test_quote_stream_equals_batch(spark, sf0001):
    payloads = tables.payloads(spark, sf0001)
    root = tempfile.mkdtemp(prefix="quote-stream-")
    src = os.path.join(root, "in")
    first, second = _halves(payloads, "arrived_at")
    # The second half repeats some fetches of the first: redeliveries across batches add nothing.
    first.coalesce(1).write.parquet(src, mode="append")
    sq.run_to_end(sq.start_quote_stream(spark, src, f"{root}/store", f"{root}/rejects", f"{root}/cp"))
    second.unionByName(first.orderBy("fetch_id").limit(5)).orderBy("arrived_at").coalesce(1).write.parquet(src, mode="append")
    sq.run_to_end(sq.start_quote_stream(spark, src, f"{root}/store", f"{root}/rejects", f"{root}/cp"))
    got = sq.read_stream_store(spark, f"{root}/store")
    want = ingest.enrich(ingest.accepted(ingest.classify(ingest.parse_quote_payloads(ingest.distinct_fetches(payloads)))))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    rejects = spark.read.parquet(f"{root}/rejects")
    assert rejects.count() == ingest.rejects(ingest.classify(ingest.parse_quote_payloads(ingest.distinct_fetches(payloads)))).count()


def test_mention_stream_equals_batch(spark, sf0001):
    listings, threads = tables.listings(spark, sf0001), tables.threads(spark, sf0001)
    exclude = mn.exclusions(spark, tables.ignore_list(spark, sf0001))
    root = tempfile.mkdtemp(prefix="mention-stream-")
    l1, l2 = _halves(listings, "fetched_at")
    t1, t2 = _halves(threads, "fetched_at")
    l1.write.parquet(f"{root}/l", mode="append")
    t1.write.parquet(f"{root}/t", mode="append")
    sq.run_to_end(smn.start_mention_stream(spark, f"{root}/l", f"{root}/t", exclude, f"{root}/out", f"{root}/cp"))
    l2.write.parquet(f"{root}/l", mode="append")
    t2.write.parquet(f"{root}/t", mode="append")
    sq.run_to_end(smn.start_mention_stream(spark, f"{root}/l", f"{root}/t", exclude, f"{root}/out", f"{root}/cp"))
    got = smn.read_window_counts(spark, f"{root}/out")
    posts = mn.parse_posts(listings)
    want = mn.window_counts(posts, mn.comment_texts_by_post(threads), exclude)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_edited_posts_take_their_old_text_back(spark, tmp_path):
    """Made-up listings: a post is edited before and after a restart, and an old listing comes late."""
    at = lambda hour: dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)
    post = lambda id_, text: {"kind": "t3", "data": {"id": id_, "title": text, "created_utc": at(3).timestamp()}}
    listing = lambda number, hour, *posts: (number, "c", at(hour), json.dumps({"kind": "Listing", "data": {"children": posts}}))
    runs = [[listing(1, 5, post("p", "$AAA $AAA"), post("q", "$CCC")), listing(2, 6, post("p", "$BBB"))],
            [listing(4, 9, post("p", "$DDD $AAA")), listing(3, 7, post("p", "$EEE"), post("q", "nothing left"))]]
    thread = json.dumps([{"data": {"children": []}}, {"data": {"children": [{"kind": "t1", "data": {"id": "k", "body": "$FFF"}}]}}])
    threads = spark.createDataFrame([(1, "c", "p", at(5), thread), (2, "c", "unknown", at(5), thread)], schemas.COMMENT_THREAD)
    exclude, seen = mn.exclusions(spark, None), []
    threads.coalesce(1).write.parquet(f"{tmp_path}/t")
    for rows in runs:
        seen += rows
        spark.createDataFrame(rows, schemas.POST_LISTING).coalesce(1).write.parquet(f"{tmp_path}/l", mode="append")
        sq.run_to_end(smn.start_mention_stream(spark, f"{tmp_path}/l", f"{tmp_path}/t", exclude, f"{tmp_path}/out", f"{tmp_path}/cp"))
        got = smn.read_window_counts(spark, f"{tmp_path}/out")
        want = mn.window_counts(mn.parse_posts(spark.createDataFrame(seen, schemas.POST_LISTING)), mn.comment_texts_by_post(threads), exclude)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    assert {r.ticker for r in got.select("ticker").collect()} == {"DDD", "AAA", "FFF"}
