"""Scheduled scans and the lists they change: one plan for many scans, and stores that outlive a run."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake import tables
from quotelake.operators import mentions as mn
from quotelake.operators import trending as tr
from quotelake.plans import forum
from quotelake.sources import lists as stored

UTC = dt.timezone.utc
MIDDLE = dt.datetime(2026, 3, 10, 17, tzinfo=UTC)
END = dt.datetime(2026, 5, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return [read(spark, sf0001) for read in (tables.listings, tables.threads, tables.ignore_list)]


@pytest.fixture(scope="module")
def whole_store(spark, inputs, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("whole"))
    forum.run_scans(spark, *inputs, f"{store}/trending")
    return f"{store}/trending"


def test_scan_times_follow_new_york(spark):
    created = [dt.datetime(2026, 3, 7, 22, 0), dt.datetime(2026, 3, 8, 4, 0), dt.datetime(2026, 11, 1, 12, 0)]
    rows = spark.createDataFrame([(c.replace(tzinfo=UTC),) for c in created], "created timestamp")
    got = [r[0] for r in rows.select(F.transform(F.array_sort(mn.scheduled_scans(F.col("created"))), lambda t: F.date_format(t, "dd HH"))).collect()]
    assert got == [["07 23", "08 05", "08 10", "08 16", "08 22"], ["08 05", "08 10", "08 16", "08 22", "09 04"],
                   ["01 17", "01 23", "02 05", "02 11"]]


def test_series_equals_single_scans(spark, inputs, whole_store):
    """The kept scan of some dates, counted again by itself."""
    got = {}
    for r in forum.stored_trending(spark, whole_store).collect():
        got.setdefault(r.scan_timestamp.replace(tzinfo=UTC), []).append((r.rank, r.ticker, r.mentions))
    posts, comments = mn.parse_posts(inputs[0]), mn.parse_comments(inputs[1])
    assert len(got) > 5
    for at in sorted(got)[::len(got) // 3]:
        one = mn.trending_tickers(mn.scan_counts(posts, comments, mn.exclusions(spark, inputs[2]), at))
        assert sorted(got[at]) == sorted((r["rank"], r.ticker, r.mentions) for r in one.collect())


def test_split_and_repeated_runs_leave_the_same_store(spark, inputs, whole_store, tmp_path):
    for after, until in ((None, MIDDLE), (MIDDLE, END), (dt.datetime(2026, 4, 1, tzinfo=UTC), END)):
        forum.run_scans(spark, *inputs, f"{tmp_path}/split", after, until)
    one, other = (sorted(map(tuple, forum.stored_trending(spark, s).collect())) for s in (whole_store, f"{tmp_path}/split"))
    assert one == other


def upkeep_by_hand(watchlist, edits, scans):
    """Edits (time, id, ticker, action) and scans (time, [(ticker, mentions)]) applied one after the other."""
    events = [(t, 0, i, ticker, action == "add", None) for t, i, ticker, action in edits]
    events += [(t, 1, rank, ticker, True, n) for t, top in scans for rank, (ticker, n) in enumerate(top[:5]) if n >= 10]
    current, log = list(watchlist), []
    for at, scan, _, ticker, on, mentions in sorted(events, key=lambda e: e[:3]):
        if on != (ticker in current):
            current = current + [ticker] if on else [s for s in current if s != ticker]
            log.append((len(log) + 1, at, ticker, "enabled" if on else "disabled", "reddit" if scan else "user", mentions))
    return current, log


def test_upkeep_equals_a_replay_and_goes_on_where_it_stopped(spark, sf0001, inputs, tmp_path):
    edits, watchlist = tables.list_edits(spark, sf0001), tables.watchlist(spark, sf0001)
    begin = dt.datetime(2026, 1, 1, tzinfo=UTC)
    results = []
    for name, ends in (("one", [END]), ("two", [MIDDLE, END, END])):
        root = f"{tmp_path}/{name}"
        stored.write_list_file(watchlist, root, begin)
        for until in ends:
            log = forum.run_upkeep(spark, edits, *inputs, root, until).orderBy("seq").collect()
        results.append(([r.symbol for r in stored.read_latest_list(spark, root).orderBy("position").collect()],
                        [(r.seq, r.changed_at.replace(tzinfo=UTC), *r[2:]) for r in log]))
    assert results[0] == results[1]

    asked = [(r.requested_at.replace(tzinfo=UTC), r.edit_id, r.ticker.strip().upper(), r.action) for r in edits.collect()
             if r.list_name == "watchlist" and r.source == "user" and r.ticker.strip()]
    scans, snapshots = forum._series(spark, *inputs, forum.DEFAULT.mentions, None, None)
    found = {}
    for r in snapshots.filter("scope = 'total'").orderBy("rank").collect():
        found.setdefault(r.scan_timestamp.replace(tzinfo=UTC), []).append((r.ticker, r.mentions))
    assert results[0] == upkeep_by_hand([r.symbol for r in watchlist.orderBy("position").collect()], asked, list(found.items()))
    assert Counter(x[4] for x in results[0][1])["user"] > 0


def test_list_files(spark, tmp_path):
    root = str(tmp_path)
    assert stored.latest_version(spark, root) is None and stored.read_latest_list(spark, root).count() == 0
    for day, symbols in ((1, ["B", "A "]), (2, [])):
        rows = spark.createDataFrame(list(enumerate(symbols)), "position int, symbol string")
        stored.write_list_file(rows, root, dt.datetime(2026, 1, day, tzinfo=UTC))
        files = list(tmp_path.glob(f"list/version=2026010{day}T000000/part-*"))
        assert [json.loads(f.read_text()) for f in files] == [symbols]
        assert [r.symbol for r in stored.read_latest_list(spark, root).orderBy("position").collect()] == symbols


def test_price_moves_around_a_weekend(spark):
    day = lambda d: dt.date(2026, 3, d)
    daily = spark.createDataFrame([("A", day(6), 100.0), ("A", day(9), 110.0), ("A", day(2), 1.0), ("Z", day(6), 0.0), ("Z", day(9), 5.0)],
                                  "symbol string, date date, avg_price double")
    rows = spark.createDataFrame([(day(d), "tickers", t, n) for d, t, n in (
        (7, "A", 5), (8, "A", 6), (6, "A", 7), (9, "A", 8), (1, "A", 9), (7, "NONE", 1), (7, "Z", 1))] + [(day(7), "top_20", "A", 5)],
        "scan_date date, scope string, ticker string, mentions bigint")
    got = {(r.scan_date.day, r.ticker): tuple(r)[2:] for r in tr.price_moves(rows, daily).collect()}
    move = (day(6), 100.0, day(9), 110.0, pytest.approx(10.0))
    assert got == {(7, "A"): (5, *move), (8, "A"): (6, *move), (6, "A"): (7, *move), (9, "A"): (8, day(9), 110.0, None, None, None),
                   (1, "A"): (9, None, None, day(2), 1.0, None), (7, "NONE"): (1, None, None, None, None, None),
                   (7, "Z"): (1, day(6), 0.0, day(9), 5.0, None)}


@pytest.mark.parametrize("spoil", [lambda s: s + " x", lambda s: s + "{}", lambda s: s.replace('"', "'"), lambda s: s[:-1]])
def test_documents_that_are_not_json_give_no_rows(spark, spoil):
    """Made-up documents, each spoilt in one way."""
    post = '{"kind":"Listing","data":{"children":[{"kind":"t3","data":{"id":"p","title":"$ABC","created_utc":1.0}}]}}'
    thread = '[{"data":{"children":[]}},{"data":{"children":[{"kind":"t1","data":{"id":"c","body":"$ABC"}}]}}]'
    at = dt.datetime(2026, 3, 1, tzinfo=UTC)
    for text, parse, schema in ((post, mn.parse_posts, "listing_id bigint, community string, fetched_at timestamp, listing string"),
                                (thread, mn.parse_comments, "thread_id bigint, community string, post_id string, fetched_at timestamp, thread string")):
        row = lambda s: (1, "c", at, s) if text is post else (1, "c", "p", at, s)
        assert parse(spark.createDataFrame([row(text)], schema)).count() == 1
        assert parse(spark.createDataFrame([row(spoil(text))], schema)).count() == 0
    snapshot = [(1, at, at.date(), spoil('{"tickers":{"A":1}}'))]
    assert tr.kept_snapshots(spark.createDataFrame(snapshot, "scan_id bigint, scan_timestamp timestamp, scan_date date, document string")).count() == 0
