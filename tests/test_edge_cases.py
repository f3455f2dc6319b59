"""Inputs that are rare or missing in the usual tables. All rows here are made up."""

import datetime as dt
import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake import tables
from quotelake.operators import ingest
from quotelake.operators import trending as tr
from quotelake.plans import lists, market, reports
from quotelake.sources.quotes import normalize_timestamps
from quotelake.streaming import quotes as sq

QUOTE = {"05. price": "10.5", "06. volume": "7"}


@pytest.mark.parametrize("first", ["ns", "us"])
def test_old_and_new_files_in_one_folder(spark, sf0001, tmp_path, first):
    rows = pq.read_table(f"{sf0001}/processed_quotes.parquet").slice(0, 6).cast(tables.quotes(spark, sf0001).limit(0).toArrow().schema)
    micros = [-1_000_001, 5, 10**15, 1, 2, 3]
    at = rows.schema.get_field_index("timestamp")
    (tmp_path / "in").mkdir()
    for name, unit in zip("ab", (first, {"ns": "us", "us": "ns"}[first])):
        values = np.array(micros, "datetime64[us]").astype(f"datetime64[{unit}]")
        table = rows.set_column(at, "timestamp", pa.array(values, pa.timestamp(unit, "UTC")))
        pq.write_table(table, tmp_path / "in" / f"{name}.parquet", coerce_timestamps=None, version="2.6")
    out = normalize_timestamps(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(r[0] for r in out.select(F.unix_micros("timestamp")).collect()) == sorted(micros * 2)


def test_missing_lists_are_empty(spark, tmp_path):
    assert lists.read_symbol_lists(spark, str(tmp_path)).count() == 0


def snapshots(spark, documents):
    rows = [(i, dt.datetime(2026, 3, d, 9, tzinfo=dt.timezone.utc), dt.date(2026, 3, d), json.dumps(doc))
            for i, (d, doc) in enumerate(documents.items())]
    return tr.kept_snapshots(spark.createDataFrame(rows, "scan_id bigint, scan_timestamp timestamp, scan_date date, document string"))


def test_an_empty_snapshot_is_still_the_days_snapshot(spark):
    kept = snapshots(spark, {15: {"tickers": {"ABCDE": 4}, "top_20": {"ABCDE": 4}}, 16: {"tickers": {}, "top_20": {}}})
    assert tr.current_trending(kept, dt.date(2026, 3, 16)).count() == 0
    history = {tuple(r) for r in tr.trending_history(kept, dt.date(2026, 3, 16)).select("date", "ticker", "mentions").collect()}
    assert history == {(dt.date(2026, 3, 15), "ABCDE", 4), (dt.date(2026, 3, 16), "ABCDE", 0)}


def payloads(spark, texts):
    at = dt.datetime(2026, 3, 2, 15, tzinfo=dt.timezone.utc)
    rows = [(i, "ABCDE", at, at - dt.timedelta(hours=30 * i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "fetch_id bigint, symbol string, fetched_at timestamp, arrived_at timestamp, payload string")


def test_malformed_responses(spark):
    good = json.dumps({"Global Quote": QUOTE})
    texts = [good, f" {good}\n", good + " and more", good + "]", good.replace('"', "'"), json.dumps({"Global Quote": json.dumps(QUOTE)}),
             json.dumps({"Global Quote": QUOTE | {"06. volume": "5\n"}}), "[]", "", json.dumps({"Global Quote": {}}), good[:-3]]
    got = ingest.parse_quote_payloads(payloads(spark, texts)).orderBy("fetch_id").collect()
    bad = "parse_error"
    assert [r.error_class for r in got] == [None, None, bad, bad, bad, "no_quote", bad, bad, bad, "no_quote", bad]


def test_stream_keeps_fetches_that_come_late(spark, tmp_path):
    """Each file lands more than a day behind the one before; a copy comes after a restart."""
    rows = payloads(spark, [json.dumps({"Global Quote": QUOTE})] * 4)
    paths = [str(tmp_path / name) for name in ("in", "store", "rejects", "checkpoint")]
    for ids in ([0], [1], [2, 0], [3, 1]):
        rows.filter(F.col("fetch_id").isin(ids)).coalesce(1).write.mode("append").parquet(paths[0])
        sq.run_to_end(sq.start_quote_stream(spark, *paths))
    assert sorted(r.fetch_id for r in sq.read_stream_store(spark, paths[1]).collect()) == [0, 1, 2, 3]


def test_lineage_of_fetches_ingested_twice(spark, tmp_path):
    rows = payloads(spark, [json.dumps({"Global Quote": QUOTE})] * 3)
    for run in ("first", "second"):
        lineage = market.ingest_payloads(rows, str(tmp_path / run), store=str(tmp_path / "store")).lineage
        assert lineage.count() == 6 and lineage.select("fetch_id", "format").distinct().count() == 6


def test_reports_over_the_whole_store(spark, sf0001):
    quotes = tables.quotes(spark, sf0001).collect()
    moved = [abs((q.price - q.previous_close) / q.previous_close) for q in quotes if q.previous_close and q.price > 0]
    events = market.quote_anomaly_history(spark, sf0001).collect()
    assert len(events) == sum(m > 0.2 for m in moved) and sum(e.severity == "high" for e in events) == sum(m > 0.3 for m in moved)
    chart = reports.symbol_chart(spark, sf0001).collect()
    assert len(chart) == market.ml_features_job(spark, sf0001).filter("symbol = 'QRLX'").count() > 0
    assert [r.timestamp for r in chart] == sorted(r.timestamp for r in chart)
    volume = {}
    for q in quotes:
        key = q.timestamp.astimezone(dt.timezone.utc).date(), q.symbol
        volume[key] = volume.get(key, 0) + q.volume
    order = sorted(volume, key=lambda k: (k[0], -volume[k], k[1]))
    got = sorted(reports.daily_volume_leaders(spark, sf0001).collect(), key=lambda r: (r.date, r["rank"]))
    assert [(r.date, r.symbol) for r in got] == order and all(r.total_volume == volume[r.date, r.symbol] for r in got)
