"""Payload parsing, validation, enrichment and anomalies on hand-made responses."""

import datetime as dt
import json

from pyspark.sql import functions as F

from quotelake import tables
from quotelake.operators import ingest
from quotelake.plans import market

T = dt.datetime(2025, 1, 15, 10, 30, tzinfo=dt.timezone.utc)


def quote(**over):
    q = {"01. symbol": "TEST", "02. open": "148.0", "03. high": "152.0", "04. low": "147.0", "05. price": "150.0",
         "06. volume": "1000000", "08. previous close": "149.0", "09. change": "1.0", "10. change percent": "0.67%"}
    for k, v in over.items():
        if v is None:
            q.pop(k, None)
        else:
            q[k] = v
    return json.dumps({"Global Quote": q})


def run(spark, payloads):
    rows = [(i, "TEST", T, T, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "fetch_id long, symbol string, fetched_at timestamp, arrived_at timestamp, payload string")
    return {r.fetch_id: r for r in ingest.classify(ingest.parse_quote_payloads(df)).collect()}


def test_error_classes_in_order(spark):
    got = run(spark, [
        json.dumps({"Error Message": "bad", "Note": "x"}),
        json.dumps({"Note": "slow down", "Global Quote": {}}),
        "{}",
        json.dumps({"Global Quote": {}}),
        json.dumps({"Global Quote": "text"}),
        '{"Global Quote": {"05. price": "1',          # truncated on purpose
        "[1, 2]",
        quote(**{"05. price": "abc"}),
        quote(**{"06. volume": "1.5"}),
        quote(**{"06. volume": "12,400"}),
        quote(**{"05. price": ""}),
    ])
    assert [got[i].reason for i in range(11)] == [
        "api_error", "rate_limited", "no_quote", "no_quote", "no_quote", "parse_error", "parse_error",
        "parse_error", "parse_error", "parse_error", "parse_error"]
    assert all(got[i].price is None for i in range(11))


def test_number_text_rules(spark):
    got = run(spark, [quote(**{"05. price": " 1.5e2 ", "06. volume": "+7"}), quote(**{"05. price": "NaN"}),
                      quote(**{"05. price": "inf"}), quote(**{"05. price": None, "10. change percent": None})])
    assert got[0].price == 150.0 and got[0].volume == 7 and got[0].reason is None
    assert got[1].reason == "invalid_price"
    assert got[2].reason is None and got[2].price == float("inf")
    assert got[3].price == 0.0 and got[3].change_percent == "0%" and got[3].reason == "invalid_price"


def test_validation(spark):
    got = run(spark, [quote(), quote(**{"05. price": "0"}), quote(**{"05. price": "-10"}), quote(**{"05. price": "0.01"}),
                      quote(**{"06. volume": "0"}), quote(**{"06. volume": "-100"}),
                      quote(**{"05. price": "0", "06. volume": "-1"})])
    assert [got[i].reason for i in range(7)] == [None, "invalid_price", "invalid_price", None, None,
                                                 "invalid_volume", "invalid_price"]


def test_enrich_and_anomalies(spark):
    payloads = [quote(), quote(**{"05. price": "125", "08. previous close": "100"}),
                quote(**{"05. price": "140", "08. previous close": "100"}),
                quote(**{"05. price": "75", "08. previous close": "100"}),
                quote(**{"05. price": "100", "08. previous close": "0"}),
                quote(**{"05. price": "120", "08. previous close": "100"}),
                quote(**{"05. price": "130", "08. previous close": "100"})]
    rows = [(i, "TEST", T, T, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "fetch_id long, symbol string, fetched_at timestamp, arrived_at timestamp, payload string")
    valid = ingest.accepted(ingest.classify(ingest.parse_quote_payloads(df)))
    e = {r.fetch_id: r for r in ingest.enrich(valid).collect()}
    assert e[0].price_change_pct == 0.6711 and e[0].ingestion_hour == 10 and e[0].day_of_week == "Wednesday"
    assert e[4].price_change_pct == 0.0
    a = {r.fetch_id: r for r in ingest.price_anomalies(valid).collect()}
    assert sorted(a) == [1, 2, 3, 6]
    assert (a[1].severity, a[1].change_percent, a[1].threshold) == ("medium", 25.0, 20.0)
    assert a[2].severity == "high" and a[3].severity == "medium" and a[6].severity == "medium"


def test_summary_of_empty_input(spark):
    df = spark.createDataFrame([], "fetch_id long, symbol string, fetched_at timestamp, reason string")
    r = ingest.ingest_summary(df).collect()[0]
    assert (r.total, r.successful, r.failed, r.success_rate, r.failed_symbols) == (0, 0, 0, None, [])


def test_runs_store_each_fetch_once(spark, sf0001, tmp_path):
    """One call for all runs, one for each half and the last run again leave the same store, rejects and figures."""
    payloads = tables.payloads(spark, sf0001)
    arrived = F.to_date("arrived_at")
    dates = sorted(r[0] for r in payloads.select(arrived).distinct().collect())
    handed = payloads.withColumn("run_date", F.explode(F.array(arrived, F.date_add(arrived, 1)))).filter(F.col("run_date").isin(dates))
    middle = F.lit(dates[len(dates) // 2])
    parts = {"one": [handed], "two": [handed.filter(F.col("run_date") < middle), handed.filter(F.col("run_date") >= middle),
                                      handed.filter(F.col("run_date") == F.lit(dates[-1]))]}
    figures, stores = {}, {}
    for name, calls in parts.items():
        figures[name] = {r.run_date: tuple(r) for call in calls for r in market.ingest_runs(call, f"{tmp_path}/{name}").collect()}
        stores[name] = [sorted(r.fetch_id for r in spark.read.parquet(f"{tmp_path}/{name}/{part}").select("fetch_id").collect())
                        for part in ("processed", "rejects")]
    assert figures["one"] == figures["two"] and stores["one"] == stores["two"]

    decided, want, good, by_day = set(), {}, 0, {}
    for r in handed.select("run_date", "fetch_id").collect():
        by_day.setdefault(r.run_date, set()).add(r.fetch_id)
    reasons = {r.fetch_id: r.reason for r in market.checked_payloads(payloads).collect()}
    for day in dates:
        got = by_day[day]
        new = got - decided
        stored = sum(reasons[i] is None for i in new)
        good += stored
        want[day] = (day, len(got), len(got) - len(new), stored, len(new) - stored, good)
        decided |= got
    assert figures["one"] == want
    assert stores["one"][0] == sorted(i for i, reason in reasons.items() if reason is None)
