"""Quote ingest and the three analytic tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake import tables
from quotelake.operators import analytics, bars, history, ingest
from quotelake.operators.signals import buy_signals, signal_summary
from quotelake.session import prepare, scratch_path
from quotelake.settings import DEFAULT, Settings
from quotelake.sources import quotes as qstore
from quotelake.sources.files import read_or_empty, with_file_metadata
from quotelake.sources.results import read_result, register_tables, write_result

INGEST_COLUMNS = ingest.PROCESSED_COLUMNS


def checked_payloads(payloads: DataFrame) -> DataFrame:
    """Each distinct fetch parsed and classified (reason NULL when accepted)."""
    return ingest.classify(ingest.parse_quote_payloads(ingest.distinct_fetches(payloads)))


@dataclass
class IngestRun:
    root: str
    accepted: DataFrame      # processed rows with fetch_id
    rejects: DataFrame
    anomalies: DataFrame | None
    lineage: DataFrame | None
    summary: DataFrame


def newest_file(stored: DataFrame) -> DataFrame:
    """fetch_id with the uri and size_bytes of the newest file that holds it."""
    found = with_file_metadata(stored, "_metadata.file_modification_time").groupBy("fetch_id")
    return found.agg(F.max_by(F.struct("uri", "size_bytes"), F.struct("file_modification_time", "uri")).alias("f")).select(
        "fetch_id", "f.uri", "f.size_bytes")


def ingest_payloads(payloads: DataFrame, root: str, settings: Settings = DEFAULT,
                    store: str | None = None) -> IngestRun:
    """Parses, validates and stores one batch of payloads under ``root``.

    The classified fetches are written once and every sink reads that table, so the payloads are
    parsed once. Writes: rejects, raw JSON (date=/hour=), processed Parquet (year=/month=/day=,
    ``store`` when given), anomalies, lineage and a one-row summary. Stops after the rejects when no
    fetch is accepted.
    """
    spark, started = prepare(payloads.sparkSession), datetime.now(timezone.utc)
    checked_path = f"{root}/checked"
    checked_payloads(payloads).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    rejects = ingest.rejects(checked)
    rejects.write.mode("append").parquet(f"{root}/rejects")
    summary = ingest.ingest_summary(checked)
    valid = ingest.accepted(checked)
    if valid.limit(1).count() == 0:
        summary.write.mode("append").parquet(f"{root}/summary")
        return IngestRun(root, ingest.enrich(valid, settings.pipeline_version), rejects, None, None, summary)

    raw_path, store = f"{root}/raw", store or f"{root}/processed"
    qstore.write_raw_quotes(qstore.raw_quotes(valid, settings.source), raw_path)
    processed = ingest.enrich(valid, settings.pipeline_version)
    qstore.write_quotes(processed, store)
    anomalies = ingest.price_anomalies(valid, settings.anomaly)
    anomalies.write.mode("append").parquet(f"{root}/anomalies")

    # Only this run's files matter. The margin allows for clocks that differ; of a fetch that an earlier
    # run stored within it, the newest file counts.
    recent = {"modifiedAfter": (started - timedelta(minutes=10)).strftime("%Y-%m-%dT%H:%M:%S"), "timeZone": "UTC"}
    raw_objects = newest_file(qstore.read_raw_quotes(spark, raw_path))
    processed_objects = newest_file(qstore.scan_quotes(spark, store, with_fetch_id=True, **recent))
    ids = ingest.asset_ids(valid)
    lineage = ingest.asset_lineage(ids, raw_objects.filter(F.col("fetch_id").isNotNull()),
                                   processed_objects.filter(F.col("fetch_id").isNotNull()))
    lineage.write.mode("append").parquet(f"{root}/lineage")
    summary.write.mode("append").parquet(f"{root}/summary")
    return IngestRun(root, processed, rejects, anomalies, spark.read.parquet(f"{root}/lineage"),
                     spark.read.parquet(f"{root}/summary"))


def quote_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests every payload; returns the accepted, enriched quotes with fetch_id."""
    run = ingest_payloads(tables.payloads(spark, tables_dir), scratch_path(spark, "quote_ingest"))
    return run.accepted.select(*INGEST_COLUMNS)


def parse_quote_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = ingest.parse_quote_payloads(ingest.distinct_fetches(tables.payloads(spark, tables_dir)))
    return parsed.select("fetch_id", "symbol", "fetched_at", "error_class", *ingest.PARSED_FIELDS)


def quote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.rejects(checked_payloads(tables.payloads(spark, tables_dir)))


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = ingest.accepted(checked_payloads(tables.payloads(spark, tables_dir)))
    return ingest.price_anomalies(valid, DEFAULT.anomaly)


def quote_anomaly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.anomaly_history(tables.quotes(spark, tables_dir), DEFAULT.anomaly)


def asset_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = ingest_payloads(tables.payloads(spark, tables_dir), scratch_path(spark, "asset_lineage"))
    return run.lineage


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_summary(checked_payloads(tables.payloads(spark, tables_dir)))


def restrict_to_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.restrict_to_universe(tables.payloads(spark, tables_dir), tables.watchlist(spark, tables_dir))


def write_raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the accepted quotes as raw JSON under date=/hour= and reads the folder back."""
    valid = ingest.accepted(checked_payloads(tables.payloads(spark, tables_dir)))
    path = scratch_path(spark, "raw_quotes")
    qstore.write_raw_quotes(qstore.raw_quotes(valid), path)
    return qstore.read_raw_quotes(spark, path)


def write_processed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends every stored quote to an empty processed store and reads it back."""
    path = scratch_path(spark, "processed_quotes")
    qstore.write_quotes(tables.quotes(spark, tables_dir), path)
    return qstore.scan_quotes(spark, path)


# ---------------------------------------------------------------------------------------------
# Runs over deliveries that overlap, into one lasting store

DECIDED = "fetch_id bigint, run_date date, stored boolean, fetch_date date"


def ingest_runs(deliveries: DataFrame, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ingests payload rows, each with the ``run_date`` of the run it is handed to, into the store under ``root``.

    A fetch is decided by the first run that gets it: stored under processed/, or put under rejects/ with its
    reason. A lasting record of the fetches decided lies under decided/, by date of fetch, so a run reads the dates
    it is handed and not the store. One call may hold one run or many; returns one row per run of the call:
    received, seen_before, stored, rejected and store_rows.
    """
    spark, record = prepare(deliveries.sparkSession), f"{root}/decided"
    dated = deliveries.withColumn("fetch_date", F.to_date("fetched_at"))

    def decided() -> DataFrame:
        return read_or_empty(spark, "parquet", record, DECIDED)

    first, last = dated.agg(F.min("fetch_date"), F.max("fetch_date")).first()
    known = decided().filter(F.col("fetch_date").between(F.lit(first), F.lit(last)))
    payload = F.struct("symbol", "fetched_at", "arrived_at", "payload")
    fetches = dated.groupBy("fetch_date", "fetch_id").agg(F.min("run_date").alias("run_date"), F.max(payload).alias("p"))
    new = fetches.join(known.select("fetch_date", "fetch_id"), ["fetch_date", "fetch_id"], "left_anti").select("fetch_id", "run_date", "p.*")
    batch = f"{root}/checked/{uuid.uuid4().hex}"
    ingest.classify(ingest.parse_quote_payloads(new)).write.parquet(batch)
    checked = spark.read.parquet(batch)
    qstore.write_quotes(ingest.enrich(ingest.accepted(checked), settings.pipeline_version), f"{root}/processed")
    ingest.rejects(checked).write.mode("append").parquet(f"{root}/rejects")
    now = checked.select("fetch_id", "run_date", F.col("reason").isNull().alias("stored"), F.to_date("fetched_at").alias("fetch_date"))
    now.hint("rebalance", "fetch_date").write.mode("append").partitionBy("fetch_date").parquet(record)

    handed = dated.select("run_date", "fetch_date", "fetch_id").distinct()
    fate = decided().select("fetch_date", "fetch_id", F.col("run_date").alias("decided_on"), "stored")
    here = F.col("decided_on") == F.col("run_date")
    runs = handed.join(fate, ["fetch_date", "fetch_id"]).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(F.col("decided_on") < F.col("run_date")).alias("seen_before"),
        F.count_if(here & F.col("stored")).alias("stored"), F.count_if(here & ~F.col("stored")).alias("rejected"))
    # One row per date on which any run stored quotes.
    held = decided().filter("stored").groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).join(runs.select("run_date"), "run_date", "full")
    so_far = held.select("run_date", F.coalesce(F.sum("n").over(Window.orderBy("run_date")), F.lit(0)).alias("store_rows"))
    return runs.join(so_far, "run_date")


def quote_ingest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run for each date on which payloads arrived, handed the rows of that date and of the date before."""
    payloads = tables.payloads(spark, tables_dir)
    arrived = F.to_date("arrived_at")
    dates = payloads.select(arrived.alias("run_date")).distinct()
    handed = payloads.withColumn("run_date", F.explode(F.array(arrived, F.date_add(arrived, 1))))
    return ingest_runs(handed.join(F.broadcast(dates), "run_date", "left_semi"), scratch_path(spark, "ingest_runs"))


# ---------------------------------------------------------------------------------------------
# Analytic tables

def _results_root(spark: SparkSession, label: str) -> str:
    return scratch_path(spark, label)


def daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds daily_stats from all stored quotes, replaces the stored table, returns it."""
    root = _results_root(spark, "daily_stats")
    write_result(analytics.daily_stats(tables.quotes(spark, tables_dir)), root, "daily_stats")
    return read_result(spark, root, "daily_stats")


def ml_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _results_root(spark, "ml_features")
    write_result(analytics.ml_features(tables.quotes(spark, tables_dir)), root, "ml_features")
    return read_result(spark, root, "ml_features")


def volatility_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _results_root(spark, "volatility_metrics")
    write_result(analytics.volatility_metrics(tables.quotes(spark, tables_dir)), root, "volatility_metrics")
    return read_result(spark, root, "volatility_metrics")


def price_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the hourly, daily and weekly price bars from all stored quotes, replaces the stored table, returns it."""
    root = _results_root(spark, "price_bars")
    write_result(bars.price_bars(tables.quotes(spark, tables_dir)), root, "price_bars")
    return read_result(spark, root, "price_bars")


def daily_stats_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_stats_revisions(tables.quotes(spark, tables_dir))


def quote_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds each symbol's missing trading days and writes them, one row per symbol and date, for the next fetch."""
    root = scratch_path(spark, "quote_gaps")
    history.quote_gaps(tables.quotes(spark, tables_dir)).write.parquet(f"{root}/gaps")
    gaps = spark.read.parquet(f"{root}/gaps")
    gaps.select("symbol", F.explode("days").alias("date")).write.parquet(f"{root}/to_fetch")
    return gaps.drop("days")


def log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.log_returns(tables.quotes(spark, tables_dir))


def build_results(quotes: DataFrame, root: str, settings: Settings = DEFAULT) -> None:
    """Writes the three analytic tables of ``quotes`` under ``root``."""
    write_result(analytics.daily_stats(quotes), root, "daily_stats")
    write_result(analytics.ml_features(quotes, settings.features), root, "ml_features")
    write_result(analytics.volatility_metrics(quotes, settings.features), root, "volatility_metrics")


def register_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _results_root(spark, "results")
    build_results(tables.quotes(spark, tables_dir), root)
    return register_tables(spark, root)


def read_result_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes volatility_metrics partitioned by date and reads it back from the folder names."""
    root = _results_root(spark, "volatility_metrics")
    write_result(analytics.volatility_metrics(tables.quotes(spark, tables_dir)), root, "volatility_metrics")
    return read_result(spark, root, "volatility_metrics")


# ---------------------------------------------------------------------------------------------
# The whole market run

def market_job(payloads: DataFrame, store: str, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ingests ``payloads`` into the quote ``store``, rebuilds the three analytic tables over the
    whole store under ``root``, and returns the buy signals of the rebuilt features (also written
    with their summary). Stops after ingest, returning no rows, when nothing is accepted."""
    spark = prepare(payloads.sparkSession)
    run = ingest_payloads(payloads, f"{root}/ingest", settings, store=store)
    if run.anomalies is None:
        return buy_signals(run.accepted.limit(0).select(*analytics.QUOTE_COLUMNS).withColumns(
            {c: F.lit(None).cast("double") for c in [*analytics.FEATURE_NAMES, "place"]}), settings.signals)
    quotes = qstore.scan_quotes(spark, store).select(*analytics.QUOTE_COLUMNS)
    results = f"{root}/results"
    build_results(quotes, results, settings)
    signals = buy_signals(read_result(spark, results, "ml_features", more=True), settings.signals)
    signals.write.mode("overwrite").parquet(f"{root}/signals")
    stored = spark.read.parquet(f"{root}/signals")
    signal_summary(stored).write.mode("overwrite").parquet(f"{root}/signal_summary")
    return stored
