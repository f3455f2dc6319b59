"""Quote ingest: parse provider responses, validate, enrich, flag anomalies, lineage and summary.

Redelivered fetches repeat the whole row, so each fetch_id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import payload as pl
from quotelake.functions.numeric import round_exact
from quotelake.functions.text import clean_ticker
from quotelake.functions.timeparts import compact_second, utc_date, utc_hour, weekday_name
from quotelake.operators.common import small_side
from quotelake.settings import DEFAULT, AnomalySettings

PARSED_FIELDS = ["price", "volume", "open", "high", "low", "previous_close", "change", "change_percent"]
PROCESSED_COLUMNS = ["fetch_id", "symbol", "timestamp", "price", "volume", "open", "high", "low",
                     "previous_close", "change", "price_change_pct", "ingestion_date", "ingestion_hour",
                     "day_of_week", "pipeline_version", "processed_at"]


def distinct_fetches(payloads: DataFrame) -> DataFrame:
    return payloads.dropDuplicates(["fetch_id"])


def parse_quote_payloads(payloads: DataFrame) -> DataFrame:
    """fetch_id, symbol, fetched_at (and arrived_at when present), error_class and typed fields.
    With an error class every parsed field is NULL; otherwise error_class is NULL.

    The parse is staged in separate projections so that each JSON decode and each field conversion
    is evaluated once per row."""
    keep = [c for c in ("fetch_id", "symbol", "fetched_at", "arrived_at", "run_date") if c in payloads.columns]
    staged = payloads.select(*keep, pl.top_level(F.col("payload")).alias("_top"),
                             pl.quote_object(F.col("payload")).alias("_q"))
    staged = staged.select(*keep, "_top", "_q", *[c.alias(n) for n, c in pl.field_texts(F.col("_q")).items()])
    names = list(pl.NUMERIC_KEYS)
    staged = staged.select(*keep, "_top", "_q", *[f"_h_{n}" for n in names],
                           *[pl.converted(n).alias(f"_v_{n}") for n in names])
    staged = staged.select(*keep, "_q", *[f"_v_{n}" for n in names],
                           pl.error_class(F.col("_top"), F.col("_q")).alias("error_class"))
    ok = F.col("error_class").isNull()
    fields = {n: F.col(f"_v_{n}") for n in names}
    fields["change_percent"] = pl.change_percent(F.col("_q"))
    record = F.struct(*[F.col(c) for c in keep], F.col("error_class"),
                      *[F.when(ok, fields[c]).alias(c) for c in PARSED_FIELDS])
    # A one-element generator: later filters on the parsed columns cannot be pushed below it,
    # so the parse is not re-inlined into those filters.
    return staged.select(F.inline(F.array(record)))


def classify(parsed: DataFrame) -> DataFrame:
    """Adds ``reason``: the error class, else invalid_price (NULL, NaN or <= 0), else invalid_volume
    (< 0); NULL for an accepted quote. Zero volume is valid."""
    price, volume = F.col("price"), F.col("volume")
    reason = (
        F.when(F.col("error_class").isNotNull(), F.col("error_class"))
        .when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("invalid_price"))
        .when(volume.isNull() | (volume < 0), F.lit("invalid_volume"))
    )
    return parsed.withColumn("reason", reason)


def rejects(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("fetch_id", "symbol", "fetched_at", "reason")


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull())


def enrich(valid: DataFrame, pipeline_version: str = DEFAULT.pipeline_version) -> DataFrame:
    """Processed quote rows: signed change from previous close to 4 places (0 when it is 0) and
    date, hour and weekday of the processing time (arrived_at)."""
    pc = F.col("previous_close")
    pct = F.when(pc == 0, F.lit(0.0)).otherwise(
        round_exact(F.try_divide(F.col("price") - pc, pc) * F.lit(100.0), 4))
    processed_at = F.col("arrived_at")
    return valid.select(
        "fetch_id", "symbol", F.col("fetched_at").alias("timestamp"), "price", "volume", "open", "high",
        "low", "previous_close", "change", pct.alias("price_change_pct"),
        utc_date(processed_at).alias("ingestion_date"), utc_hour(processed_at).alias("ingestion_hour"),
        weekday_name(processed_at).alias("day_of_week"), F.lit(pipeline_version).alias("pipeline_version"),
        processed_at.alias("processed_at"),
    )


def price_anomalies(valid: DataFrame, settings: AnomalySettings = AnomalySettings()) -> DataFrame:
    """Accepted quotes that moved more than ``medium`` from the previous close, up or down."""
    pc = F.col("previous_close")
    m = F.abs(F.try_divide(F.col("price") - pc, pc))
    flagged = valid.filter(pc.isNotNull() & (pc != 0)).withColumn("_m", m)
    flagged = flagged.filter(~F.isnan("_m") & (F.col("_m") > settings.medium))
    return flagged.select(
        "fetch_id", "symbol", round_exact(F.col("_m") * F.lit(100.0), 2).alias("change_percent"),
        pc.alias("old_price"), F.col("price").alias("new_price"),
        F.when(F.col("_m") > settings.high, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        F.lit(settings.medium * 100).alias("threshold"),
    )


def anomaly_history(quotes: DataFrame, settings: AnomalySettings = AnomalySettings()) -> DataFrame:
    """The same events for every stored quote, with its quote and processing times."""
    ok = (F.col("price") > 0) & ~F.isnan("price") & (F.col("volume") >= 0)
    events = price_anomalies(quotes.filter(ok).withColumn("fetch_id", F.struct("timestamp", "processed_at")), settings)
    return events.select("symbol", "fetch_id.timestamp", "fetch_id.processed_at", "change_percent", "old_price",
                         "new_price", "severity", "threshold")


def asset_ids(valid: DataFrame) -> DataFrame:
    """fetch_id with the raw and processed asset ids (symbol and fetch second, UTC)."""
    suffix = F.concat(F.col("symbol"), F.lit("-"), compact_second(F.col("fetched_at")))
    return valid.select("fetch_id", "symbol", "fetched_at",
                        F.concat(F.lit("s3-raw-"), suffix).alias("raw_id"),
                        F.concat(F.lit("s3-processed-"), suffix).alias("processed_id"))


def asset_lineage(ids: DataFrame, raw_objects: DataFrame, processed_objects: DataFrame) -> DataFrame:
    """Two records per stored quote; the processed one points upstream to the raw one.

    ``raw_objects`` and ``processed_objects`` map fetch_id to the uri and size of the file that
    holds the quote (read from the written files' metadata)."""
    raw = ids.join(raw_objects, "fetch_id").select(
        "fetch_id", "symbol", F.lit("json").alias("format"), F.col("raw_id").alias("asset_id"),
        F.col("fetched_at").alias("timestamp"), "uri", "size_bytes",
        F.lit(None).cast("string").alias("upstream_asset_id"))
    processed = ids.join(processed_objects, "fetch_id").select(
        "fetch_id", "symbol", F.lit("parquet").alias("format"), F.col("processed_id").alias("asset_id"),
        F.col("fetched_at").alias("timestamp"), "uri", "size_bytes",
        F.col("raw_id").alias("upstream_asset_id"))
    return raw.unionByName(processed)


def ingest_summary(checked: DataFrame) -> DataFrame:
    """One row of run totals; failures stay lists of distinct symbols and reasons."""
    ok = F.col("reason").isNull()
    total, good = F.count(F.lit(1)), F.count_if(ok)
    agg = checked.agg(
        total.alias("total"), good.alias("successful"),
        F.sort_array(F.collect_set(F.when(~ok, F.col("symbol")))).alias("failed_symbols"),
        F.sort_array(F.collect_set("reason")).alias("failure_reasons"),
    )
    return agg.select(
        "total", "successful", (F.col("total") - F.col("successful")).alias("failed"),
        F.try_divide(F.col("successful") * F.lit(100.0), F.col("total")).alias("success_rate"),
        (F.col("successful") * 2).alias("assets_created"), "failed_symbols", "failure_reasons",
    )


def restrict_to_universe(payloads: DataFrame, symbols: DataFrame | None,
                         default: tuple[str, ...] = DEFAULT.default_universe) -> DataFrame:
    """Payload rows whose requested symbol (stripped, upper-cased) is in the universe: the given
    symbol list, or the default symbols when the list is empty. Row multiplicity is kept."""
    spark = payloads.sparkSession
    defaults = spark.createDataFrame([(s,) for s in default], "symbol string")
    listed = symbols.select(clean_ticker(F.col("symbol")).alias("symbol")) if symbols is not None else defaults.limit(0)
    # The default list applies only when the given list is empty: it is anti-joined away otherwise.
    has_list = listed.limit(1).select(F.lit(1).alias("_k"))
    fallback = defaults.withColumn("_k", F.lit(1)).join(has_list, "_k", "left_anti").drop("_k")
    universe = listed.unionByName(fallback).distinct()
    key = clean_ticker(F.col("symbol"))
    return payloads.join(small_side(universe.withColumnRenamed("symbol", "_u")), key == F.col("_u"),
                         "left_semi")
