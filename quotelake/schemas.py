"""Explicit schemas. Every read passes one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L, I, T, DT, B = StringType(), DoubleType(), LongType(), IntegerType(), TimestampType(), DateType(), BooleanType()

# Stored, enriched quote snapshots (the processed quote store, without partition columns).
PROCESSED_QUOTE = _s(
    ("symbol", S), ("timestamp", T), ("price", D), ("volume", L), ("open", D), ("high", D),
    ("low", D), ("previous_close", D), ("change", D), ("price_change_pct", D),
    ("ingestion_date", DT), ("ingestion_hour", L), ("day_of_week", S),
    ("pipeline_version", S), ("processed_at", T),
)
STORE_PARTITIONS = _s(("year", S), ("month", S), ("day", S))
PROCESSED_QUOTE_STORE = StructType(PROCESSED_QUOTE.fields + STORE_PARTITIONS.fields)

QUOTE_PAYLOAD = _s(("fetch_id", L), ("symbol", S), ("fetched_at", T), ("arrived_at", T), ("payload", S))

RAW_QUOTE = _s(
    ("fetch_id", L), ("symbol", S), ("timestamp", S), ("price", D), ("volume", L), ("open", D),
    ("high", D), ("low", D), ("previous_close", D), ("change", D), ("change_percent", S),
    ("source", S),
)
RAW_QUOTE_STORE = StructType(RAW_QUOTE.fields + _s(("date", S), ("hour", S)).fields)

POST_LISTING = _s(("listing_id", L), ("community", S), ("fetched_at", T), ("listing", S))
COMMENT_THREAD = _s(("thread_id", L), ("community", S), ("post_id", S), ("fetched_at", T), ("thread", S))
TREND_SNAPSHOT = _s(("scan_id", L), ("scan_timestamp", T), ("scan_date", DT), ("document", S))
SYMBOL_LIST = _s(("position", I), ("symbol", S))
LIST_EDIT = _s(
    ("edit_id", L), ("list_name", S), ("ticker", S), ("action", S), ("source", S), ("requested_at", T),
)

DAILY_STATS = _s(
    ("symbol", S), ("date", DT), ("avg_price", D), ("min_price", D), ("max_price", D),
    ("volatility", D), ("total_volume", L), ("data_points", L), ("daily_range", D), ("range_pct", D),
)
FEATURE_COLUMNS = _s(
    ("price_lag_1", D), ("price_lag_7", D), ("volume_lag_1", L), ("ma_7d", D), ("ma_30d", D),
    ("volatility_7d", D), ("volatility_30d", D), ("volume_ma_7d", D), ("volume_ma_30d", D),
    ("price_momentum_7d", D), ("price_change", D),
)
ML_FEATURES = StructType(PROCESSED_QUOTE.fields + FEATURE_COLUMNS.fields)
VOLATILITY_METRICS = _s(
    ("symbol", S), ("date", DT), ("daily_volatility", D), ("intraday_range_pct", D),
    ("atr_approx", D), ("volume_volatility", D), ("large_moves_count", L),
    ("annualized_volatility", D), ("volatility_rank", I),
)

SIGNAL = _s(
    ("symbol", S), ("signal", S), ("description", S), ("price", D), ("timestamp", T),
    ("strength", S), ("ma_7d", D), ("ma_30d", D), ("momentum_7d", D), ("volatility_7d", D),
)

# Result tables: schema and the column each is partitioned by.
RESULT_TABLES: dict[str, tuple[StructType, str]] = {
    "daily_stats": (DAILY_STATS, "date"),
    "ml_features": (ML_FEATURES, "symbol"),
    "volatility_metrics": (VOLATILITY_METRICS, "date"),
}

PRICE_BARS = _s(("symbol", S), ("bar", S), ("bar_start", T), ("open", D), ("high", D), ("low", D), ("close", D),
                ("quotes", L), ("change_pct", D))

# Every table that jobs replace as a whole: the result tables and the bars that charts read.
STORED_TABLES = RESULT_TABLES | {"price_bars": (PRICE_BARS, "bar")}

# Columns that a stored table also has, for jobs that ask for them.
MORE_STORED: dict[str, StructType] = {"ml_features": _s(("place", L))}

# JSON shapes of the forum payloads; only the fields the jobs use are declared.
LISTING_JSON = StructType([
    StructField("data", StructType([
        StructField("children", ArrayType(StructType([
            StructField("kind", S),
            StructField("data", StructType([
                StructField("id", S), StructField("title", S), StructField("selftext", S),
                StructField("created_utc", S),
            ])),
        ]))),
    ])),
])
THREAD_JSON = ArrayType(StructType([
    StructField("data", StructType([
        StructField("children", ArrayType(StructType([
            StructField("kind", S),
            StructField("data", StructType([StructField("id", S), StructField("body", S)])),
        ]))),
    ])),
]))
SNAPSHOT_JSON = StructType([
    StructField("scan_timestamp", S),
    StructField("total_unique_tickers", L),
    StructField("tickers", MapType(S, L)),
    StructField("by_subreddit", MapType(S, MapType(S, L))),
    StructField("top_20", MapType(S, L)),
])

INPUT_TABLES: dict[str, StructType] = {
    "processed_quotes": PROCESSED_QUOTE,
    "quote_payloads": QUOTE_PAYLOAD,
    "post_listings": POST_LISTING,
    "comment_threads": COMMENT_THREAD,
    "trend_snapshots": TREND_SNAPSHOT,
    "watchlist": SYMBOL_LIST,
    "ignore_list": SYMBOL_LIST,
    "list_edits": LIST_EDIT,
}
