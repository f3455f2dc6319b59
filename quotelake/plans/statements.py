"""DuckDB SQL that states what the analytic queries return, over views named like the input
tables. The tests compare each query with its statement; it is a specification, not a code path."""

from __future__ import annotations

_ORDER = 'PARTITION BY symbol ORDER BY "timestamp", processed_at, price, volume'
_P = "CASE WHEN isnan(price) THEN NULL ELSE price END"
_UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"


# Fully identical rows are interchangeable, but every feature of one row must come from one
# position; a materialized row id as the last sort key keeps all frames on the same order.
_ORDER_ID = _ORDER + ", _rid"


def _frame(n: int) -> str:
    return f"OVER ({_ORDER_ID} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


DAILY_STATS_SQL = f"""
SELECT symbol, {_UTC_DATE.format(c='"timestamp"')} AS date,
       avg(p) AS avg_price, min(p) AS min_price, max(p) AS max_price, stddev_samp(p) AS volatility,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS data_points,
       max(p) - min(p) AS daily_range, (max(p) - min(p)) / nullif(avg(p), 0) * 100 AS range_pct
FROM (SELECT *, {_P} AS p FROM processed_quotes)
GROUP BY 1, 2
"""

_FEATURES = ["price_lag_1", "price_lag_7", "volume_lag_1", "ma_7d", "ma_30d", "volatility_7d", "volatility_30d",
             "volume_ma_7d", "volume_ma_30d", "price_momentum_7d", "price_change"]
_KEEP = " AND ".join(
    ["price IS NOT NULL AND NOT isnan(price)", "volume IS NOT NULL"]
    + [f"{c} IS NOT NULL" + ("" if c == "volume_lag_1" else f" AND NOT isnan({c})") for c in _FEATURES])

ML_FEATURES_SQL = f"""
WITH q AS MATERIALIZED (SELECT *, row_number() OVER () AS _rid FROM processed_quotes),
w AS (
  SELECT *,
    lag(price, 1) OVER ({_ORDER_ID}) AS price_lag_1,
    lag(price, 7) OVER ({_ORDER_ID}) AS price_lag_7,
    lag(volume, 1) OVER ({_ORDER_ID}) AS volume_lag_1,
    avg(price) {_frame(7)} AS ma_7d,
    avg(price) {_frame(30)} AS ma_30d,
    stddev_samp(price) {_frame(7)} AS volatility_7d,
    stddev_samp(price) {_frame(30)} AS volatility_30d,
    avg(volume) {_frame(7)} AS volume_ma_7d,
    avg(volume) {_frame(30)} AS volume_ma_30d
  FROM q),
f AS (SELECT *, (price - price_lag_7) / nullif(price_lag_7, 0) * 100 AS price_momentum_7d,
             price - price_lag_1 AS price_change FROM w)
SELECT symbol, "timestamp", price, volume, open, high, low, previous_close, change, price_change_pct,
       ingestion_date, ingestion_hour, day_of_week, pipeline_version, processed_at, {", ".join(_FEATURES)}
FROM f WHERE {_KEEP}
"""
_FEATURES_WITH_ID = ML_FEATURES_SQL.replace("FROM f WHERE", ", _rid FROM f WHERE")

_RETURNS = f"""
SELECT *, CASE WHEN p / nullif(prev, 0) > 0 THEN ln(p / nullif(prev, 0)) END AS log_return
FROM (SELECT *, {_P} AS p, lag({_P}) OVER ({_ORDER}) AS prev FROM processed_quotes)
"""

LOG_RETURNS_SQL = f'SELECT symbol, "timestamp", processed_at, price, log_return FROM ({_RETURNS})'

VOLATILITY_METRICS_SQL = f"""
WITH r AS (SELECT *, {_UTC_DATE.format(c='"timestamp"')} AS date FROM ({_RETURNS})),
a AS (
  SELECT symbol, date, stddev_samp(log_return) AS daily_volatility,
         (max(high) - min(low)) / nullif(avg(price), 0) * 100 AS intraday_range_pct,
         avg(greatest(high - low, abs(high - previous_close), abs(low - previous_close))) AS atr_approx,
         stddev_samp(volume) AS volume_volatility,
         CAST(count(*) FILTER (WHERE abs(price_change_pct) > 1) AS BIGINT) AS large_moves_count
  FROM r GROUP BY symbol, date)
SELECT symbol, date, daily_volatility, intraday_range_pct, atr_approx, volume_volatility, large_moves_count,
       daily_volatility * sqrt(252) AS annualized_volatility,
       CAST(row_number() OVER (PARTITION BY date ORDER BY daily_volatility * sqrt(252) DESC NULLS LAST, symbol)
            AS INTEGER) AS volatility_rank
FROM a
"""

RECENT_DAILY_STATS_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL})
SELECT * FROM daily WHERE date >= DATE '2026-03-27' ORDER BY date DESC, symbol
"""

MARKET_SUMMARY_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL})
SELECT * FROM daily WHERE date = (SELECT max(date) FROM daily) ORDER BY symbol
"""

MOST_VOLATILE_SQL = f"""
WITH vol AS ({VOLATILITY_METRICS_SQL})
SELECT symbol, date, annualized_volatility, daily_volatility, atr_approx, intraday_range_pct, volatility_rank
FROM vol WHERE date = (SELECT max(date) FROM vol)
ORDER BY annualized_volatility DESC NULLS LAST, symbol
"""

CROSS_SYMBOL_COMPARISON_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL}), vol AS ({VOLATILITY_METRICS_SQL})
SELECT d.symbol, d.avg_price, d.volatility, v.daily_volatility, v.annualized_volatility, v.volatility_rank
FROM daily d JOIN vol v ON d.symbol = v.symbol AND d.date = v.date
WHERE d.date = (SELECT max(date) FROM daily)
ORDER BY v.annualized_volatility DESC NULLS LAST, d.symbol
"""

MOMENTUM_TREND_SQL = f"""
WITH f AS ({ML_FEATURES_SQL})
SELECT symbol, {_UTC_DATE.format(c='"timestamp"')} AS date, avg(price_momentum_7d) AS avg_momentum,
       max(price_momentum_7d) AS max_momentum, min(price_momentum_7d) AS min_momentum
FROM f WHERE symbol IN ('QRLX', 'VNTA', 'KSTR') GROUP BY 1, 2 ORDER BY date DESC, symbol
"""

PRICE_MOVERS_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL}),
last AS (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1)
SELECT symbol, date, avg_price AS price, range_pct AS change_pct, total_volume AS volume
FROM last WHERE range_pct IS NOT NULL ORDER BY abs(range_pct) DESC, symbol LIMIT 10
"""

DATA_FRESHNESS_SQL = f"""
WITH daily AS ({DAILY_STATS_SQL}), f AS ({ML_FEATURES_SQL}), vol AS ({VOLATILITY_METRICS_SQL}),
u AS (
  SELECT 'daily_stats' AS table_name, max(date) AS latest_date FROM daily
  UNION ALL SELECT 'ml_features', {_UTC_DATE.format(c='max("timestamp")')} FROM f
  UNION ALL SELECT 'volatility_metrics', max(date) FROM vol)
SELECT * FROM u WHERE latest_date IS NOT NULL
"""

NEWEST_ROWS_SQL = f"""
WITH vol AS ({VOLATILITY_METRICS_SQL})
SELECT * FROM vol ORDER BY date DESC, volatility_rank LIMIT 10
"""

_PAIRS = f"""
WITH f AS ({_FEATURES_WITH_ID}),
n AS (SELECT symbol, "timestamp", price, ma_7d, ma_30d, _rid,
             CASE WHEN isnan(volatility_7d) THEN NULL ELSE volatility_7d END AS v,
             CASE WHEN isnan(price_momentum_7d) THEN NULL ELSE price_momentum_7d END AS m,
             row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, processed_at DESC,
                                price DESC, volume DESC, _rid DESC) AS rn
      FROM f),
c AS (SELECT * FROM n WHERE rn = 1), p AS (SELECT * FROM n WHERE rn = 2),
pairs AS (SELECT c.symbol, c."timestamp", c.price, c.ma_7d, c.ma_30d, c.v, c.m,
                 p.price AS p_price, p.ma_7d AS p_ma_7d, p.ma_30d AS p_ma_30d
          FROM c JOIN p ON c.symbol = p.symbol)
"""

BUY_SIGNALS_SQL = _PAIRS + """
SELECT symbol, 'Golden Cross' AS signal, '7-day MA crossed above 30-day MA' AS description, price, "timestamp",
       'strong' AS strength, ma_7d, ma_30d, CAST(NULL AS DOUBLE) AS momentum_7d, CAST(NULL AS DOUBLE) AS volatility_7d
FROM pairs WHERE p_ma_7d <= p_ma_30d AND ma_7d > ma_30d
UNION ALL
SELECT symbol, 'Momentum Surge', printf('7-day momentum at %.1f%% (threshold: 3.0%%)', m), price, "timestamp",
       CASE WHEN m >= 6.0 THEN 'strong' ELSE 'moderate' END, NULL, NULL, m, NULL
FROM pairs WHERE m <> 0 AND m >= 3.0
UNION ALL
SELECT symbol, 'Oversold Bounce', 'Price recovered above 30-day MA', price, "timestamp", 'moderate', NULL, ma_30d, NULL, NULL
FROM pairs WHERE p_price < p_ma_30d AND price > ma_30d
UNION ALL
SELECT symbol, 'Low Vol Uptrend', printf('Stable uptrend (vol: %.2f, momentum: %.1f%%)', v, m), price, "timestamp",
       'moderate', NULL, NULL, m, v
FROM pairs WHERE v IS NOT NULL AND v < 2.0 AND m <> 0 AND m >= 1.0
"""

SIGNAL_SUMMARY_SQL = f"""
WITH s AS ({BUY_SIGNALS_SQL})
SELECT count(*) AS signal_count, count(DISTINCT symbol) AS symbol_count,
       coalesce(list_sort(list_distinct(list(symbol))), []) AS symbols,
       coalesce(list_sort(list(symbol || '|' || signal || '|' || strength)), []) AS signals
FROM s
"""

READ_SYMBOL_LISTS_SQL = """
SELECT 'watchlist' AS list_name, position, symbol FROM watchlist
UNION ALL SELECT 'ignore', position, symbol FROM ignore_list
"""

WATCHLIST_ADDITIONS_SQL = r"""
WITH e AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS t, requested_at, edit_id FROM list_edits
  WHERE source = 'auto' AND list_name = 'watchlist' AND action = 'add'
    AND CAST(timezone('UTC', requested_at) AS DATE) = DATE '2026-03-16'),
f AS (SELECT t, min(requested_at) AS r FROM e WHERE t <> '' GROUP BY t),
g AS (SELECT f.t, f.r, min(e.edit_id) AS id FROM f JOIN e ON e.t = f.t AND e.requested_at = f.r GROUP BY f.t, f.r)
SELECT DATE '2026-03-16' AS date, CAST(row_number() OVER (ORDER BY r, id) - 1 AS INTEGER) AS position, t AS ticker FROM g
"""

RESTRICT_TO_UNIVERSE_SQL = r"""
WITH u AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS s FROM watchlist),
universe AS (SELECT s FROM u UNION ALL
             SELECT * FROM (VALUES ('AAPL'), ('GOOGL'), ('MSFT'), ('AMZN'), ('TSLA')) d(s)
             WHERE NOT EXISTS (SELECT 1 FROM u))
SELECT fetch_id, symbol, fetched_at, arrived_at, payload FROM quote_payloads
WHERE upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) IN (SELECT s FROM universe)
"""

STATEMENTS = {
    "daily_stats_job": DAILY_STATS_SQL,
    "ml_features_job": ML_FEATURES_SQL,
    "volatility_metrics_job": VOLATILITY_METRICS_SQL,
    "read_result_table": VOLATILITY_METRICS_SQL,
    "log_returns": LOG_RETURNS_SQL,
    "recent_daily_stats": RECENT_DAILY_STATS_SQL,
    "market_summary": MARKET_SUMMARY_SQL,
    "most_volatile": MOST_VOLATILE_SQL,
    "cross_symbol_comparison": CROSS_SYMBOL_COMPARISON_SQL,
    "momentum_trend": MOMENTUM_TREND_SQL,
    "price_movers": PRICE_MOVERS_SQL,
    "data_freshness": DATA_FRESHNESS_SQL,
    "newest_rows": NEWEST_ROWS_SQL,
    "buy_signal_alerts_job": BUY_SIGNALS_SQL,
    "signal_summary": SIGNAL_SUMMARY_SQL,
    "read_symbol_lists": READ_SYMBOL_LISTS_SQL,
    "watchlist_additions": WATCHLIST_ADDITIONS_SQL,
    "restrict_to_universe": RESTRICT_TO_UNIVERSE_SQL,
}

_KEPT_SNAPSHOTS = """
WITH v AS (SELECT * FROM trend_snapshots WHERE json_valid(document) AND json_type(document) = 'OBJECT'),
kept AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY scan_date ORDER BY scan_timestamp DESC,
                                                                            scan_id DESC) = 1)
"""

READ_TRENDING_SQL = _KEPT_SNAPSHOTS + """,
m AS (
  SELECT scan_date, 'tickers' AS scope, NULL::VARCHAR AS community, document->'tickers' AS j FROM kept
  UNION ALL SELECT scan_date, 'top_20', NULL, document->'top_20' FROM kept
  UNION ALL SELECT scan_date, 'community', c.k, document->'by_subreddit'->c.k
  FROM kept, unnest(json_keys(document->'by_subreddit')) AS c(k)),
e AS (SELECT scan_date, scope, community, j, unnest(json_keys(j)) AS ticker,
             unnest(range(1, len(json_keys(j)) + 1)) AS position FROM m WHERE j IS NOT NULL)
SELECT scan_date, scope, community, ticker, CAST(json_extract(j, '$."' || ticker || '"') AS BIGINT) AS mentions,
       CAST(position AS INTEGER) AS position FROM e
"""

DAILY_TREND_SNAPSHOTS_SQL = _KEPT_SNAPSHOTS + """
SELECT scan_date, scan_id, scan_timestamp, CAST(document->>'total_unique_tickers' AS BIGINT) AS total_unique_tickers,
       CAST(len(json_keys(document->'tickers')) AS BIGINT) AS tickers_count
FROM kept
"""

CURRENT_TRENDING_SQL = f"""
{_KEPT_SNAPSHOTS}, r AS ({READ_TRENDING_SQL})
SELECT scan_date AS snapshot_date, ticker, mentions, position FROM r
WHERE scope = 'tickers' AND scan_date = (SELECT max(scan_date) FROM kept
                                         WHERE scan_date BETWEEN DATE '2026-03-15' AND DATE '2026-03-16')
"""

TOP_TRENDING_SQL = f"""
WITH r AS ({READ_TRENDING_SQL})
SELECT ticker, mentions, CAST(row_number() OVER (ORDER BY mentions DESC, ticker) AS INTEGER) AS rank
FROM r WHERE scope = 'tickers' AND scan_date = DATE '2026-03-16'
ORDER BY mentions DESC, ticker LIMIT 10
"""

STATEMENTS.update({
    "read_trending": READ_TRENDING_SQL,
    "daily_trend_snapshots": DAILY_TREND_SNAPSHOTS_SQL,
    "current_trending": CURRENT_TRENDING_SQL,
    "top_trending": TOP_TRENDING_SQL,
})

TRENDING_HISTORY_SQL = f"""
{_KEPT_SNAPSHOTS}, r AS ({READ_TRENDING_SQL}),
t AS (SELECT * FROM r WHERE scope = 'top_20' AND scan_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'),
d AS (SELECT scan_date AS date FROM kept WHERE scan_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'),
k AS (SELECT DISTINCT ticker FROM t WHERE position <= 10)
SELECT d.date, k.ticker, CAST(coalesce(t.mentions, 0) AS BIGINT) AS mentions
FROM d CROSS JOIN k LEFT JOIN t ON t.scan_date = d.date AND t.ticker = k.ticker
WHERE (SELECT count(*) FROM d) >= 2
"""

MENTIONS_BY_COMMUNITY_SQL = _KEPT_SNAPSHOTS + """,
c AS (SELECT * FROM kept WHERE scan_date BETWEEN DATE '2026-03-15' AND DATE '2026-03-16'),
s AS (SELECT * FROM c WHERE scan_date = (SELECT max(scan_date) FROM c)),
t AS (SELECT unnest(json_keys(document->'top_20')) AS ticker, document FROM s),
x AS (SELECT ticker, document, unnest(json_keys(document->'by_subreddit')) AS community FROM t
      WHERE json_extract(document, '$.by_subreddit') IS NOT NULL)
SELECT ticker, community, CAST(json_extract(json_extract(document, '$.top_20'), concat('$."', ticker, '"')) AS BIGINT)
           AS total,
       ticker IN (SELECT symbol FROM watchlist) AS on_watchlist,
       CAST(coalesce(json_extract(json_extract(json_extract(document, '$.by_subreddit'), concat('$."', community, '"')),
                                  concat('$."', ticker, '"')), '0') AS BIGINT) AS mentions
FROM x
"""

TREND_AND_RISK_LABELS_SQL = f"""
WITH f AS ({_FEATURES_WITH_ID}), vol AS ({VOLATILITY_METRICS_SQL}),
lf AS (SELECT symbol, ma_7d, ma_30d FROM f QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC,
                                         processed_at DESC, price DESC, volume DESC, _rid DESC) = 1),
lv AS (SELECT symbol, annualized_volatility FROM vol QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1)
SELECT lf.symbol, ma_7d, ma_30d,
       CASE WHEN ma_7d IS NULL OR ma_30d IS NULL OR ma_7d = 0 OR ma_30d = 0 THEN NULL
            WHEN ma_7d > ma_30d THEN 'Bullish' ELSE 'Bearish' END AS trend,
       annualized_volatility,
       CASE WHEN annualized_volatility IS NULL OR isnan(annualized_volatility) THEN NULL
            WHEN annualized_volatility < 20 THEN 'Low' WHEN annualized_volatility < 40 THEN 'Medium' ELSE 'High' END AS risk
FROM lf LEFT JOIN lv ON lf.symbol = lv.symbol
"""

STATEMENTS.update({
    "trending_history": TRENDING_HISTORY_SQL,
    "mentions_by_community": MENTIONS_BY_COMMUNITY_SQL,
    "trend_and_risk_labels": TREND_AND_RISK_LABELS_SQL,
})

PRICE_BARS_SQL = """
WITH q AS (SELECT symbol, price, (timezone('UTC', "timestamp"), processed_at, price, volume) AS place, timezone('UTC', "timestamp") AS t
           FROM processed_quotes WHERE NOT isnan(price)),
b AS (SELECT symbol, bar, date_trunc(bar, t) AS bar_start, arg_min(price, place) AS open, max(price) AS high, min(price) AS low,
             arg_max(price, place) AS close, count(*) AS quotes
      FROM q, (VALUES ('hour'), ('day'), ('week')) AS kinds(bar) GROUP BY 1, 2, 3)
SELECT * EXCLUDE (p), (close - p) / nullif(p, 0) * 100 AS change_pct
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, bar ORDER BY bar_start) AS p FROM b)
"""

WATCHLIST_CORRELATIONS_SQL = f"""
WITH c AS (SELECT symbol, bar_start AS d, close, lag(bar_start) OVER w AS s, lag(close) OVER w AS p
           FROM ({PRICE_BARS_SQL}) WHERE bar = 'day' WINDOW w AS (PARTITION BY symbol ORDER BY bar_start)),
r AS (SELECT symbol, d, s, ln(close / p) AS r FROM c WHERE close > 0 AND p > 0)
SELECT a.symbol, b.symbol, count(*), CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END
FROM r AS a JOIN r AS b ON a.d = b.d AND a.s = b.s AND a.symbol != b.symbol
WHERE a.symbol IN (SELECT symbol FROM watchlist) GROUP BY 1, 2 HAVING count(*) >= 2
"""

# A day is missing when the symbol was seen before it and not on it; missing days less their number in
# the symbol's own count stay the same along a gap.
QUOTE_GAPS_SQL = f"""
WITH seen AS (SELECT DISTINCT symbol, {_UTC_DATE.format(c='"timestamp"')} AS d FROM processed_quotes),
days AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM seen WHERE isodow(d) < 6)),
missing AS (SELECT f.symbol, d, n FROM (SELECT symbol, min(d) AS first FROM seen WHERE isodow(d) < 6 GROUP BY 1) AS f
            JOIN days ON d > first ANTI JOIN seen USING (symbol, d))
SELECT symbol, min(d), max(d), count(*), max(n) = (SELECT max(n) FROM days)
FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS gap FROM missing) GROUP BY symbol, gap
"""

DAILY_STATS_REVISIONS_SQL = f"""
WITH q AS (SELECT symbol, {_UTC_DATE.format(c='"timestamp"')} AS date, {_UTC_DATE.format(c='processed_at')} AS known, {_P} AS p, volume
           FROM processed_quotes),
v AS (SELECT DISTINCT symbol, date, known AS known_from FROM q)
SELECT symbol, date, known_from, lead(known_from) OVER (PARTITION BY symbol, date ORDER BY known_from) AS known_to,
       avg(p), min(p), max(p), stddev_samp(p), CAST(sum(volume) AS BIGINT), count(*), max(p) - min(p),
       (max(p) - min(p)) / nullif(avg(p), 0) * 100
FROM v JOIN q USING (symbol, date) WHERE known <= known_from GROUP BY 1, 2, 3
"""

STATEMENTS.update({
    "price_bars_job": PRICE_BARS_SQL,
    "watchlist_correlations": WATCHLIST_CORRELATIONS_SQL,
    "quote_gaps": QUOTE_GAPS_SQL,
    "daily_stats_revisions": DAILY_STATS_REVISIONS_SQL,
})
