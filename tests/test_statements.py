"""Each analytic query equals its DuckDB statement on the sf0.01 tables."""

import os

import pytest

from quotelake.plans import lists, market, reports, trends
from quotelake.plans.statements import STATEMENTS
from tests.compare import duck, same_rows

QUERIES = {
    "daily_stats_job": market.daily_stats_job,
    "ml_features_job": market.ml_features_job,
    "volatility_metrics_job": market.volatility_metrics_job,
    "read_result_table": market.read_result_table,
    "log_returns": market.log_returns,
    "price_bars_job": market.price_bars_job,
    "daily_stats_revisions": market.daily_stats_revisions,
    "quote_gaps": market.quote_gaps,
    "watchlist_correlations": reports.watchlist_correlations,
    "recent_daily_stats": reports.recent_daily_stats,
    "market_summary": reports.market_summary,
    "most_volatile": reports.most_volatile,
    "cross_symbol_comparison": reports.cross_symbol_comparison,
    "momentum_trend": reports.momentum_trend,
    "price_movers": reports.price_movers,
    "data_freshness": reports.data_freshness,
    "newest_rows": reports.newest_rows,
    "buy_signal_alerts_job": reports.buy_signal_alerts_job,
    "signal_summary": reports.signal_summary,
    "read_symbol_lists": lists.read_symbol_lists,
    "watchlist_additions": lists.watchlist_additions,
    "restrict_to_universe": market.restrict_to_universe,
    "read_trending": trends.read_trending,
    "daily_trend_snapshots": trends.daily_trend_snapshots,
    "current_trending": trends.current_trending,
    "top_trending": trends.top_trending,
    "trending_history": trends.trending_history,
    "mentions_by_community": trends.mentions_by_community,
    "trend_and_risk_labels": reports.trend_and_risk_labels,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_statement(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    got = QUERIES[name](spark, tables_dir).collect()
    want = duck(tables_dir, STATEMENTS[name])
    ok, why = same_rows([tuple(r) for r in got], want)
    assert ok, why
