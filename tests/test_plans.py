"""Plan shape: filters reach the Parquet scan, only needed columns are read, no Python evaluation."""

import re

import pytest

from quotelake import tables
from quotelake.operators import analytics, views
from quotelake.plans import forum, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query, pushed", [
    (reports.feature_history, "EqualTo(symbol,QRLX)"),
    (reports.recent_daily_stats, "GreaterThanOrEqual(timestamp"),
    (reports.momentum_trend, "In(symbol"),
])
def test_filters_reach_the_scan(spark, sf001, query, pushed):
    assert pushed in plan_of(query(spark, sf001))


@pytest.mark.parametrize("query", [reports.market_summary, reports.most_volatile, reports.cross_symbol_comparison])
def test_latest_date_reports_filter_the_scan(spark, sf001, query):
    assert re.search(r"DataFilters: \[[^\]]*timestamp#\d+ >= \w*[Ss]ubquery", plan_of(query(spark, sf001)))


def test_latest_day_volatility_equals_that_of_the_whole_history(spark, sf0001):
    quotes = tables.quotes(spark, sf0001)
    whole = views.most_volatile(analytics.volatility_metrics(quotes)).collect()
    latest = views.most_volatile(analytics.volatility_metrics(views.latest_day_and_previous(quotes))).collect()
    assert whole and [r.symbol for r in latest] == [r.symbol for r in whole]
    for column in ("daily_volatility", "intraday_range_pct", "atr_approx"):
        assert [r[column] for r in latest] == pytest.approx([r[column] for r in whole], nan_ok=True)


def test_daily_report_reads_only_needed_columns(spark, sf001):
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan_of(reports.market_summary(spark, sf001))).group(1)
    assert "open" not in schema and "pipeline_version" not in schema


@pytest.mark.parametrize("query", [reports.signal_history, reports.trend_and_risk_labels, forum.mention_counts,
                                   forum.parse_posts, reports.portfolio_overview])
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
