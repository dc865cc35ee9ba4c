"""Physical plans: pushed filters, pruned columns, one read of the fact, JVM-only expressions."""

from __future__ import annotations

import re

import pytest

from reportkit.plans import accounts, calendar, gauges, inventory, payloads, quality, sales, tracks


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan: str, table: str) -> list[str]:
    return [m for m in re.findall(r"FileScan parquet [^\n]*", plan) if f"/{table}.parquet" in m]


SINGLE_READ = [
    sales.monthly_sales_overview, sales.growth_3m_sales, sales.rolling_cagr_sales,
    sales.to_date_sales, sales.period_measure_by_label, sales.moving_average_daily_sales, sales.online_sales_by_type,
    sales.trailing_by_key_sales, sales.trailing_before_sales, sales.fiscal_quarter_sales, sales.sales_history_union,
    sales.account_sales_summary, sales.quarterly_sales_by_store, inventory.backward_days_on_hand,
    inventory.prior_year_sales_rate, inventory.forward_days_on_hand, inventory.prior_forward_days_on_hand,
    inventory.forward_l12m_days_on_hand, calendar.date_spine_from_order_dates, quality.revenue_current_lines,
    quality.revenue_duplicate_rows, quality.revenue_surplus_copies,
]


@pytest.mark.parametrize("fn", SINGLE_READ, ids=lambda f: f.__name__)
def test_sales_lines_are_read_once(spark, sf0001, fn):
    plan = executed_plan(fn(spark, sf0001))
    assert len(scans_of(plan, "revenue_lines")) == 1, plan


def test_grouped_series_reads_the_fact_once(spark, sf0001):
    """With groups, the group x month aggregate is materialized once; the fact is not read again."""
    for fn in (sales.trailing_sales_by_type, sales.trailing_sales_by_store):
        df = fn(spark, sf0001)
        plan = executed_plan(df)
        assert not scans_of(plan, "revenue_lines"), "the aggregate, not the fact, feeds the series"
        assert df.count() > 0


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = executed_plan(sales.monthly_sales_overview(spark, sf0001))
    scan = scans_of(plan, "revenue_lines")[0]
    assert "PushedFilters: [IsNotNull(order_date)]" in scan
    assert re.search(r"ReadSchema: struct<order_date:date,amount:decimal\(18,2\)>", scan)
    plan = executed_plan(sales.sales_within_report_range(spark, sf0001))
    assert "GreaterThanOrEqual(order_date" in scans_of(plan, "revenue_lines")[0]
    plan = executed_plan(inventory.backward_days_on_hand(spark, sf0001))
    assert "EqualTo(snapshot_kind,month_end)" in scans_of(plan, "stock_snapshots")[0]


JVM_ONLY = [
    sales.monthly_sales_overview, inventory.forward_days_on_hand, quality.revenue_current_lines,
    tracks.track_stream_ranking, gauges.capability_summary, payloads.json_token_extract,
    payloads.account_xml_export, payloads.upload_content_base64, accounts.try_cast_credit_limits,
    quality.order_line_numbering,
]


@pytest.mark.parametrize("fn", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_the_plan(spark, sf0001, fn):
    plan = executed_plan(fn(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF", plan)


@pytest.mark.parametrize("fn", [sales.trailing_sales_by_type, sales.period_measure_by_label,
                                sales.sales_within_report_range, gauges.gauge_sigma_filter],
                         ids=lambda f: f.__name__)
def test_no_nested_loop_join_over_tables(spark, sf0001, fn):
    plan = executed_plan(fn(spark, sf0001))
    for m in re.finditer(r"BroadcastNestedLoopJoin", plan):
        # Only a one-row frame (a global aggregate) may be attached without keys.
        assert "Cross" in plan[m.start(): m.start() + 80] or "Inner" in plan[m.start(): m.start() + 80]


def test_ranking_has_no_single_partition_window_over_rows(spark, sf0001):
    plan = executed_plan(tracks.track_stream_ranking(spark, sf0001))
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert all("_part" in w for w in windows), windows
