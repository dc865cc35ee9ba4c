"""Queries against independent DuckDB statements of their results, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from reportkit.plans import (accounts, calendar, files, gauges, inventory, mart, payloads, quality, sales, scorecards, streams,
                             tables, tracks)
from tests.oracle_compare import duck, same_rows

CASES = {
    "site_stock_planning": (inventory.site_stock_planning, inventory.SITE_STOCK_PLANNING_SQL),
    "model_relationship_check": (quality.model_relationship_check, quality.MODEL_RELATIONSHIP_CHECK_SQL),
    "sales_daily_cover_by_site": (inventory.sales_daily_cover_by_site, inventory.SALES_DAILY_COVER_BY_SITE_SQL),
    "account_version_history": (tables.account_version_history, tables.ACCOUNT_VERSION_HISTORY_SQL),
    "sales_mart_refresh": (mart.sales_mart_refresh, mart.SALES_MART_REFRESH_SQL),
    "store_scorecard_by_report_date": (scorecards.store_scorecard_by_report_date, scorecards.STORE_SCORECARD_BY_REPORT_DATE_SQL),
    "sales_measures_by_grain": (scorecards.sales_measures_by_grain, scorecards.SALES_MEASURES_BY_GRAIN_SQL),
    "monthly_sales_overview": (sales.monthly_sales_overview, sales.MONTHLY_SALES_OVERVIEW_SQL),
    "trailing_sales_by_type": (sales.trailing_sales_by_type, sales.TRAILING_SALES_BY_TYPE_SQL),
    "growth_3m_sales": (sales.growth_3m_sales, sales.GROWTH_3M_SALES_SQL),
    "growth_vs_prior_month": (sales.growth_vs_prior_month, sales.GROWTH_VS_PRIOR_MONTH_SQL),
    "rolling_cagr_sales": (sales.rolling_cagr_sales, sales.ROLLING_CAGR_SALES_SQL),
    "to_date_sales": (sales.to_date_sales, sales.TO_DATE_SALES_SQL),
    "period_measure_by_label": (sales.period_measure_by_label, sales.PERIOD_MEASURE_BY_LABEL_SQL),
    "moving_average_daily_sales": (sales.moving_average_daily_sales, sales.MOVING_AVERAGE_DAILY_SALES_SQL),
    "online_sales_by_type": (sales.online_sales_by_type, sales.ONLINE_SALES_BY_TYPE_SQL),
    "trailing_by_key_sales": (sales.trailing_by_key_sales, sales.TRAILING_BY_KEY_SALES_SQL),
    "trailing_before_sales": (sales.trailing_before_sales, sales.TRAILING_BEFORE_SALES_SQL),
    "fiscal_quarter_sales": (sales.fiscal_quarter_sales, sales.FISCAL_QUARTER_SALES_SQL),
    "sales_within_report_range": (sales.sales_within_report_range, sales.SALES_WITHIN_REPORT_RANGE_SQL),
    "quarterly_sales_by_store": (sales.quarterly_sales_by_store, sales.QUARTERLY_SALES_BY_STORE_SQL),
    "account_activity_span": (sales.account_activity_span, sales.ACCOUNT_ACTIVITY_SPAN_SQL),
    "late_loaded_lines": (sales.late_loaded_lines, sales.LATE_LOADED_LINES_SQL),
    "account_sales_summary": (sales.account_sales_summary, sales.ACCOUNT_SALES_SUMMARY_SQL),
    "sales_history_union": (sales.sales_history_union, sales.SALES_HISTORY_UNION_SQL),
    "drop_helper_columns": (sales.drop_helper_columns, sales.DROP_HELPER_COLUMNS_SQL),
    "cast_sales_columns": (sales.cast_sales_columns, sales.CAST_SALES_COLUMNS_SQL),
    "order_type_variants": (sales.order_type_variants, sales.ORDER_TYPE_VARIANTS_SQL),
    "trailing_sales_by_store": (sales.trailing_sales_by_store, sales.TRAILING_SALES_BY_STORE_SQL),
    "rolling_cagr_by_store": (sales.rolling_cagr_by_store, sales.ROLLING_CAGR_BY_STORE_SQL),
    "trading_day_profile": (sales.trading_day_profile, sales.TRADING_DAY_PROFILE_SQL),
    "process_performance_by_month": (gauges.process_performance_by_month, gauges.PROCESS_PERFORMANCE_BY_MONTH_SQL),
    "date_dim_fiscal": (calendar.date_dim_fiscal, calendar.DATE_DIM_FISCAL_SQL),
    "date_dim_full": (calendar.date_dim_full, calendar.DATE_DIM_FULL_SQL),
    "date_dim_compact": (calendar.date_dim_compact, calendar.DATE_DIM_COMPACT_SQL),
    "date_spine_range": (calendar.date_spine_range, calendar.DATE_SPINE_RANGE_SQL),
    "date_spine_from_order_dates": (calendar.date_spine_from_order_dates, calendar.DATE_SPINE_FROM_ORDER_DATES_SQL),
    "date_key_roundtrip": (calendar.date_key_roundtrip, calendar.DATE_KEY_ROUNDTRIP_SQL),
    "month_start_keys": (calendar.month_start_keys, calendar.MONTH_START_KEYS_SQL),
    "fiscal_from_year_month": (calendar.fiscal_from_year_month, calendar.FISCAL_FROM_YEAR_MONTH_SQL),
    "backward_days_on_hand": (inventory.backward_days_on_hand, inventory.BACKWARD_DAYS_ON_HAND_SQL),
    "prior_year_sales_rate": (inventory.prior_year_sales_rate, inventory.PRIOR_YEAR_SALES_RATE_SQL),
    "forward_l12m_days_on_hand": (inventory.forward_l12m_days_on_hand, inventory.FORWARD_L12M_DAYS_ON_HAND_SQL),
    "sales_inventory_alignment": (inventory.sales_inventory_alignment, inventory.SALES_INVENTORY_ALIGNMENT_SQL),
    "revenue_duplicate_rows": (quality.revenue_duplicate_rows, quality.REVENUE_DUPLICATE_ROWS_SQL),
    "revenue_surplus_copies": (quality.revenue_surplus_copies, quality.REVENUE_SURPLUS_COPIES_SQL),
    "revenue_distinct_rows": (quality.revenue_distinct_rows, quality.REVENUE_DISTINCT_ROWS_SQL),
    "order_line_duplicate_keys": (quality.order_line_duplicate_keys, quality.ORDER_LINE_DUPLICATE_KEYS_SQL),
    "order_line_numbering": (quality.order_line_numbering, quality.ORDER_LINE_NUMBERING_SQL),
    "feed_batch_key_conflicts": (quality.feed_batch_key_conflicts, quality.FEED_BATCH_KEY_CONFLICTS_SQL),
    "snapshot_resend_audit": (quality.snapshot_resend_audit, quality.SNAPSHOT_RESEND_AUDIT_SQL),
    "rename_account_columns": (accounts.rename_account_columns, accounts.RENAME_ACCOUNT_COLUMNS_SQL),
    "select_by_position": (accounts.select_by_position, accounts.SELECT_BY_POSITION_SQL),
    "collapse_other_status": (accounts.collapse_other_status, accounts.COLLAPSE_OTHER_STATUS_SQL),
    "recode_region": (accounts.recode_region, accounts.RECODE_REGION_SQL),
    "combine_contact_text": (accounts.combine_contact_text, accounts.COMBINE_CONTACT_TEXT_SQL),
    "account_company_list": (accounts.account_company_list, accounts.ACCOUNT_COMPANY_LIST_SQL),
    "try_cast_credit_limits": (accounts.try_cast_credit_limits, accounts.TRY_CAST_CREDIT_LIMITS_SQL),
    "staged_view_query": (accounts.staged_view_query, accounts.STAGED_VIEW_QUERY_SQL),
    "streams_rate_since_release": (tracks.streams_rate_since_release, tracks.STREAMS_RATE_SINCE_RELEASE_SQL),
    "season_average_streams": (tracks.season_average_streams, tracks.SEASON_AVERAGE_STREAMS_SQL),
    "season_track_count": (tracks.season_track_count, tracks.SEASON_TRACK_COUNT_SQL),
    "bpm_bin_summary": (tracks.bpm_bin_summary, tracks.BPM_BIN_SUMMARY_SQL),
    "top_tracks_by_streams": (tracks.top_tracks_by_streams, tracks.TOP_TRACKS_BY_STREAMS_SQL),
    "top_streams_key_distribution": (tracks.top_streams_key_distribution, tracks.TOP_STREAMS_KEY_DISTRIBUTION_SQL),
    "track_stream_ranking": (tracks.track_stream_ranking, tracks.TRACK_STREAM_RANKING_SQL),
    "copy_by_position": (tracks.copy_by_position, tracks.COPY_BY_POSITION_SQL),
    "gauge_overall_stats": (gauges.gauge_overall_stats, gauges.GAUGE_OVERALL_STATS_SQL),
    "gauge_sigma_filter": (gauges.gauge_sigma_filter, gauges.GAUGE_SIGMA_FILTER_SQL),
    "capability_summary": (gauges.capability_summary, gauges.CAPABILITY_SUMMARY_SQL),
    "json_token_extract": (payloads.json_token_extract, payloads.JSON_TOKEN_EXTRACT_SQL),
    "upload_content_base64": (payloads.upload_content_base64, payloads.UPLOAD_CONTENT_BASE64_SQL),
    "filter_landing_files": (files.filter_landing_files, files.FILTER_LANDING_FILES_SQL),
    "split_file_names": (files.split_file_names, files.SPLIT_FILE_NAMES_SQL),
    "sales_lines_stream_load": (streams.sales_lines_stream_load, streams.SALES_LINES_STREAM_LOAD_SQL),
    "streaming_monthly_sales": (streams.streaming_monthly_sales, streams.STREAMING_MONTHLY_SALES_SQL),
    "streaming_gauge_hourly_stats": (streams.streaming_gauge_hourly_stats, streams.STREAMING_GAUGE_HOURLY_STATS_SQL),
    "account_feed_history_append": (tables.account_feed_history_append, tables.ACCOUNT_FEED_HISTORY_APPEND_SQL),
    "update_month_start_column": (tables.update_month_start_column, tables.UPDATE_MONTH_START_COLUMN_SQL),
    "truncate_feed_table": (tables.truncate_feed_table, tables.TRUNCATE_FEED_TABLE_SQL),
    "add_account_columns": (tables.add_account_columns, tables.ADD_ACCOUNT_COLUMNS_SQL),
    "publish_sales_view": (tables.publish_sales_view, tables.PUBLISH_SALES_VIEW_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    c = duck(sf001)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, con, name):
    fn, sql = CASES[name]
    df = fn(spark, sf001)
    got = df.collect()
    expected = con.execute(sql).fetchall()
    ok, why = same_rows(got, expected)
    assert ok, f"{name}: {why}"


def test_approx_distinct_within_five_percent(spark, sf001, con):
    exact = {r[0]: r[1] for r in con.execute(sales.APPROX_DISTINCT_ACCOUNTS_EXACT_SQL).fetchall()}
    got = sales.approx_distinct_accounts_by_month(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_accounts - exact[r.month_start]) <= 0.05 * exact[r.month_start] + 0.5


def test_current_lines_fixed_columns(spark, sf001, con):
    got = quality.revenue_current_lines(spark, sf001).select("line_id", "loaded_at", "amount", "versions").collect()
    ok, why = same_rows(got, con.execute(quality.REVENUE_CURRENT_LINE_KEYS_SQL).fetchall())
    assert ok, why


def test_streaming_current_lines_fixed_columns(spark, sf001, con):
    got = streams.streaming_current_lines(spark, sf001).select("line_id", "loaded_at", "amount").collect()
    sql = "SELECT line_id, loaded_at, amount FROM (" + quality.REVENUE_CURRENT_LINE_KEYS_SQL + ")"
    ok, why = same_rows(got, con.execute(sql).fetchall())
    assert ok, why


def test_approx_quantiles_rank_within_one_percent(spark, sf001, con):
    import math
    got = sales.approx_amount_quantiles(spark, sf001).collect()
    exact_n = dict(con.execute("SELECT order_type, COUNT(amount) FROM revenue_lines GROUP BY 1 HAVING COUNT(amount) > 0").fetchall())
    assert {r.order_type for r in got} == set(exact_n)
    for r in got:
        assert r.n == exact_n[r.order_type]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = con.execute(
                "SELECT COUNT(*) FILTER (WHERE amount < ?), COUNT(*) FILTER (WHERE amount <= ?) FROM revenue_lines "
                "WHERE order_type IS NOT DISTINCT FROM ? AND amount IS NOT NULL", [v, v, r.order_type]).fetchone()
            assert hi > lo, "the value must be an amount of the group"
            target = math.ceil(q * r.n)
            # Some rank held by v (lo+1 .. hi) must lie within 1% of n of the exact rank.
            assert lo + 1 - 0.01 * r.n <= target <= hi + 0.01 * r.n


def test_account_xml_export_round_trip(spark, sf001):
    import os
    from xml.dom import minidom

    import pyarrow.parquet as pq
    master = pq.read_table(os.path.join(sf001, "account_master.parquet")).to_pylist()
    got = payloads.account_xml_export(spark, sf001).collect()
    assert len(got) == len(master)

    def text(el, tag):
        found = [c for c in el.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == tag]
        return None if not found else "".join(n.data for n in found[0].childNodes if n.nodeType == n.TEXT_NODE)

    seen = []
    for r in got:
        root = minidom.parseString(r.xml.encode()).documentElement
        contact = [c for c in root.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == "contact"]
        seen.append((int(root.getAttribute("id")), root.getAttribute("company") if root.hasAttribute("company") else None,
                     text(root, "name"), text(root, "status"), text(root, "region"),
                     text(contact[0], "phone") if contact else None, text(contact[0], "email") if contact else None,
                     text(root, "credit_limit")))
    expected = [(m["account_id"], m["company_code"], m["account_name"], m["status_code"], m["region_code"], m["phone"],
                 m["email"], None if m["credit_limit"] is None else f"{m['credit_limit']:.2f}") for m in master]
    from collections import Counter
    assert Counter(seen) == Counter(expected)


def test_queries_match_reference_sql_on_odd_tables(spark, data_root):
    """The same comparisons on the copy of the tables with NULLs, repeated rows and repeated keys."""
    import os
    odd = os.path.join(data_root, "odd")
    c = duck(odd)
    mismatches = []
    for name, (fn, sql) in sorted(CASES.items()):
        ok, why = same_rows(fn(spark, odd).collect(), c.execute(sql).fetchall())
        if not ok:
            mismatches.append(f"{name}: {why[:300]}")
    c.close()
    assert not mismatches, mismatches
