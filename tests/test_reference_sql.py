"""Every query with a reference statement returns what DuckDB returns for that statement.

Runs on the smallest sample and on the odd sample (NULLs, repeated rows and
repeated keys).  Streaming and incremental jobs are compared with the batch
statement of the table they maintain.
"""

from __future__ import annotations

import pytest

from panelytics import jobs
from panelytics.plans import (analytics_sql, cleaning_sql, earlier_sql, growth_sql, marts_sql,
                              quality_sql, questions_sql, vintages_sql)
from panelytics.streaming import feeds_sql
from panelytics.testing import compare, duckdb_rows

CASES = {
    "merge_price_revisions": (jobs.merge_price_revisions, cleaning_sql.CURRENT_PRICES_SQL),
    "merge_payroll_revisions": (jobs.merge_payroll_revisions, cleaning_sql.CURRENT_PAYROLL_SQL),
    "ingest_prices": (jobs.ingest_prices, cleaning_sql.CLEAN_PRICES_SQL),
    "quarantine_prices": (jobs.quarantine_prices, cleaning_sql.QUARANTINED_PRICES_SQL),
    "ingest_payroll": (jobs.ingest_payroll, cleaning_sql.CLEAN_PAYROLL_SQL),
    "quarantine_payroll": (jobs.quarantine_payroll, cleaning_sql.QUARANTINED_PAYROLL_SQL),
    "unknown_code_report": (jobs.unknown_code_report, cleaning_sql.UNKNOWN_CODE_REPORT_SQL),
    "validate_economies": (jobs.validate_economies, cleaning_sql.ECONOMY_ISSUES_SQL),
    "price_observations": (jobs.price_observations, cleaning_sql.PRICE_OBSERVATIONS_SQL),
    "cross_year_audit": (jobs.cross_year_audit, cleaning_sql.CROSS_YEAR_AUDIT_SQL),
    "annual_prices": (jobs.annual_prices, marts_sql.ANNUAL_PRICES_SQL),
    "annual_wages": (jobs.annual_wages, marts_sql.ANNUAL_WAGES_SQL),
    "build_wage_price_mart": (jobs.build_wage_price_mart, marts_sql.WAGE_PRICE_MART_SQL),
    "build_macro_mart": (jobs.build_macro_mart, marts_sql.MACRO_MART_SQL),
    "build_wage_change_mart": (jobs.build_wage_change_mart, marts_sql.WAGE_CHANGE_MART_SQL),
    "build_macro_growth_mart": (jobs.build_macro_growth_mart, marts_sql.MACRO_GROWTH_MART_SQL),
    "regional_annual_prices": (jobs.regional_annual_prices, marts_sql.REGIONAL_ANNUAL_PRICES_SQL),
    "quarterly_wages": (jobs.quarterly_wages, marts_sql.QUARTERLY_WAGES_SQL),
    "annual_headcounts": (jobs.annual_headcounts, marts_sql.ANNUAL_HEADCOUNTS_SQL),
    "wage_decline_counts": (jobs.wage_decline_counts, questions_sql.WAGE_DECLINE_COUNTS_SQL),
    "purchasing_power": (jobs.purchasing_power, questions_sql.PURCHASING_POWER_SQL),
    "purchasing_power_endpoints": (jobs.purchasing_power_endpoints,
                                   questions_sql.PURCHASING_POWER_ENDPOINTS_SQL),
    "slowest_price_growth": (jobs.slowest_price_growth, questions_sql.SLOWEST_PRICE_GROWTH_SQL),
    "slowest_price_rise": (jobs.slowest_price_rise, questions_sql.SLOWEST_PRICE_RISE_SQL),
    "price_growth_ranking": (jobs.price_growth_ranking, questions_sql.PRICE_GROWTH_RANKING_SQL),
    "yearly_growth": (jobs.yearly_growth, questions_sql.YEARLY_GROWTH_SQL),
    "growth_regimes": (jobs.growth_regimes, questions_sql.GROWTH_REGIMES_SQL),
    "price_surge_years": (jobs.price_surge_years, questions_sql.PRICE_SURGE_YEARS_SQL),
    "gdp_forward_growth": (jobs.gdp_forward_growth, questions_sql.GDP_FORWARD_GROWTH_SQL),
    "gdp_growth_alignment": (jobs.gdp_growth_alignment, questions_sql.GDP_GROWTH_ALIGNMENT_SQL),
    "gdp_response_alignment": (jobs.gdp_response_alignment,
                               questions_sql.GDP_RESPONSE_ALIGNMENT_SQL),
    "real_wage_index": (jobs.real_wage_index, questions_sql.REAL_WAGE_INDEX_SQL),
    "annual_wages_by_label": (jobs.annual_wages_by_label, marts_sql.WAGES_BY_LABEL_SQL),
    "wage_changes": (jobs.wage_changes, earlier_sql.WAGE_CHANGES_SQL),
    "wage_decline_events": (jobs.wage_decline_events, earlier_sql.WAGE_DECLINE_EVENTS_SQL),
    "wages_in_years": (jobs.wages_in_years, earlier_sql.WAGES_IN_YEARS_SQL),
    "period_bounds": (jobs.period_bounds, earlier_sql.PERIOD_BOUNDS_SQL),
    "prices_in_years": (jobs.prices_in_years, earlier_sql.PRICES_IN_YEARS_SQL),
    "purchasing_power_by_industry": (jobs.purchasing_power_by_industry,
                                     earlier_sql.PURCHASING_POWER_BY_INDUSTRY_SQL),
    "slowest_price_rise_pct": (jobs.slowest_price_rise_pct, earlier_sql.SLOWEST_PRICE_RISE_PCT_SQL),
    "wage_growth_pct": (jobs.wage_growth_pct, earlier_sql.WAGE_GROWTH_PCT_SQL),
    "price_growth_pct": (jobs.price_growth_pct, earlier_sql.PRICE_GROWTH_PCT_SQL),
    "growth_gaps": (jobs.growth_gaps, earlier_sql.GROWTH_GAPS_SQL),
    "growth_gap_alerts": (jobs.growth_gap_alerts, earlier_sql.GROWTH_GAP_ALERTS_SQL),
    "gdp_growth_summary": (jobs.gdp_growth_summary, earlier_sql.GDP_GROWTH_SUMMARY_SQL),
    "rolling_price_mean": (jobs.rolling_price_mean, analytics_sql.ROLLING_PRICE_MEAN_SQL),
    "food_price_index": (jobs.food_price_index, analytics_sql.FOOD_PRICE_INDEX_SQL),
    "seasonal_price_profile": (jobs.seasonal_price_profile,
                               analytics_sql.SEASONAL_PRICE_PROFILE_SQL),
    "gdp_wage_correlation": (jobs.gdp_wage_correlation, analytics_sql.GDP_WAGE_CORRELATION_SQL),
    "price_trend_forecast": (jobs.price_trend_forecast, analytics_sql.PRICE_TREND_FORECAST_SQL),
    "wage_trend_forecast": (jobs.wage_trend_forecast, analytics_sql.WAGE_TREND_FORECAST_SQL),
    "regional_purchasing_power": (jobs.regional_purchasing_power,
                                  analytics_sql.REGIONAL_PURCHASING_POWER_SQL),
    "headcount_weighted_wages": (jobs.headcount_weighted_wages,
                                 analytics_sql.HEADCOUNT_WEIGHTED_WAGES_SQL),
    "food_basket_cost": (jobs.food_basket_cost, analytics_sql.FOOD_BASKET_COST_SQL),
    "industry_wage_ranking": (jobs.industry_wage_ranking, analytics_sql.INDUSTRY_WAGE_RANKING_SQL),
    "product_name_search": (jobs.product_name_search, analytics_sql.PRODUCT_NAME_SEARCH_SQL),
    "compound_price_growth": (jobs.compound_price_growth, analytics_sql.COMPOUND_PRICE_GROWTH_SQL),
    "wage_decline_streaks": (jobs.wage_decline_streaks, analytics_sql.WAGE_DECLINE_STREAKS_SQL),
    "wage_gap_to_average": (jobs.wage_gap_to_average, analytics_sql.WAGE_GAP_TO_AVERAGE_SQL),
    "macro_continent_summary": (jobs.macro_continent_summary,
                                analytics_sql.MACRO_CONTINENT_SUMMARY_SQL),
    "gdp_per_capita_ranking": (jobs.gdp_per_capita_ranking,
                               analytics_sql.GDP_PER_CAPITA_RANKING_SQL),
    "gdp_gap_fill": (jobs.gdp_gap_fill, analytics_sql.GDP_GAP_FILL_SQL),
    "wage_price_elasticity": (jobs.wage_price_elasticity, growth_sql.WAGE_PRICE_ELASTICITY_SQL),
    "regional_price_dispersion": (jobs.regional_price_dispersion,
                                  growth_sql.REGIONAL_PRICE_DISPERSION_SQL),
    "industry_headcount_shift": (jobs.industry_headcount_shift,
                                 growth_sql.INDUSTRY_HEADCOUNT_SHIFT_SQL),
    "price_index_chain": (jobs.price_index_chain, growth_sql.PRICE_INDEX_CHAIN_SQL),
    "wage_dispersion_by_year": (jobs.wage_dispersion_by_year,
                                growth_sql.WAGE_DISPERSION_BY_YEAR_SQL),
    "regional_real_wage": (jobs.regional_real_wage, growth_sql.REGIONAL_REAL_WAGE_SQL),
    "industry_real_wage": (jobs.industry_real_wage, growth_sql.INDUSTRY_REAL_WAGE_SQL),
    "price_revision_impact": (jobs.price_revision_impact, quality_sql.PRICE_REVISION_IMPACT_SQL),
    "price_growth_contributions": (jobs.price_growth_contributions,
                                   growth_sql.PRICE_GROWTH_CONTRIBUTIONS_SQL),
    "growth_vintages": (jobs.growth_vintages, vintages_sql.GROWTH_VINTAGES_SQL),
    "forecast_backtest": (jobs.forecast_backtest, analytics_sql.FORECAST_BACKTEST_SQL),
    "delivery_reconciliation": (jobs.delivery_reconciliation, quality_sql.DELIVERY_RECONCILIATION_SQL),
    "price_volatility": (jobs.price_volatility, quality_sql.PRICE_VOLATILITY_SQL),
    "price_outliers": (jobs.price_outliers, quality_sql.PRICE_OUTLIERS_SQL),
    "price_series_gaps": (jobs.price_series_gaps, quality_sql.PRICE_SERIES_GAPS_SQL),
    "payroll_coverage": (jobs.payroll_coverage, quality_sql.PAYROLL_COVERAGE_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality_sql.LATE_ARRIVAL_REPORT_SQL),
    "revision_report": (jobs.revision_report, quality_sql.REVISION_REPORT_SQL),
    "stream_price_ingest": (jobs.stream_price_ingest, cleaning_sql.CLEAN_PRICES_SQL),
    "stream_payroll_ingest": (jobs.stream_payroll_ingest, cleaning_sql.CLEAN_PAYROLL_SQL),
    "stream_late_price_alerts": (jobs.stream_late_price_alerts, feeds_sql.LATE_PRICE_ALERTS_SQL),
    "stream_annual_prices": (jobs.stream_annual_prices, marts_sql.ANNUAL_PRICES_SQL),
    "stream_weekly_prices": (jobs.stream_weekly_prices, feeds_sql.WEEKLY_ON_TIME_PRICES_SQL),
    "refresh_wage_price_mart": (jobs.refresh_wage_price_mart, marts_sql.WAGE_PRICE_MART_SQL),
}



@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sample, name):
    root = f"{data_dir}/{sample}"
    job, sql = CASES[name]
    cols, rows = duckdb_rows(root, sql)
    problems = compare(job(spark, root), cols, rows)
    assert not problems, "\n".join(problems)
