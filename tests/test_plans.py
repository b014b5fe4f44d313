"""Physical plans stay on the JVM, push filters and columns into the scans, and never pair all rows."""

from __future__ import annotations

import pytest

from panelytics import jobs
from panelytics.sources.tables import SchemaMismatch, read_table

PLANNED = ["annual_prices", "annual_wages", "wage_decline_counts", "growth_regimes",
           "gdp_growth_alignment", "growth_gaps", "price_outliers", "revision_report",
           "rolling_price_mean", "headcount_weighted_wages", "food_price_index"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_pairing_of_all_rows(spark, small_root, name):
    plan = plan_text(getattr(jobs, name)(spark, small_root))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_the_first_price_year_is_found_without_a_window(spark, small_root):
    assert "Window [min(year" not in plan_text(jobs.food_price_index(spark, small_root))


def test_filters_and_columns_reach_the_scan(spark, small_root):
    # Reports on the raw feed filter before any merge, so the filter and the
    # column list reach the Parquet reader.  (After a merge they cannot: a
    # revision may change any column of an id.)
    plan = plan_text(jobs.late_arrival_report(spark, small_root))
    assert "PushedFilters: [IsNotNull(date_to)]" in plan
    assert ("ReadSchema: struct<category_code:bigint,date_from:timestamp,date_to:timestamp,"
            "recorded_at:timestamp>") in plan


def test_code_lists_join_by_broadcast(spark, small_root):
    plan = plan_text(jobs.annual_prices(spark, small_root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_schema_mismatch_is_rejected(spark, scratch):
    spark.createDataFrame([(1, "x")], "id string, value string").write.parquet(f"{scratch}/prices.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "prices")


def test_the_catalogue_reads_clean_rows_only_for_the_view_that_lists_them(spark, small_root, monkeypatch):
    leaves, write = [], jobs.write_table

    def store(df, table_root, **options):
        if table_root.endswith("catalog_summary"):
            found = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            leaves.extend(found.apply(k).simpleString(100) for k in range(found.size()))
        return write(df, table_root, **options)

    monkeypatch.setattr(jobs, "write_table", store)
    jobs.analysis_catalog(spark, small_root)
    assert sum("category_code#" in leaf for leaf in leaves) == 1  # price_observations
    assert not any("value_type_code#" in leaf for leaf in leaves)
