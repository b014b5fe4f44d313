"""Tables stored as folders, state that outlasts a session, and inputs without usable rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from panelytics import jobs
from panelytics.operators.clustering import kmeans
from panelytics.operators.series import linear_trend
from panelytics.plans import analytics, quality
from panelytics.session import shared_dir
from panelytics.sources.tables import read_stored, write_table


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def folder_root(spark, small_root, scratch):
    """The sample tables with both feeds stored as folders of several files."""
    for name in os.listdir(small_root):
        if name in ("prices.parquet", "payroll.parquet"):
            spark.read.parquet(f"{small_root}/{name}").repartition(3).write.parquet(f"{scratch}/{name}")
        else:
            shutil.copy(f"{small_root}/{name}", scratch)
    return scratch


@pytest.mark.parametrize("job", [jobs.stream_price_ingest, jobs.stream_late_price_alerts, jobs.stream_payroll_ingest])
def test_a_folder_streams_like_a_single_file(spark, small_root, folder_root, job):
    assert rows_of(job(spark, folder_root)) == rows_of(job(spark, small_root))


def test_a_file_added_to_the_folder_is_read_by_the_next_run(spark, folder_root):
    before = jobs.stream_late_price_alerts(spark, folder_root).count()
    late = (spark.read.parquet(f"{folder_root}/prices.parquet").limit(1)
            .withColumn("id", F.lit(-5).cast("long")).withColumn("date_to", F.lit("2010-01-04").cast("timestamp"))
            .withColumn("recorded_at", F.lit("2011-01-01").cast("timestamp")))
    late.write.mode("append").parquet(f"{folder_root}/prices.parquet")
    assert jobs.stream_late_price_alerts(spark, folder_root).count() == before + 1


def test_the_shared_folder_is_the_same_for_every_session(spark):
    own = spark.sparkContext.getCheckpointDir()  # named anew by every session
    assert own.rpartition("/")[0].endswith(shared_dir(spark).removeprefix("file:"))


def test_a_partitioned_table_without_rows_keeps_its_columns(spark, scratch):
    empty = spark.createDataFrame([], "id long, price_year int")
    write_table(empty, f"{scratch}/none", partition_by=["price_year"])
    stored = read_stored(spark, f"{scratch}/none")
    assert stored.count() == 0 and set(stored.columns) == {"id", "price_year"}


def test_correlation_has_a_row_for_every_pair(spark):
    alignment = spark.createDataFrame([], "response_lag int, gdp_ratio double, price_ratio double, wage_ratio double")
    found = sorted(tuple(r) for r in analytics.gdp_wage_correlation(alignment).collect())
    assert found == [("price", 0, 0, None), ("price", 1, 0, None), ("wage", 0, 0, None), ("wage", 1, 0, None)]


def test_a_constant_series_has_no_r2(spark):
    series = spark.createDataFrame([("a", 2010 + k, 16.9) for k in range(6)], "k string, year int, price double")
    assert linear_trend(series, ["k"], "year", "price").first()["r2"] is None


def test_a_price_equal_to_a_bound_is_no_outlier(spark):
    rows = [(k, 1, 2010, v) for k, v in enumerate([0.7, 0.7, 0.7, 2.1, 2.11])]
    clean = spark.createDataFrame(rows, "id long, category_code long, price_year int, value double")
    assert [r["id"] for r in quality.price_outliers(clean).collect()] == [4]


def test_clustering_without_points_is_empty(spark):
    found = kmeans(spark.createDataFrame([], "k string, x double"), "k", ["x"])
    assert found.columns == ["k", "x", "cluster", "centre_x"] and found.count() == 0


def test_regional_seasonal_profile(spark):
    codes = spark.createDataFrame([(1, "Bread", 1.0, "kg")], "code long, name string, price_value double, price_unit string")
    rows = [("A", 2010, "2010-01-04", 10.0), ("A", 2010, "2010-01-11", 20.0), ("A", 2010, "2010-07-05", 5.0),
            ("A", 2011, "2011-01-03", 8.0), (None, 2010, "2010-01-04", 3.0)]
    clean = (spark.createDataFrame(rows, "region_code string, price_year int, day string, value double")
             .withColumn("category_code", F.lit(1).cast("long")).withColumn("date_from", F.col("day").cast("timestamp")))
    found = {(r["region_code"], r["month"]): (r["seasonal_factor"], r["n_years"])
             for r in analytics.regional_seasonal_profile(clean, codes).collect()}
    # Region A in 2010: months 15 and 5, year 10; in 2011 January alone.
    assert found == {("A", 1): (1.25, 2), ("A", 7): (0.5, 1), (None, 1): (1.0, 1)}
