"""One function per named query: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the source tables as ``<name>.parquet``.  Each
job reads what it needs through a :class:`Panel`, which builds the clean
tables and marts lazily and shares them between the steps of one job, so a
plan that uses the clean prices twice reads and merges the feed once.

Jobs that store a table write it below the session's shared folder (see
:func:`panelytics.session.shared_dir`) as a new committed version, and return
the stored table.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelytics.catalog import Catalog
from panelytics.plans import (analytics, cleaning, earlier, growth, marts, quality, questions, refresh,
                              reports, vintages)
from panelytics.functions.calendar import year_utc
from panelytics.session import apply_job_conf, shared_dir
from panelytics.sources.tables import Sources, feed_source, read_stored, read_table, write_table
from panelytics.streaming import feeds


class Panel:
    """Sources of one folder and everything derived from them, built on first use."""

    def __init__(self, spark: SparkSession, root: str):
        apply_job_conf(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.src = Sources(spark, self.root)

    # -- clean tables -------------------------------------------------------
    @cached_property
    def current_prices(self) -> DataFrame:
        return cleaning.current_prices(self.src.prices)

    @cached_property
    def current_payroll(self) -> DataFrame:
        return cleaning.current_payroll(self.src.payroll)

    @cached_property
    def clean_prices(self) -> DataFrame:
        """Clean price rows for the analyses, merged without the free-text note."""
        return cleaning.clean_prices(cleaning.current_prices(self.src.prices, with_note=False),
                                     self.src.categories)

    @cached_property
    def clean_payroll(self) -> DataFrame:
        s = self.src
        return cleaning.clean_payroll(self.current_payroll, s.industries, s.value_types,
                                      s.calculations)

    @cached_property
    def observations(self) -> DataFrame:
        return cleaning.price_observations(self.clean_prices, self.src.categories)

    # -- yearly tables and marts ------------------------------------------------
    @cached_property
    def annual_prices(self) -> DataFrame:
        return marts.annual_prices(self.clean_prices, self.src.categories)

    @cached_property
    def annual_wages(self) -> DataFrame:
        return marts.annual_wages(self.clean_payroll, self.src.industries)

    @cached_property
    def mart(self) -> DataFrame:
        return marts.wage_price_mart(self.annual_wages, self.annual_prices)

    @cached_property
    def macro(self) -> DataFrame:
        return marts.macro_mart(self.src.economies, self.src.countries)

    @cached_property
    def wages_by_label(self) -> DataFrame:
        s = self.src
        return marts.annual_wages_by_label(self.clean_payroll, s.industries, s.value_types)

    @cached_property
    def product_prices(self) -> DataFrame:
        return marts.yearly_product_prices(self.observations)

    @cached_property
    def wage_changes(self) -> DataFrame:
        return earlier.wage_changes(self.wages_by_label)

    @cached_property
    def growth_gaps(self) -> DataFrame:
        return earlier.growth_gaps(earlier.wage_growth_pct(self.wages_by_label),
                                   earlier.price_growth_pct(self.product_prices))

    # -- storage ---------------------------------------------------------------------
    def table_root(self, name: str) -> str:
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        return f"{shared_dir(self.spark)}/panelytics/{tag}/{name}"

    def feed(self, name: str, job: str) -> tuple[str, str | None, str]:
        """Where a job streams a table from (folder, file-name filter), and its working folder.

        Running the job again resumes in that folder.  If the table's oldest file has
        been replaced, the job starts afresh in another one.
        """
        folder, pattern, mark = feed_source(self.spark, self.root, name)
        return folder, pattern, f"{self.table_root(job)}-{hashlib.sha1(mark.encode()).hexdigest()[:12]}"

    def store(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        root = self.table_root(name)
        write_table(df, root, partition_by=partition_by)
        return read_stored(self.spark, root)


# ---------------------------------------------------------------------------
# Cleaning and ingestion

def merge_price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the current version of every price id."""
    p = Panel(spark, root)
    return p.store(p.current_prices, "current_prices")


def merge_payroll_revisions(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return p.store(p.current_payroll, "current_payroll")


def ingest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Store current valid prices partitioned by ``price_year``; invalid ones go to quarantine.

    The feed is merged and labelled once; the labelled rows are kept (memory,
    spilling to disk) while both outputs are written, and recomputed from
    their lineage if an executor holding them is lost.
    """
    p = Panel(spark, root)
    labelled = cleaning.labelled_prices(p.current_prices, p.src.categories).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        p.store(labelled.where(F.col("reason").isNotNull()).select(*cleaning.PRICE_COLUMNS, "reason"),
                "price_quarantine")
        clean = (labelled.where(F.col("reason").isNull())
                 .select(*cleaning.PRICE_COLUMNS, year_utc("date_from").alias("price_year")))
        stored = p.store(clean, "clean_prices", partition_by=["price_year"])
    finally:
        labelled.unpersist()
    return stored.select(*cleaning.PRICE_COLUMNS, F.col("price_year").cast("int"))


def quarantine_prices(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return cleaning.quarantined_prices(p.current_prices, p.src.categories)


def ingest_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Store current valid payroll rows partitioned by ``payroll_year``; invalid ones go to quarantine."""
    p = Panel(spark, root)
    s = p.src
    labelled = cleaning.labelled_payroll(p.current_payroll, s.industries, s.value_types,
                                         s.calculations).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        p.store(labelled.where(F.col("reason").isNotNull())
                .select(*cleaning.PAYROLL_COLUMNS, "reason"), "payroll_quarantine")
        stored = p.store(labelled.where(F.col("reason").isNull()).select(*cleaning.PAYROLL_COLUMNS),
                         "clean_payroll", partition_by=["payroll_year"])
    finally:
        labelled.unpersist()
    return stored.select(*[F.col(c).cast("int") if c == "payroll_year" else F.col(c)
                           for c in cleaning.PAYROLL_COLUMNS])


def quarantine_payroll(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    s = p.src
    return cleaning.quarantined_payroll(p.current_payroll, s.industries, s.value_types,
                                        s.calculations)


def unknown_code_report(spark: SparkSession, root: str) -> DataFrame:
    s = Panel(spark, root).src
    return cleaning.unknown_code_report(s.prices, s.payroll, s.categories, s.industries,
                                        s.value_types, s.calculations)


def validate_economies(spark: SparkSession, root: str) -> DataFrame:
    s = Panel(spark, root).src
    return cleaning.validate_economies(s.economies, s.countries)


def price_observations(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).observations


def cross_year_audit(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return cleaning.cross_year_audit(p.clean_prices, p.src.categories)


# ---------------------------------------------------------------------------
# Yearly tables and marts

def annual_prices(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).annual_prices


def annual_wages(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).annual_wages


def build_wage_price_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store the yearly wage-price mart (table ``mart``) and return it."""
    p = Panel(spark, root)
    return p.store(p.mart, "mart")


def build_macro_mart(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return p.store(p.macro, "macro")


def build_wage_change_mart(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return p.store(marts.wage_change_mart(p.product_prices, p.wage_changes), "wage_change_mart")


def build_macro_growth_mart(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return p.store(marts.macro_growth_mart(p.src.economies, p.src.countries), "macro_growth")


def regional_annual_prices(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return marts.regional_annual_prices(p.clean_prices, p.src.categories)


def quarterly_wages(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return marts.quarterly_wages(p.clean_payroll, p.src.industries)


def annual_headcounts(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return marts.annual_headcounts(p.clean_payroll, p.src.industries)


# ---------------------------------------------------------------------------
# The five questions on the marts

def wage_decline_counts(spark: SparkSession, root: str) -> DataFrame:
    return questions.wage_decline_counts(Panel(spark, root).mart)


def purchasing_power(spark: SparkSession, root: str) -> DataFrame:
    return questions.purchasing_power(Panel(spark, root).mart)


def purchasing_power_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return questions.purchasing_power(Panel(spark, root).mart, endpoints_only=True)


def slowest_price_growth(spark: SparkSession, root: str) -> DataFrame:
    return questions.slowest_price_growth(Panel(spark, root).mart)


def slowest_price_rise(spark: SparkSession, root: str) -> DataFrame:
    return questions.slowest_price_rise(Panel(spark, root).mart)


def price_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    return questions.price_growth_ranking(Panel(spark, root).mart)


def yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    return questions.yearly_growth(Panel(spark, root).mart)


def growth_regimes(spark: SparkSession, root: str) -> DataFrame:
    return questions.growth_regimes(Panel(spark, root).mart)


def price_surge_years(spark: SparkSession, root: str) -> DataFrame:
    return questions.price_surge_years(Panel(spark, root).mart)


def gdp_forward_growth(spark: SparkSession, root: str) -> DataFrame:
    return questions.gdp_forward_growth(Panel(spark, root).macro)


def gdp_growth_alignment(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return questions.gdp_growth_alignment(p.mart, p.macro)


def gdp_response_alignment(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return questions.gdp_response_alignment(p.mart, p.macro)


def real_wage_index(spark: SparkSession, root: str) -> DataFrame:
    return questions.real_wage_index(Panel(spark, root).mart)


# ---------------------------------------------------------------------------
# Label-chosen wages, percent changes and gaps

def annual_wages_by_label(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).wages_by_label


def wage_changes(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).wage_changes


def wage_decline_events(spark: SparkSession, root: str) -> DataFrame:
    return earlier.wage_decline_events(Panel(spark, root).wages_by_label)


def wages_in_years(spark: SparkSession, root: str) -> DataFrame:
    return earlier.in_years(Panel(spark, root).wages_by_label)


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    return earlier.period_bounds(Panel(spark, root).observations)


def prices_in_years(spark: SparkSession, root: str) -> DataFrame:
    return earlier.in_years(Panel(spark, root).annual_prices)


def purchasing_power_by_industry(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return earlier.purchasing_power_by_industry(earlier.in_years(p.annual_prices),
                                                earlier.in_years(p.wages_by_label))


def slowest_price_rise_pct(spark: SparkSession, root: str) -> DataFrame:
    return earlier.slowest_price_rise_pct(Panel(spark, root).product_prices)


def wage_growth_pct(spark: SparkSession, root: str) -> DataFrame:
    return earlier.wage_growth_pct(Panel(spark, root).wages_by_label)


def price_growth_pct(spark: SparkSession, root: str) -> DataFrame:
    return earlier.price_growth_pct(Panel(spark, root).product_prices)


def growth_gaps(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).growth_gaps


def growth_gap_alerts(spark: SparkSession, root: str) -> DataFrame:
    return earlier.growth_gap_alerts(Panel(spark, root).growth_gaps)


def gdp_growth_summary(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return earlier.gdp_growth_summary(p.src.economies, p.growth_gaps)


# ---------------------------------------------------------------------------
# Further analyses

def rolling_price_mean(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_price_mean(Panel(spark, root).clean_prices)


def food_price_index(spark: SparkSession, root: str) -> DataFrame:
    return analytics.food_price_index(Panel(spark, root).annual_prices)


def seasonal_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seasonal_price_profile(Panel(spark, root).clean_prices)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_price_quantiles(Panel(spark, root).clean_prices)


def approx_distinct_regions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_regions(Panel(spark, root).clean_prices)


def approx_wage_median(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return analytics.approx_wage_median(p.clean_payroll, p.src.industries)


def gdp_wage_correlation(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return analytics.gdp_wage_correlation(questions.gdp_response_alignment(p.mart, p.macro))


def price_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_trend_forecast(Panel(spark, root).annual_prices)


def wage_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wage_trend_forecast(Panel(spark, root).annual_wages)


def product_growth_clusters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_growth_clusters(questions.product_mean_ratios(Panel(spark, root).mart))


def industry_wage_clusters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.industry_wage_clusters(Panel(spark, root).annual_wages)


def regional_purchasing_power(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return analytics.regional_purchasing_power(
        p.clean_payroll, marts.regional_annual_prices(p.clean_prices, p.src.categories))


def headcount_weighted_wages(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return analytics.headcount_weighted_wages(p.clean_payroll, p.src.industries, p.annual_wages)


def food_basket_cost(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return analytics.food_basket_cost(p.clean_prices, p.annual_wages)


def industry_wage_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.industry_wage_ranking(Panel(spark, root).annual_wages)


def product_name_search(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return analytics.product_name_search(p.src.categories, p.clean_prices)


def compound_price_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.compound_price_growth(Panel(spark, root).annual_prices)


def wage_decline_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wage_decline_streaks(Panel(spark, root).annual_wages)


def wage_gap_to_average(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wage_gap_to_average(Panel(spark, root).annual_wages)


def macro_continent_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Panel(spark, root).src
    return analytics.macro_continent_summary(s.economies, s.countries)


def gdp_per_capita_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.gdp_per_capita_ranking(Panel(spark, root).macro)


def gdp_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return analytics.gdp_gap_fill(Panel(spark, root).src.economies)


# ---------------------------------------------------------------------------
# Growth compared across products, regions and industries

def wage_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Per pack: how strongly its yearly price growth follows mean-wage growth."""
    p = Panel(spark, root)
    return growth.wage_price_elasticity(p.annual_wages, p.annual_prices)


def regional_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Per year and pack: spread of regional mean prices (max/min ratio, coefficient of variation)."""
    p = Panel(spark, root)
    return growth.regional_price_dispersion(
        marts.regional_annual_prices(p.clean_prices, p.src.categories))


def industry_headcount_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per year and industry: change of its head-count share beside its wage change."""
    p = Panel(spark, root)
    return growth.industry_headcount_shift(
        marts.annual_headcounts(p.clean_payroll, p.src.industries), p.annual_wages)


def price_index_chain(spark: SparkSession, root: str) -> DataFrame:
    """Chained and fixed-base food price indices next to the geometric index."""
    p = Panel(spark, root)
    return growth.price_index_chain(p.annual_prices, analytics.food_price_index(p.annual_prices))


def industry_real_wage(spark: SparkSession, root: str) -> DataFrame:
    """Per industry and year: wage index deflated by the chained food price index."""
    p = Panel(spark, root)
    indices = growth.price_index_chain(p.annual_prices, analytics.food_price_index(p.annual_prices))
    return growth.industry_real_wage(p.annual_wages, indices)


def wage_dispersion_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: spread of industry wages (max/min ratio, coefficient of variation) and its change."""
    return growth.wage_dispersion_by_year(Panel(spark, root).annual_wages)


def regional_real_wage(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year: wage index deflated by the region's own food price index."""
    p = Panel(spark, root)
    return growth.regional_real_wage(marts.regional_annual_wages(p.clean_payroll),
                                     marts.regional_annual_prices(p.clean_prices, p.src.categories))


def price_growth_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Per year and pack: its part in the growth of the mean food price."""
    return growth.price_growth_contributions(Panel(spark, root).mart)


def growth_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Yearly price and wage growth as known at the end of each release year."""
    s = Panel(spark, root).src
    return vintages.growth_vintages(s.prices, s.payroll, s.categories, s.industries, s.value_types, s.calculations)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the trend forecasts on past years beside those of repeating the last value."""
    p = Panel(spark, root)
    return analytics.forecast_backtest(p.annual_prices, p.annual_wages)


# ---------------------------------------------------------------------------
# Data-quality reports

def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What became of every delivered row of both feeds, per month of delivery."""
    s = Panel(spark, root).src
    return quality.delivery_reconciliation(s.prices, s.payroll, s.categories, s.industries, s.value_types,
                                           s.calculations)


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return quality.price_volatility(p.clean_prices, p.src.categories)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_outliers(Panel(spark, root).clean_prices)


def regional_seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal price pattern of each product pack per region and calendar month."""
    p = Panel(spark, root)
    return analytics.regional_seasonal_profile(p.clean_prices, p.src.categories)


def price_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_series_gaps(Panel(spark, root).clean_prices)


def payroll_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.payroll_coverage(Panel(spark, root).clean_payroll)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(Panel(spark, root).src.prices)


def price_revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per year and pack: yearly mean of first-delivered values beside the current yearly mean."""
    p = Panel(spark, root)
    return quality.price_revision_impact(p.src.prices, p.src.categories)


def revision_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.revision_report(Panel(spark, root).src.prices)


# ---------------------------------------------------------------------------
# Streaming and incremental jobs
#
# A table stored as a folder is streamed from there, a single file by its name.  Each job
# keeps its checkpoint, change log and results below its own folder in the
# shared folder, so running it again resumes where it stopped.

def stream_price_ingest(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    read_table(spark, p.root, "prices")  # fail early on a schema mismatch
    folder, pattern, work = p.feed("prices", "price_versions")
    clean, quarantined = feeds.ingest_price_stream(spark, folder, p.src.categories, work, pattern)
    p.store(quarantined, "stream_price_quarantine")
    return p.store(clean, "stream_clean_prices", partition_by=["price_year"]).select(
        *cleaning.PRICE_COLUMNS, F.col("price_year").cast("int"))


def stream_payroll_ingest(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    s = p.src
    read_table(spark, p.root, "payroll")
    folder, pattern, work = p.feed("payroll", "payroll_versions")
    clean, quarantined = feeds.ingest_payroll_stream(
        spark, folder, s.industries, s.value_types, s.calculations, work, pattern)
    p.store(quarantined, "stream_payroll_quarantine")
    stored = p.store(clean, "stream_clean_payroll", partition_by=["payroll_year"])
    return stored.select(*[F.col(c).cast("int") if c == "payroll_year" else F.col(c)
                           for c in cleaning.PAYROLL_COLUMNS])


def stream_late_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    folder, pattern, work = p.feed("prices", "late_price_versions")
    alerts = feeds.late_price_alert_stream(spark, folder, work, pattern)
    return p.store(alerts, "late_price_alerts")


def stream_annual_prices(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    folder, pattern, work = p.feed("prices", "annual_price_sums")
    return feeds.annual_price_stream(spark, folder, p.src.categories, work, pattern)


def stream_weekly_prices(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    folder, pattern, work = p.feed("prices", "weekly_price_sums")
    return feeds.weekly_price_stream(spark, folder, p.src.categories, work, pattern)


def refresh_wage_price_mart(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Bring the stored mart up to date in ``runs`` delivery-time slices, then return it."""
    p = Panel(spark, root)
    s = p.src
    marks = "".join(feed_source(spark, p.root, name)[2] for name in ("prices", "payroll"))
    table_root = f"{p.table_root('mart_by_year')}-{hashlib.sha1(marks.encode()).hexdigest()[:12]}"
    for prices_upto, payroll_upto in refresh.delivery_cuts(s.prices, s.payroll, runs):
        refresh.refresh_mart(spark, s.prices, s.payroll, s.categories, s.industries,
                             s.value_types, s.calculations, table_root,
                             prices_upto=prices_upto, payroll_upto=payroll_upto)
    return refresh.read_mart(spark, table_root)


# ---------------------------------------------------------------------------
# Tables and views by name

CATALOG_TABLES = ("mart", "macro", "wage_change_mart", "macro_growth")


def open_catalog(spark: SparkSession, root: str) -> Catalog:
    """The stored tables and the views of ``root`` under their names.

    The tables must have been stored before (by :func:`analysis_catalog` or the jobs that
    build one of them), in this session or an earlier one with the same shared folder.
    """
    return _catalog(Panel(spark, root))


def _catalog(p: Panel) -> Catalog:
    views = {
        "annual_wages_by_label": lambda c: p.wages_by_label,
        "wages_in_years": lambda c: earlier.in_years(c.read("annual_wages_by_label")),
        "price_observations": lambda c: p.observations,
        "prices_in_years": lambda c: earlier.in_years(p.annual_prices),
        "wage_growth_pct": lambda c: earlier.wage_growth_pct(c.read("annual_wages_by_label")),
        "price_growth_pct": lambda c: earlier.price_growth_pct(
            marts.yearly_product_prices(c.read("price_observations"))),
        "growth_gaps": lambda c: earlier.growth_gaps(c.read("wage_growth_pct"), c.read("price_growth_pct")),
        "growth_gap_alerts": lambda c: earlier.growth_gap_alerts(c.read("growth_gaps")),
        "wage_changes": lambda c: earlier.wage_changes(c.read("annual_wages_by_label")),
    }
    return Catalog(p.spark, p.root, {name: p.table_root(name) for name in CATALOG_TABLES}, views)


def analysis_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Store the four result tables, name the nine views, and report what each holds when read by name.

    Both feeds are merged once; their clean rows are kept (memory, spilling to disk) while
    the tables are written and the views counted.  So are the yearly prices and wages that
    several tables and views start from, which have a few rows per year and code.
    """
    p = Panel(spark, root)
    kept = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (p.clean_prices, p.clean_payroll)]
    kept += [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (p.annual_prices, p.product_prices, p.wages_by_label)]
    try:
        tables = {"mart": p.mart, "macro": p.macro,
                  "wage_change_mart": marts.wage_change_mart(p.product_prices, p.wage_changes),
                  "macro_growth": marts.macro_growth_mart(p.src.economies, p.src.countries)}
        for name in CATALOG_TABLES:
            p.store(tables[name], name)
        return p.store(_catalog(p).summary(), "catalog_summary")
    finally:
        for df in reversed(kept):
            df.unpersist()


# ---------------------------------------------------------------------------
# End-to-end reports

def research_report_current(spark: SparkSession, root: str) -> DataFrame:
    """Build and store both marts, then answer the five questions from the stored tables."""
    p = Panel(spark, root)
    mart = p.store(p.mart, "mart")
    macro = p.store(p.macro, "macro")
    return reports.current_report(mart, macro)


def research_report_earlier(spark: SparkSession, root: str) -> DataFrame:
    """The earlier analysis: named views, its two stored tables and its five answers."""
    p = Panel(spark, root)
    views = {"wages_by_label": p.wages_by_label, "wage_changes": p.wage_changes, "growth_gaps": p.growth_gaps}
    for name, df in views.items():
        df.createOrReplaceTempView(f"panelytics_{name}")
    wages, changes, gaps = (spark.table(f"panelytics_{name}") for name in views)
    p.store(marts.wage_change_mart(p.product_prices, changes), "wage_change_mart")
    p.store(marts.macro_growth_mart(p.src.economies, p.src.countries), "macro_growth")
    return reports.earlier_report(wages, p.annual_prices, p.product_prices, gaps, p.src.economies)
