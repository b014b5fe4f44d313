"""End-to-end research reports: build the marts and answer the five questions.

A report is one long table with a row per reported figure:
``question`` (1-5), ``subject`` (the industry, product or year the figure is
about), ``measure`` (what the figure is) and ``value`` / ``label`` (numeric
or textual answer).  The long layout keeps every answer in one table that a
dashboard or a diff between runs can consume, whatever the shape of the
underlying query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelytics.plans import earlier, questions

REPORT_COLUMNS = ["question", "subject", "measure", "value", "label"]


def _rows(df: DataFrame, question: int, subject: Column, measures: dict[str, Column],
          labels: dict[str, Column] | None = None) -> DataFrame:
    parts = []
    for name, value in measures.items():
        parts.append(df.select(F.lit(question).alias("question"), subject.cast("string").alias("subject"),
                               F.lit(name).alias("measure"), value.cast("double").alias("value"),
                               F.lit(None).cast("string").alias("label")))
    for name, label in (labels or {}).items():
        parts.append(df.select(F.lit(question).alias("question"), subject.cast("string").alias("subject"),
                               F.lit(name).alias("measure"), F.lit(None).cast("double").alias("value"),
                               label.cast("string").alias("label")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def current_report(mart: DataFrame, macro: DataFrame) -> DataFrame:
    """The five answers of the current analysis, from the stored marts."""
    q1 = _rows(questions.wage_decline_counts(mart), 1, F.col("industry"),
               {"decline_years": F.col("decline_years")})
    pp = questions.purchasing_power(mart)
    q2 = _rows(pp, 2, F.concat_ws(" ", F.col("year").cast("string"), F.col("product")),
               {"units": F.col("units")})
    slow = questions.slowest_price_growth(mart).withColumn("_m", F.lit("slowest_growth"))
    rise = questions.slowest_price_rise(mart).withColumn("_m", F.lit("slowest_rise"))
    q3 = _rows(slow.unionByName(rise), 3, F.col("_m"), {"mean_ratio": F.col("mean_ratio")},
               {"product": F.col("product")})
    regimes = questions.growth_regimes(mart)
    q4 = _rows(regimes, 4, F.col("year"), {"relative_growth": F.col("relative_growth")},
               {"regime": F.col("regime")})
    align = questions.gdp_growth_alignment(mart, macro)
    q5 = _rows(align, 5, F.col("year"),
               {"next_gdp_ratio": F.col("next_gdp_ratio"), "price_ratio": F.col("price_ratio"),
                "wage_ratio": F.col("wage_ratio")})
    return q1.unionByName(q2).unionByName(q3).unionByName(q4).unionByName(q5)


def earlier_report(wages_by_label: DataFrame, annual_prices: DataFrame, product_prices: DataFrame,
                   gaps: DataFrame, economies: DataFrame) -> DataFrame:
    """The five answers of the earlier, finer-grained analysis."""
    q1 = _rows(earlier.wage_decline_events(wages_by_label), 1,
               F.concat_ws(" ", F.col("year").cast("string"), F.col("industry")),
               {"wage_diff": F.col("wage_diff")})
    pp = earlier.purchasing_power_by_industry(earlier.in_years(annual_prices),
                                              earlier.in_years(wages_by_label))
    q2 = _rows(pp, 2, F.concat_ws(" ", F.col("year").cast("string"), F.col("industry"),
                                  F.col("product")), {"units": F.col("units")})
    q3 = _rows(earlier.slowest_price_rise_pct(product_prices), 3, F.lit("slowest_rise_pct"),
               {"mean_pct": F.col("mean_pct")}, {"product": F.col("product")})
    alerts = earlier.growth_gap_alerts(gaps)
    q4 = _rows(alerts, 4, F.concat_ws(" ", F.col("year").cast("string"), F.col("industry"),
                                      F.col("product")),
               {"gap_pp": F.col("gap_pp")}, {"gap_label": F.col("gap_label")})
    summary = earlier.gdp_growth_summary(economies, gaps)
    q5 = _rows(summary, 5, F.col("year"),
               {"wage_pct": F.col("wage_pct"), "price_pct": F.col("price_pct"),
                "next_gdp_pct": F.col("next_gdp_pct")})
    return q1.unionByName(q2).unionByName(q3).unionByName(q4).unionByName(q5)
