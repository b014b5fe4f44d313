"""From raw feeds to current, validated observations.

Raw feeds carry revisions (an id delivered again with a corrected value) and
exact re-sends.  The current version of each id is kept
(:func:`current_prices`, :func:`current_payroll`), then checked against a
fixed list of rules.  Valid rows form the clean tables every analysis reads;
the others go to quarantine with the first rule they break, so the two
outputs partition the current ids.

Code lists are tiny and joined by broadcast after a bounded size check; the
only shuffle of a feed is the one on ``id`` that picks current versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.functions.calendar import year_utc
from panelytics.functions.exact import MONEY, exact
from panelytics.operators.revisions import latest_per_key
from panelytics.operators.validation import label_rows
from panelytics.sources.schemas import PAYROLL_TIE_ORDER, PRICE_TIE_ORDER

PRICE_COLUMNS = ["id", "value", "category_code", "date_from", "date_to", "region_code",
                 "recorded_at", "note"]
PAYROLL_COLUMNS = ["id", "value", "value_type_code", "unit_code", "calculation_code",
                   "industry_branch_code", "payroll_year", "payroll_quarter", "region_code",
                   "published_at"]


def current_prices(prices: DataFrame, *, with_note: bool = True) -> DataFrame:
    """One row per price id: the latest delivery, ties broken by value, dates, codes, note.

    ``with_note=False`` leaves the collector's note out of the merge.  The note
    is the last tie-breaker, so rows that tie on everything before it agree on
    every other column and the result is the same apart from the missing
    note; the shuffle on ``id`` then carries no free text, which matters
    because notes can run to thousands of characters.
    """
    columns = PRICE_COLUMNS if with_note else [c for c in PRICE_COLUMNS if c != "note"]
    ties = PRICE_TIE_ORDER if with_note else [c for c in PRICE_TIE_ORDER if c != "note"]
    return latest_per_key(prices.select(*columns), "id", ["recorded_at"] + ties)


def current_payroll(payroll: DataFrame) -> DataFrame:
    """One row per payroll id: the latest release, ties broken by value, year, quarter, codes."""
    return latest_per_key(payroll.select(*PAYROLL_COLUMNS), "id",
                          ["published_at"] + PAYROLL_TIE_ORDER)


def _codes(code_list: DataFrame, alias: str) -> DataFrame:
    return code_list.select(F.col("code").alias(alias)).where(F.col(alias).isNotNull()).distinct()


def labelled_prices(current: DataFrame, categories: DataFrame) -> DataFrame:
    """Current price rows with ``reason``: the first validation rule broken, or NULL."""
    joined = current.join(_codes(categories, "_known_category"),
                          F.col("category_code") == F.col("_known_category"), "left")
    rules = [
        ("null_value", F.col("value").isNull()),
        ("non_positive_value", F.col("value") <= 0),
        ("null_end", F.col("date_to").isNull()),
        ("end_before_start", F.col("date_to") < F.col("date_from")),
        ("unknown_category", F.col("_known_category").isNull()),
    ]
    return label_rows(joined, rules).drop("_known_category")


def clean_prices(current: DataFrame, categories: DataFrame) -> DataFrame:
    """Valid current price rows plus ``price_year`` (UTC year of ``date_from``).

    Keeps the price columns ``current`` carries (all of them, or all but the
    note when it was merged without one).
    """
    labelled = labelled_prices(current, categories)
    return (labelled.where(F.col("reason").isNull())
            .select(*_present(PRICE_COLUMNS, current), year_utc("date_from").alias("price_year")))


def quarantined_prices(current: DataFrame, categories: DataFrame) -> DataFrame:
    labelled = labelled_prices(current, categories)
    return labelled.where(F.col("reason").isNotNull()).select(*_present(PRICE_COLUMNS, current),
                                                              "reason")


def _present(columns: list[str], df: DataFrame) -> list[str]:
    have = set(df.columns)
    return [c for c in columns if c in have]


def labelled_payroll(current: DataFrame, industries: DataFrame, value_types: DataFrame,
                     calculations: DataFrame) -> DataFrame:
    """Current payroll rows with ``reason``: the first validation rule broken, or NULL."""
    joined = (current
              .join(_codes(value_types, "_known_type"),
                    F.col("value_type_code") == F.col("_known_type"), "left")
              .join(_codes(calculations, "_known_calc"),
                    F.col("calculation_code") == F.col("_known_calc"), "left")
              .join(_codes(industries, "_known_industry"),
                    F.col("industry_branch_code") == F.col("_known_industry"), "left"))
    quarter = F.col("payroll_quarter")
    rules = [
        ("null_value", F.col("value").isNull()),
        ("negative_value", F.col("value") < 0),
        ("unknown_value_type", F.col("_known_type").isNull()),
        ("unknown_calculation", F.col("_known_calc").isNull()),
        ("bad_quarter", F.coalesce(~quarter.between(1, 4), F.lit(True))),
        ("unknown_industry", F.col("industry_branch_code").isNotNull()
         & F.col("_known_industry").isNull()),
    ]
    return label_rows(joined, rules).drop("_known_type", "_known_calc", "_known_industry")


def clean_payroll(current: DataFrame, industries: DataFrame, value_types: DataFrame,
                  calculations: DataFrame) -> DataFrame:
    labelled = labelled_payroll(current, industries, value_types, calculations)
    return labelled.where(F.col("reason").isNull()).select(*PAYROLL_COLUMNS)


def quarantined_payroll(current: DataFrame, industries: DataFrame, value_types: DataFrame,
                        calculations: DataFrame) -> DataFrame:
    labelled = labelled_payroll(current, industries, value_types, calculations)
    return labelled.where(F.col("reason").isNotNull()).select(*PAYROLL_COLUMNS, "reason")


def price_observations(clean: DataFrame, categories: DataFrame,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Each clean observation with its year, product attributes and 2-place price."""
    cats = categories.select("code", "name", "price_value", "price_unit")
    return (clean.join(cats, F.col("category_code") == F.col("code"))
            .select("id", F.col("price_year").alias("year"), F.col("name").alias("product"),
                    F.col("price_value").alias("pack_size"), F.col("price_unit").alias("unit"),
                    F.round(exact("value"), 2).cast(MONEY).alias("price"), *extra))


def cross_year_audit(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Observations whose period ends in another calendar year than it starts."""
    crossing = (clean.withColumn("end_year", year_utc("date_to"))
                .where(F.col("end_year") != F.col("price_year")))
    return price_observations(crossing, categories, extra=("end_year",))


def unknown_code_report(prices: DataFrame, payroll: DataFrame, categories: DataFrame,
                        industries: DataFrame, value_types: DataFrame,
                        calculations: DataFrame) -> DataFrame:
    """Codes used in the raw feeds that their code lists do not define, with row counts.

    Each feed is first reduced to (code, count) by a map-side combined
    aggregation; only those few rows meet the code lists (anti-joins).
    """
    def used(df: DataFrame, column: str, label: str, code_list: DataFrame) -> DataFrame:
        counts = (df.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("_code")).agg(F.count(F.lit(1)).alias("row_count")))
        known = code_list.select(F.col("code").alias("_known")).where(F.col("_known").isNotNull())
        return (counts.join(known.distinct(), F.col("_code") == F.col("_known"),
                            "left_anti")
                .select(F.lit(label).alias("source_column"),
                        F.col("_code").cast("string").alias("code"), "row_count"))

    parts = [
        used(prices, "category_code", "prices.category_code", categories),
        used(payroll, "industry_branch_code", "payroll.industry_branch_code", industries),
        used(payroll, "value_type_code", "payroll.value_type_code", value_types),
        used(payroll, "calculation_code", "payroll.calculation_code", calculations),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validate_economies(economies: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per (country, year, issue) for macro rows unfit for per-head or growth figures."""
    known = countries.select(F.col("country").alias("_known")).distinct()
    flagged = economies.join(known, F.col("country") == F.col("_known"), "left")
    issues = F.array_compact(F.array(
        F.when(F.col("gdp").isNull(), F.lit("null_gdp")),
        F.when(F.col("population").isNull(), F.lit("null_population")),
        F.when(F.col("population") == 0, F.lit("zero_population")),
        F.when(F.col("_known").isNull(), F.lit("unknown_country")),
    ))
    return (flagged.select("country", "year", F.explode(issues).alias("issue"))
            .dropDuplicates(["country", "year", "issue"]))
