"""Declared schemas of the raw feeds and code lists.

Reading always uses these schemas, so a file whose columns or types drift is
rejected instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("category_code", T.LongType()),
    T.StructField("date_from", T.TimestampType()),
    T.StructField("date_to", T.TimestampType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

PAYROLL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_type_code", T.IntegerType()),
    T.StructField("unit_code", T.IntegerType()),
    T.StructField("calculation_code", T.IntegerType()),
    T.StructField("industry_branch_code", T.StringType()),
    T.StructField("payroll_year", T.IntegerType()),
    T.StructField("payroll_quarter", T.IntegerType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

INDUSTRIES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

VALUE_TYPES = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

CALCULATIONS = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_value", T.DoubleType()),
    T.StructField("price_unit", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("capital_city", T.StringType()),
])

ECONOMIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("gini", T.DoubleType()),
    T.StructField("taxes", T.DoubleType()),
    T.StructField("fertility", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "prices": PRICES,
    "payroll": PAYROLL,
    "industries": INDUSTRIES,
    "value_types": VALUE_TYPES,
    "calculations": CALCULATIONS,
    "categories": CATEGORIES,
    "countries": COUNTRIES,
    "economies": ECONOMIES,
}

# Column order in which ties between two versions of one price id are broken
# (after the delivery time), largest first, NULL lowest.
PRICE_TIE_ORDER = ["value", "date_from", "date_to", "category_code", "region_code", "note"]

# The same for payroll: value, year and quarter first, then the rest in table order.
PAYROLL_TIE_ORDER = ["value", "payroll_year", "payroll_quarter", "value_type_code", "unit_code",
                     "calculation_code", "industry_branch_code", "region_code"]
