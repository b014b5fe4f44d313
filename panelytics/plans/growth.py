"""Growth compared across products, regions and industries.

* :func:`wage_price_elasticity` - per pack, the slope of its yearly price
  growth against the growth of the mean wage.
* :func:`regional_price_dispersion` - per year and pack, how far regional
  mean prices lie apart.
* :func:`industry_headcount_shift` - each industry's share of the total head
  count, its change, and the industry's wage change beside it.
* :func:`price_index_chain` - chained and fixed-base food price indices next
  to the geometric index.
* :func:`wage_dispersion_by_year` - per year, how far industry wages lie
  apart and how that spread changed.
* :func:`regional_real_wage` - per region, the wage index deflated by the
  region's own food price index.
* :func:`industry_real_wage` - per industry, the wage index deflated by the
  chained food price index.
* :func:`price_growth_contributions` - per year and pack, its part in the
  growth of the mean food price.

Everything here starts from the yearly tables (packs x years, regions x packs
x years, industries x years), which the map-side combined aggregations in
:mod:`panelytics.plans.marts` produce; nothing downstream grows with the
feed volume.  A year-on-year step always runs from the previous year present
in the series (:func:`period_steps`) to the current one, and a pack or
industry contributes a step only when it has a value in both years, so every
ratio spans the same interval as the ratios it is compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelytics.functions.exact import MONEY, exact_mean, pct_change, ratio
from panelytics.functions.moments import ls_slope, pearson
from panelytics.operators.series import period_steps
from panelytics.plans.marts import PACK

# Calculation basis of head counts compared across industries: physical persons.
PHYSICAL_CALCULATION = 100


def _same_pack(a: str, b: str) -> Column:
    """Null-safe equality of the pack columns of two aliased sides."""
    cond = None
    for c in PACK:
        eq = F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        cond = eq if cond is None else (cond & eq)
    return cond


def _priced_steps(annual_prices: DataFrame, steps: DataFrame) -> DataFrame:
    """Pack prices of each step's year beside the same pack's price in the previous year."""
    cur = annual_prices.join(steps.where(F.col("prev_year").isNotNull()), "year").alias("c")
    prev = annual_prices.alias("p")
    return (cur.join(prev, _same_pack("c", "p") & (F.col("c.prev_year") == F.col("p.year")))
            .select(F.col("c.year").alias("year"), *[F.col(f"c.{c}").alias(c) for c in PACK],
                    F.col("c.price").alias("price"), F.col("p.price").alias("prev_price")))


def wage_price_elasticity(annual_wages: DataFrame, annual_prices: DataFrame,
                          min_years: int = 3) -> DataFrame:
    """Per pack: least-squares slope of price growth on mean-wage growth over the shared years.

    Growth is ``value / previous value - 1`` between consecutive years that
    have both wages and prices.  The mean wage is the 2-place mean of the
    year's industry wages.  A slope of 1 means the pack's price moved one for
    one with wages.  Packs with fewer than ``min_years`` steps are dropped;
    the slope is NULL when wage growth never varies, the correlation when
    either growth is constant.
    """
    years = annual_wages.select("year").distinct().join(
        annual_prices.select("year").distinct(), "year")
    steps = period_steps(years, "year")
    wages = (annual_wages.join(years, "year", "left_semi")
             .groupBy("year").agg(exact_mean("wage").alias("wage")))
    prev_wages = wages.select(F.col("year").alias("prev_year"), F.col("wage").alias("prev_wage"))
    wage_growth = (steps.join(wages, "year").join(prev_wages, "prev_year")
                   .select("year", (ratio("wage", "prev_wage") - F.lit(1.0)).alias("x")))
    price_growth = (_priced_steps(annual_prices.join(years, "year", "left_semi"), steps)
                    .select("year", *PACK, (ratio("price", "prev_price") - F.lit(1.0)).alias("y")))
    pairs = (price_growth.join(wage_growth, "year")
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    fitted = pairs.groupBy(*PACK).agg(
        F.count(F.lit(1)).alias("n_years"),
        ls_slope("y", "x").alias("elasticity"), pearson("x", "y").alias("correlation"))
    return fitted.where(F.col("n_years") >= min_years)


def regional_price_dispersion(regional_annual_prices: DataFrame,
                              min_regions: int = 2) -> DataFrame:
    """Per year and pack: spread of the regional mean prices.

    ``max_min_ratio`` is the dearest region's mean over the cheapest's (NULL
    when the cheapest is 0); ``cv`` is the population standard deviation of
    the regional means over their mean.  Rows without a region are national
    figures and are left out; year-packs priced in fewer than
    ``min_regions`` regions are dropped.
    """
    regional = regional_annual_prices.where(F.col("region_code").isNotNull()
                                            & F.col("price").isNotNull())
    value = F.col("price").cast("double")
    spread = regional.groupBy("year", *PACK).agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        exact_mean("price").alias("mean_price"),
        F.stddev_pop(value).alias("_sd"), F.avg(value).alias("_mean"))
    return (spread.where(F.col("n_regions") >= min_regions)
            .select("year", *PACK, "n_regions", "min_price", "max_price", "mean_price",
                    ratio("max_price", "min_price").alias("max_min_ratio"),
                    F.when(F.col("_mean") > 0, F.col("_sd") / F.col("_mean")).alias("cv")))


def industry_headcount_shift(annual_headcounts: DataFrame, annual_wages: DataFrame,
                             calculation: int = PHYSICAL_CALCULATION) -> DataFrame:
    """Per year and industry: share of the total head count, its change, and the wage change.

    ``share`` is the industry's mean head count over the sum of all
    industries' that year; ``share_change_pp`` is the change from the
    previous year with head counts, in percentage points.  ``wage`` and
    ``prev_wage`` are the industry's yearly wages in the same two years and
    ``wage_pct`` their exact percent change.  The first year, and industries
    missing in the previous year, keep NULL previous values.
    """
    heads = (annual_headcounts.where(F.col("calculation") == F.lit(calculation))
             .select("year", "industry", "headcount"))
    totals = heads.groupBy("year").agg(F.sum("headcount").alias("_total"))
    shares = (heads.join(totals, "year")
              .select("year", "industry", "headcount", ratio("headcount", "_total").alias("share")))
    steps = period_steps(shares, "year")
    prev_shares = shares.select(F.col("year").alias("prev_year"), "industry",
                                F.col("share").alias("prev_share"))
    wages = annual_wages.select("year", "industry", "wage")
    prev_wages = wages.select(F.col("year").alias("prev_year"), "industry",
                              F.col("wage").alias("prev_wage"))
    rows = (shares.join(steps, "year")
            .join(prev_shares, ["prev_year", "industry"], "left")
            .join(wages, ["year", "industry"], "left")
            .join(prev_wages, ["prev_year", "industry"], "left"))
    return rows.select(
        "year", "industry", "headcount", "share", "prev_share",
        ((F.col("share") - F.col("prev_share")) * F.lit(100.0)).alias("share_change_pp"),
        "wage", "prev_wage", pct_change("wage", "prev_wage").alias("wage_pct"))


def price_index_chain(annual_prices: DataFrame, geometric_index: DataFrame) -> DataFrame:
    """Yearly food price indices (first price year = 100), one pack of every product each.

    The prices carry no quantities, so the basket holds one pack of each
    product and its weights are the packs' base prices (Laspeyres form).

    * ``link_ratio``: cost of the packs priced in both this and the previous
      year, now over then (``n_linked`` packs).
    * ``chained_index``: product of the links so far; NULL from the first year
      whose link is undefined on.
    * ``fixed_base_index``: cost now over cost in the first year, of the packs
      priced in both.
    * ``geometric_index``: from ``geometric_index`` (year, price_index).
    """
    steps = period_steps(annual_prices, "year")
    links = (_priced_steps(annual_prices, steps)
             .groupBy("year")
             .agg(F.count(F.lit(1)).alias("n_linked"),
                  F.sum("price").alias("_now"), F.sum("prev_price").alias("_then")))
    link = F.when((F.col("_now") > 0) & (F.col("_then") > 0), ratio("_now", "_then"))
    by_year = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_first = F.col("prev_year").isNull()
    broken = F.sum(F.when(~is_first & F.col("link_ratio").isNull(), 1).otherwise(0)).over(by_year)
    log_links = F.sum(F.when(~is_first, F.log(F.col("link_ratio")))).over(by_year)
    chained = (steps.join(links, "year", "left")
               .select("year", "prev_year",
                       F.coalesce(F.col("n_linked"), F.lit(0)).cast("long").alias("n_linked"),
                       link.alias("link_ratio"))
               .withColumn("chained_index",
                           F.when(is_first, F.lit(100.0))
                           .when(broken == 0, F.lit(100.0) * F.exp(log_links))))

    base_year = annual_prices.agg(F.min("year").alias("_base_year"))
    base = annual_prices.join(base_year, F.col("year") == F.col("_base_year")).alias("b")
    fixed = (annual_prices.alias("c").join(base, _same_pack("c", "b"))
             .groupBy(F.col("c.year").alias("year"))
             .agg(F.sum("c.price").alias("_now"), F.sum("b.price").alias("_then"))
             .select("year", F.when((F.col("_now") > 0) & (F.col("_then") > 0),
                                    F.lit(100.0) * ratio("_now", "_then"))
                     .alias("fixed_base_index")))
    geometric = geometric_index.select("year", F.col("price_index").alias("geometric_index"))
    return (chained.join(fixed, "year", "left").join(geometric, "year", "left")
            .select("year", "n_linked", "link_ratio", "chained_index", "fixed_base_index",
                    "geometric_index"))


def wage_dispersion_by_year(annual_wages: DataFrame) -> DataFrame:
    """Per year: spread of the industry wages and its change since the previous year.

    ``max_min_ratio`` is the best-paid industry's wage over the worst-paid's
    (NULL when the lowest is 0); ``cv`` is the population standard deviation
    of the wages over their mean; ``cv_change`` is ``cv`` minus that of the
    previous year with wages (NULL for the first year and for wages without
    a year).
    """
    value = F.col("wage").cast("double")
    yearly = (annual_wages.where(F.col("wage").isNotNull()).groupBy("year")
              .agg(F.count(F.lit(1)).alias("n_industries"),
                   F.min("wage").alias("min_wage"), F.max("wage").alias("max_wage"),
                   exact_mean("wage").alias("mean_wage"),
                   F.stddev_pop(value).alias("_sd"), F.avg(value).alias("_mean"))
              .select("year", "n_industries", "min_wage", "max_wage", "mean_wage",
                      ratio("max_wage", "min_wage").alias("max_min_ratio"),
                      F.when(F.col("_mean") > 0, F.col("_sd") / F.col("_mean")).alias("cv")))
    prev = yearly.select(F.col("year").alias("prev_year"), F.col("cv").alias("_prev_cv"))
    return (yearly.join(period_steps(yearly, "year"), "year", "left")
            .join(prev, "prev_year", "left")
            .select("year", "n_industries", "min_wage", "max_wage", "mean_wage", "max_min_ratio",
                    "cv", (F.col("cv") - F.col("_prev_cv")).alias("cv_change")))


def regional_real_wage(regional_wages: DataFrame, regional_annual_prices: DataFrame) -> DataFrame:
    """Per region and year: wage growth deflated by the region's own food price growth.

    A region's base year is its first year with both a regional wage and
    regional prices.  ``wage_index`` is 100 x wage over the base-year wage;
    ``price_index`` is 100 x the geometric mean of pack price relatives
    against the base year, over the ``n_packs`` packs priced in the region in
    both years (NULL when there are none); ``real_wage_index`` is
    100 x ``wage_index`` / ``price_index``.  Only years with both a wage and
    prices in the region appear; rows without a region or with a price of 0
    or less take no part.
    """
    prices = regional_annual_prices.where(F.col("region_code").isNotNull() & (F.col("price") > 0))
    years = (regional_wages.select("year", "region_code")
             .join(prices.select("year", "region_code").distinct(), ["year", "region_code"]))
    base = years.groupBy("region_code").agg(F.min("year").alias("base_year"))
    base_wage = (regional_wages.join(base, "region_code").where(F.col("year") == F.col("base_year"))
                 .select("region_code", F.col("wage").alias("base_wage")))
    base_prices = (prices.join(base, "region_code").where(F.col("year") == F.col("base_year"))
                   .select("region_code", *PACK, F.col("price").alias("base_price"))).alias("b")
    current = prices.join(years, ["year", "region_code"], "left_semi").alias("c")
    same = (F.col("c.region_code") == F.col("b.region_code")) & _same_pack("c", "b")
    log_rel = F.log(F.col("c.price").cast("double") / F.col("b.base_price").cast("double"))
    index = (current.join(base_prices, same)
             .groupBy(F.col("c.year").alias("year"), F.col("c.region_code").alias("region_code"))
             .agg(F.count(F.lit(1)).alias("n_packs"),
                  (F.lit(100.0) * F.exp(F.avg(log_rel))).alias("price_index")))
    wage_index = F.lit(100.0) * ratio("wage", "base_wage")
    return (years.join(regional_wages, ["year", "region_code"])
            .join(base_wage, "region_code")
            .join(index, ["year", "region_code"], "left")
            .select("year", "region_code", "wage", wage_index.alias("wage_index"),
                    F.coalesce(F.col("n_packs"), F.lit(0)).cast("long").alias("n_packs"),
                    "price_index",
                    (F.lit(100.0) * wage_index / F.col("price_index")).alias("real_wage_index")))


def industry_real_wage(annual_wages: DataFrame, price_indices: DataFrame) -> DataFrame:
    """Per industry and year: wage growth deflated by the chained food price index.

    ``price_indices`` is the output of :func:`price_index_chain`.  An
    industry's base year is its first year with both a wage and a chained
    index.  ``wage_index`` is 100 x wage over the base-year wage,
    ``price_index`` the chained index rebased to 100 in that year, and
    ``real_wage_index`` 100 x ``wage_index`` / ``price_index``: above 100 the
    industry's wage buys more food than in its base year.  Years whose chain
    is broken (NULL index) are left out.
    """
    index = (price_indices.where(F.col("chained_index").isNotNull())
             .select("year", "chained_index"))
    rows = annual_wages.where(F.col("wage").isNotNull()).join(index, "year")
    base = rows.groupBy("industry").agg(F.min(F.struct("year", "wage", "chained_index")).alias("_b"))
    wage_index = F.lit(100.0) * ratio("wage", "_b.wage")
    price_index = F.lit(100.0) * ratio("chained_index", "_b.chained_index")
    return (rows.join(base, "industry")
            .select("year", "industry", "wage", wage_index.alias("wage_index"),
                    price_index.alias("price_index"),
                    (F.lit(100.0) * wage_index / price_index).alias("real_wage_index")))


def price_growth_contributions(mart: DataFrame) -> DataFrame:
    """Each year's growth of the mean food price, split into what every pack contributed.

    A year ``t`` is compared with the mart year before it, ``s``.  With ``M`` the mean
    price of ``s`` and ``n`` the packs priced in ``t``, a pack priced in both years
    contributes its price change, one that entered its distance from ``M``, and one that
    left the distance of ``M`` from its old price, each as a percentage of ``n * M``.
    A year's contributions therefore add up to the percent change of the mean price.

    Both years' prices are laid under ``t`` and meet in one aggregation, in which a
    missing unit is a unit like any other.  Differences from the mean are multiplied by
    the number of old packs first, so that they are exact decimals.
    """
    prices = mart.select("year", *PACK, "price").distinct()
    steps = period_steps(prices, "year").where(F.col("prev_year").isNotNull())
    absent = F.lit(None).cast(MONEY)
    now = prices.join(F.broadcast(steps.select("year")), "year").withColumn("prev_price", absent)
    before = (prices.withColumnRenamed("year", "prev_year").join(F.broadcast(steps), "prev_year")
              .select("year", *PACK, absent.alias("price"), F.col("price").alias("prev_price")))
    both = (now.unionByName(before).groupBy("year", *PACK)
            .agg(F.max("price").alias("price"), F.max("prev_price").alias("prev_price")))
    totals = both.groupBy("year").agg(F.count("price").alias("_n"), F.count("prev_price").alias("_m"),
                                      F.sum("prev_price").alias("_sum"))
    price, prev, m = F.col("price"), F.col("prev_price"), F.col("_m").cast("decimal(9,0)")
    status = F.when(prev.isNull(), "entered").when(price.isNull(), "left").otherwise("stayed")
    change = (F.when(prev.isNull(), price * m - F.col("_sum")).when(price.isNull(), F.col("_sum") - prev * m)
              .otherwise((price - prev) * m))
    return (both.join(F.broadcast(totals), "year")
            .select("year", *PACK, "price", "prev_price", status.alias("status"),
                    ratio(change * F.lit(100), F.col("_n") * F.col("_sum")).alias("contribution_pp")))
