"""Approximate statistics stay within their stated error; k-means matches a brute-force run."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelytics import jobs
from panelytics.plans import analytics, questions


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    return jobs.Panel(spark, f"{data_dir}/sf0.01")


def within_rank(values, q, got):
    """``got`` is a value of the group whose rank lies within q*n +- max(1, 0.01*n) of the exact rank."""
    ordered = sorted(values)
    n = len(ordered)
    slack = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and any(abs(r - q * n) <= slack + 1 for r in ranks)


def test_approx_quantiles_within_rank_error(panel):
    groups = {}
    for r in panel.clean_prices.select("category_code", "price_year", "value").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = analytics.approx_price_quantiles(panel.clean_prices).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["category_code"], r["price_year"])]
        assert r["n_obs"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert within_rank(values, q, r[col]), (r, q)


def test_approx_distinct_regions_within_five_percent(panel):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in panel.clean_prices.groupBy("category_code", "price_year")
             .agg(F.countDistinct("region_code"), F.count(F.lit(1))).collect()}
    for r in analytics.approx_distinct_regions(panel.clean_prices).collect():
        true_regions, n = exact[(r["category_code"], r["price_year"])]
        assert r["n_obs"] == n
        assert abs(r["regions"] - true_regions) <= max(0.05 * true_regions, 1)


def test_approx_wage_median(panel):
    rows = analytics.approx_wage_median(panel.clean_payroll, panel.src.industries).collect()
    assert rows
    wages = {}
    names = {r["code"]: r["name"] for r in panel.src.industries.collect()}
    for r in (panel.clean_payroll.where("value_type_code = 5958 AND calculation_code = 200")
              .select("industry_branch_code", "payroll_year", "value").collect()):
        if r[0] in names:
            wages.setdefault((r[1], names[r[0]]), []).append(r[2])
    for r in rows:
        values = wages[(r["year"], r["industry"])]
        assert r["n_obs"] == len(values)
        assert r["mean_wage"] == pytest.approx(sum(values) / len(values))
        assert within_rank(values, 0.5, r["median_wage"])


def lloyd(points, k=3, rounds=100):
    """Plain numpy k-means with the same start, tie and empty-cluster rules."""
    names = sorted(points)
    x = np.array([points[n] for n in names], dtype=float)
    centres = x[:k].copy()
    assign = None
    for _ in range(rounds + 1):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(axis=0)
    return {n: int(a) for n, a in zip(names, assign)}, centres


def test_product_clusters_match_brute_force(panel):
    means = questions.product_mean_ratios(panel.mart).where("n_ratios >= 2")
    points = {r["product"]: (r["mean_ratio"], r["std_ratio"]) for r in means.collect()}
    expected, centres = lloyd(points)
    got = analytics.product_growth_clusters(questions.product_mean_ratios(panel.mart)).collect()
    assert {r["product"]: r["cluster"] for r in got} == expected
    for r in got:
        c = centres[r["cluster"]]
        assert math.isclose(r["centre_mean"], c[0], rel_tol=1e-9)
        assert math.isclose(r["centre_std"], c[1], rel_tol=1e-9, abs_tol=1e-12)


def test_industry_clusters_cover_every_industry_with_history(panel):
    got = analytics.industry_wage_clusters(panel.annual_wages).collect()
    industries = {r["industry"] for r in panel.annual_wages.collect()}
    assert {r["industry"] for r in got} == industries
    assert {r["cluster"] for r in got} <= {0, 1, 2}
