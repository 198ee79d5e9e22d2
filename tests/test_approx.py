"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tiffin.plans import jobs
from tiffin.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_menu_reach_within_five_percent(spark, folder):
    d = tables_dir(folder)
    got = {r.menu_id: (r.orders, r.approx_customers) for r in jobs.approx_menu_reach(spark, d).collect()}
    exact = Tables(spark, d).meal_orders.groupBy("menu_id").agg(F.count(F.lit(1)).alias("n"),
                                                               F.count_distinct("customer_id").alias("c"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        orders, approx = got[r.menu_id]
        assert orders == r.n
        assert abs(approx - r.c) <= 0.05 * r.c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_customers_within_five_percent(spark, folder):
    d = tables_dir(folder)
    got = {r.request_date: r for r in jobs.approx_daily_active_customers(spark, d).collect()}
    exact = (Tables(spark, d).order_requests.distinct()
             .groupBy(F.to_date("requested_at").alias("day"))
             .agg(F.count_distinct("request_id").alias("n"), F.count_distinct("customer_id").alias("c")))
    for r in exact.collect():
        g = got[r.day]
        assert g.requests == r.n
        assert abs(g.approx_customers - r.c) <= 0.05 * r.c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_kcal_quantiles_rank_bounds(spark, folder):
    d = tables_dir(folder)
    got = {r.delivery_date: r for r in jobs.approx_daily_kcal_quantiles(spark, d).collect()}
    values: dict = {}
    for r in jobs.daily_calories(spark, d).collect():
        values.setdefault(r.delivery_date, []).append(r.kcal)
    assert set(values) == set(got)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        g = got[day]
        assert g.customers == n
        for q, v in [(0.5, g.p50), (0.9, g.p90)]:
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert v in vals[lo - 1:hi], (day, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_menus_per_month_bounds(spark, folder):
    d = tables_dir(folder)
    got = jobs.approx_top_menus_per_month(spark, d).collect()
    counts: dict = {}
    for r in (Tables(spark, d).meal_orders.groupBy(F.trunc("ordered_at", "month").alias("m"), "menu_id")
              .count().collect()):
        counts.setdefault(r.m, {})[r.menu_id] = r["count"]
    for month, per in counts.items():
        n = sum(per.values())
        ranked = sorted(per.values(), reverse=True)
        c10 = ranked[min(9, len(ranked) - 1)]
        chosen = {r.menu_id: r for r in got if r.month == month}
        for menu, c in per.items():
            if c > c10 + 0.01 * n:
                assert menu in chosen
            if c < c10 - 0.01 * n:
                assert menu not in chosen
        for menu, r in chosen.items():
            assert abs(r.approx_orders - per[menu]) <= 0.01 * n
        ranks = sorted(chosen.values(), key=lambda r: r.rank)
        assert [r.rank for r in ranks] == list(range(1, len(ranks) + 1))
        assert all(a.approx_orders >= b.approx_orders for a, b in zip(ranks, ranks[1:]))
