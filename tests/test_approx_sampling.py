"""Approximate aggregates stay within their stated error; the sample is seeded and within bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vitrine.functions.dates import month_start, utc_date
from vitrine.jobs import analytics
from vitrine.jobs.lake import Lake
from vitrine.plans import reports
from vitrine.plans.cleanse import completed


def _within(approx: int, exact: int) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


def test_daily_unique_customers_within_error(spark, sf001):
    exact = {r["data_venda"]: (r["total_transacoes"], r["clientes_unicos"])
             for r in reports.daily_sales(Lake(spark, sf001).transactions()).collect()}
    got = {r["data_venda"]: (r["total_transacoes"], r["clientes_unicos_aprox"])
           for r in analytics.approx_daily_unique_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for day, (n, u) in got.items():
        assert n == exact[day][0] and _within(u, exact[day][1])


def test_category_customers_within_error(spark, sf001):
    lake = Lake(spark, sf001)
    exact = {(r["categoria"], r["subcategoria"]): (r["receita_total"], r["clientes_unicos"])
             for r in reports.category_sales(lake.products(), lake.transactions()).collect()}
    got = {(r["categoria"], r["subcategoria"]): (r["receita_total"], r["clientes_aprox"])
           for r in analytics.approx_category_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (rev, u) in got.items():
        assert math.isclose(rev, exact[k][0], rel_tol=1e-9) and _within(u, exact[k][1])


def test_order_value_quantiles_rank_error(spark, sf001):
    lake = Lake(spark, sf001)
    values = {}
    paired = reports.sales_with_products(lake.products(), lake.transactions(), ["categoria"])
    for r in paired.select("categoria", "valor_total").collect():
        values.setdefault(r["categoria"], []).append(r["valor_total"])
    for r in analytics.approx_order_value_quantiles(spark, sf001).collect():
        vs = sorted(values[r["categoria"]])
        n = len(vs)
        assert r["vendas"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sample_is_seeded_and_within_bounds(spark, sf001):
    a = analytics.sample_transactions(spark, sf001, 0.05, 11)
    b = analytics.sample_transactions(spark, sf001, 0.05, 11)
    assert a.exceptAll(b).count() == 0
    assert analytics.sample_transactions(spark, sf001, 0.05, 12).exceptAll(a).count() > 0
    population = completed(Lake(spark, sf001).transactions()).withColumn("m", month_start(utc_date("data_transacao")))
    pop = {r["m"]: r["count"] for r in population.groupBy("m").count().collect()}
    kept = {r["m"]: r["count"] for r in
            a.withColumn("m", month_start(utc_date("data_transacao"))).groupBy("m").count().collect()}
    f = 0.05
    for m, n in pop.items():
        assert abs(kept.get(m, 0) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1
    assert a.join(population, "id_transacao", "left_anti").count() == 0
