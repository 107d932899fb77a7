"""Price changes and outdated rows against plain versions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same, duck
from vitrine.jobs import analytics, analytics_sql
from vitrine.jobs.lake import Lake
from vitrine.plans import rules, versions
from vitrine.schema import ENTITIES, NEWEST_FIRST, PRODUCTS, TRANSACTIONS

UTC = dt.timezone.utc


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_price_change_effect_equals_nested_loop(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    got = analytics.price_change_effect(spark, root)
    assert got.where("unidades_antes > 0 or unidades_depois > 0").count() > 0
    assert_same(got, duck(root, analytics_sql.PRICE_CHANGE_EFFECT_SQL, spark), key=["id_produto", "alterado_em"])


def test_periods_may_overlap_and_end_before_their_last_instant(spark):
    """Rows made up for the test: two changes 10 days apart, and sales at every edge."""
    def at(day: int, micros: int = 0) -> dt.datetime:
        return dt.datetime(2024, 3, 1, 6, tzinfo=UTC) + dt.timedelta(days=day, microseconds=micros)

    prices = [(0, 5.0), (40, 6.0), (45, 6.0), (50, 5.0)]
    products = [("P", "n", "c", None, p, None, 1, None, at(0), at(day), day, "f", at(day), 0) for day, p in prices]
    sold = [at(10, -1), at(10), at(20), at(40, -1), at(40), at(45), at(50), at(70, -1), at(70), at(80)]
    sales = [(f"T{i}", "C", "P", 2 ** i, 1.0, float(2 ** i), t, "completed", None, t, 1, "f", t, i) for i, t in enumerate(sold)]
    tx = spark.createDataFrame(sales, TRANSACTIONS.raw_ddl)
    rows = versions.price_change_effect(spark.createDataFrame(products, PRODUCTS.raw_ddl), tx).orderBy("alterado_em").collect()
    want = [tuple(sum(2 ** i for i, t in enumerate(sold) if a <= t < b) for a, b in ((at(day - 30), at(day)), (at(day), at(day + 30)))) for day in (40, 50)]
    assert [(r.unidades_antes, r.unidades_depois) for r in rows] == want
    assert [(r.receita_antes, r.receita_depois) for r in rows] == want


def test_outdated_rows_equal_plain_search(spark, data_dir):
    root, want = f"{data_dir}/odd", {}
    lake = Lake(spark, root)
    raw = {"clientes": lake.raw_customers, "produtos": lake.raw_products, "transacoes": lake.raw_transactions}
    valid = dict(zip((e.section for e in ENTITIES), (rules.valid_customer, rules.valid_product, rules.valid_transaction), strict=True))
    for entity in ENTITIES:
        found = {}
        rows = raw[entity.section].select(entity.key, "_load_id", *NEWEST_FIRST, valid[entity.section]().alias("ok")).collect()
        for r in {(x["_load_id"], x["_source_pos"]): x for x in rows}.values():
            found.setdefault(r[entity.key], []).append((tuple(r[c] for c in NEWEST_FIRST), bool(r["ok"])))
        for key, held in found.items():
            held.sort(reverse=True)
            first = next((i for i, (_, ok) in enumerate(held) if ok), 0)
            if first:
                want[entity.section, key] = (held[first][0][0], held[0][0][0], first)
    got = {(r.tabela, r.chave): (r.usada_em, r.recusada_em, r.versoes_recusadas) for r in analytics.outdated_cleansed_rows(spark, root).collect()}
    assert got == want and {t for t, _ in got} == set(raw)


def test_outdated_rows_take_one_shuffle_a_table(spark, data_dir):
    plan = analytics.outdated_cleansed_rows(spark, f"{data_dir}/odd")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3


def test_category_sales_reads_only_what_it_sums(spark, data_dir):
    plan = analytics.category_gross_profit(spark, f"{data_dir}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "metodo_pagamento" not in plan and "Subquery" not in plan


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,key", [("sales_as_sold", ["id_transacao"]), ("active_customers", ["data_venda"])])
def test_history_reports_match_sql(spark, data_dir, size, name, key):
    root = f"{data_dir}/{size}"
    assert_same(getattr(analytics, name)(spark, root), duck(root, getattr(analytics_sql, name.upper() + "_SQL"), spark), key=key)


def test_active_customers_do_not_depend_on_the_cutoff(spark, data_dir):
    root = f"{data_dir}/odd"
    want = analytics.active_customers(spark, root).toPandas()
    for year in (2020, 2024, 2030):
        assert_same(analytics.active_customers(spark, root, dt.datetime(year, 2, 1, tzinfo=UTC)), want, key=["data_venda"])
