"""Plan shapes and cross-report consistency."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vitrine.jobs import analytics, cleansed, lakehouse
from vitrine.jobs.lake import Lake
from vitrine.plans import reports

JOBS = {name: getattr(module, name) for module, names in (
    (cleansed, ["clean_customers", "clean_products", "clean_transactions", "customer_summary", "product_performance",
                "category_sales", "daily_sales", "customer_lifetime_value", "inventory_status"]),
    (analytics, ["orphan_transactions", "status_by_day", "payment_method_sales", "supplier_performance",
                 "top_products_per_category", "category_gross_profit", "monthly_category_rollup", "restated_days",
                 "silver_as_of_load", "sample_transactions", "cohort_retention", "first_purchase_latency",
                 "repeat_purchase_rate", "tier_migration", "customer_spend_rank", "duplicate_emails", "price_realization",
                 "stock_cover", "reorder_alerts", "late_arrivals", "redelivered_files", "bronze_load_profile",
                 "status_transitions", "latest_raw_per_key", "normalize_customer_text", "amount_reconciliation",
                 "profit_margin", "approx_daily_unique_customers", "approx_category_customers",
                 "approx_order_value_quantiles", "product_co_purchase", "demand_forecast"]),
    (lakehouse, ["select_landing_files", "envelope_validation", "extract_customers", "extract_products",
                 "extract_transactions", "contract_check", "load_manifest"]),
) for name in names}

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


@pytest.mark.parametrize("name", ["category_sales", "daily_sales", "supplier_performance", "monthly_category_rollup"])
def test_no_expand(spark, sf0001, name):
    assert "Expand" not in _plan(JOBS[name](spark, sf0001))


def test_reports_agree(spark, sf001):
    lake = Lake(spark, sf001)
    c, p, t = lake.customers(), lake.products(), lake.transactions()
    v1 = reports.customer_summary(c, t).agg(F.sum("valor_total_gasto"), F.sum("total_transacoes")).first()
    v5 = reports.customer_lifetime_value(c, t, lake.as_of).agg(F.sum("valor_vida"), F.sum("numero_transacoes")).first()
    assert math.isclose(v1[0], v5[0], rel_tol=1e-9) and v1[1] == v5[1]
    v2 = reports.product_performance(p, t).agg(F.sum("receita_total"), F.sum("quantidade_vendida")).first()
    v3 = reports.category_sales(p, t).agg(F.sum("receita_total"), F.sum("quantidade_total_vendida")).first()
    assert math.isclose(v2[0], v3[0], rel_tol=1e-9) and v2[1] == v3[1]
    v4 = reports.daily_sales(t).agg(F.sum("receita_total")).first()[0]
    assert v4 >= v2[0] - 1e-6 and v4 >= v1[0] - 1e-6


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_reports_do_not_depend_on_shuffle_partitions(spark, sf001, partitions):
    from tests.compare import assert_same

    lake = Lake(spark, sf001)
    expected = {
        "daily": reports.daily_sales(lake.transactions()).toPandas(),
        "summary": reports.customer_summary(lake.customers(), lake.transactions()).toPandas(),
        "category": reports.category_sales(lake.products(), lake.transactions()).toPandas(),
    }
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same(reports.daily_sales(lake.transactions()), expected["daily"], key=["data_venda"])
        assert_same(reports.customer_summary(lake.customers(), lake.transactions()), expected["summary"],
                    key=["id_cliente"])
        assert_same(reports.category_sales(lake.products(), lake.transactions()), expected["category"],
                    key=["categoria", "subcategoria"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
