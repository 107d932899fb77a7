"""Analysis jobs agree with independent SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from vitrine.jobs import analytics, analytics_sql

NAMES = [
    ("orphan_transactions", ["id_transacao"]),
    ("status_by_day", ["data_venda", "status"]),
    ("payment_method_sales", ["metodo_pagamento"]),
    ("supplier_performance", ["fornecedor"]),
    ("top_products_per_category", ["categoria", "posicao"]),
    ("price_realization", ["id_produto"]),
    ("category_gross_profit", ["categoria"]),
    ("monthly_category_rollup", ["nivel", "mes", "categoria"]),
    ("cohort_retention", ["coorte", "mes_relativo"]),
    ("first_purchase_latency", ["id_cliente"]),
    ("repeat_purchase_rate", ["segmento_cliente"]),
    ("tier_migration", ["segmento_antes", "segmento_depois"]),
    ("rfm_scores", ["id_cliente"]),
    ("customer_spend_rank", ["posicao"]),
    ("duplicate_emails", ["email"]),
    ("customer_scd2_history", ["id_cliente", "valido_de"]),
    ("stock_cover", ["id_produto"]),
    ("reorder_alerts", ["id_produto"]),
    ("late_arrivals", ["data_venda"]),
    ("redelivered_files", ["_source_file"]),
    ("bronze_load_profile", ["_load_id"]),
    ("status_transitions", ["status_de", "status_para"]),
    ("latest_raw_per_key", ["id_transacao"]),
    ("normalize_customer_text", ["_load_id", "_source_pos"]),
    ("transaction_rule_flags", ["_load_id", "_source_pos"]),
    ("amount_reconciliation", ["_load_id", "_source_pos"]),
    ("profit_margin", ["_load_id", "_source_pos"]),
    ("customer_identity_components", ["id_cliente"]),
    ("product_co_purchase", ["produto_a", "produto_b"]),
]


@pytest.mark.parametrize("name,key", NAMES, ids=[n for n, _ in NAMES])
def test_matches_sql(spark, sf001, name, key):
    sql = getattr(analytics_sql, name.upper() + "_SQL")
    assert_same(getattr(analytics, name)(spark, sf001), duck(sf001, sql, spark), key=key)


@pytest.mark.parametrize("name,key", NAMES, ids=[n for n, _ in NAMES])
def test_matches_sql_on_odd_rows(spark, data_dir, name, key):
    root = f"{data_dir}/odd"
    sql = getattr(analytics_sql, name.upper() + "_SQL")
    assert_same(getattr(analytics, name)(spark, root), duck(root, sql, spark), key=key)
