"""Thresholds, NULL rules and tie-breaking, on small raw tables built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.plans import cleanse, reports
from vitrine.schema import CUSTOMERS, PRODUCTS, TRANSACTIONS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, tzinfo=UTC)
NOW = dt.datetime(2024, 5, 3, tzinfo=UTC)
AS_OF = dt.date(2024, 5, 2)


def _lineage(load=1, pos=0, when=T0, file="f.json"):
    return {"carregado_em": when, "_load_id": load, "_source_file": file, "_file_mtime": when, "_source_pos": pos}


def raw(spark, entity, rows):
    full = [{**{f.name: None for f in entity.fields}, **_lineage(), **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in entity.raw_columns) for r in full], entity.raw_ddl)


def sale(id_, qty=1, price=10.0, total=10.0, status="completed", cust="C1", prod="P1",
         when=dt.datetime(2024, 4, 1, 12, tzinfo=UTC), **lineage):
    return {"id_transacao": id_, "id_cliente": cust, "id_produto": prod, "quantidade": qty, "preco_unitario": price,
            "valor_total": total, "data_transacao": when, "status": status, "metodo_pagamento": " pix ", **lineage}


def kept(df, key):
    return sorted(r[key] for r in df.collect())


def test_sale_rules(spark):
    rows = [
        sale("ok"), sale("pad", status=" completed\t"), sale("case", status="Completed"), sale("refund", status="refunded"),
        sale("cent", price=10.00, total=10.01), sale("cent100", price=100.00, total=100.01),
        sale("five", price=10.00, total=9.95), sale("zero", total=0.0), sale("nan", price=float("nan")),
        sale("noqty", qty=0), sale("nocust", cust=None), sale("neg", qty=-1, total=-10.0),
    ]
    got = kept(cleanse.clean_transactions(raw(spark, TRANSACTIONS, rows), NOW), "id_transacao")
    assert got == ["cent", "ok", "pad"]


def test_newest_valid_version_wins(spark):
    rows = [
        sale("a", total=10.0, **_lineage(load=1, when=T0)),
        sale("a", qty=2, total=20.0, price=10.0, **_lineage(load=2, when=T0 + dt.timedelta(days=1))),  # newer, valid
        sale("b", total=10.0, **_lineage(load=1, when=T0)),
        sale("b", total=0.0, **_lineage(load=2, when=T0 + dt.timedelta(days=1))),  # newer, invalid
        sale("c", total=10.0, **_lineage(load=3, pos=0)),
        sale("c", qty=3, total=30.0, **_lineage(load=3, pos=1)),  # same file, later position wins
        sale("d", total=10.0, **_lineage(load=4, file="a.json")),
        sale("d", qty=4, total=40.0, **_lineage(load=4, file="b.json")),  # greater file name wins
    ]
    got = {r["id_transacao"]: r["quantidade"] for r in cleanse.clean_transactions(raw(spark, TRANSACTIONS, rows), NOW).collect()}
    assert got == {"a": 2, "b": 1, "c": 3, "d": 4}


def test_keys_are_exact_and_text_trimmed(spark):
    rows = [{"id_cliente": "A", "nome": "  Ana\t", "email": " ANA@X.COM ", "data_cadastro": dt.date(2024, 1, 1),
             "estado": " sp "},
            {"id_cliente": " A", "nome": "   ", "email": "", "data_cadastro": dt.date(2024, 1, 1)},
            {"id_cliente": "B", "nome": "Bia", "email": None, "data_cadastro": dt.date(2024, 1, 1)}]
    got = {r["id_cliente"]: r for r in cleanse.clean_customers(raw(spark, CUSTOMERS, rows), NOW).collect()}
    assert set(got) == {"A", " A"}
    assert (got["A"]["nome"], got["A"]["email"], got["A"]["estado"]) == ("Ana", "ana@x.com", "SP")
    assert got[" A"]["nome"] == "" and got[" A"]["email"] == ""


def test_product_rules_and_margin(spark):
    base = {"nome": "n", "categoria": "c", "criado_em": T0}
    rows = [{"id_produto": "zero", "preco": 0.0, "quantidade_estoque": 1, **base},
            {"id_produto": "neg_stock", "preco": 1.0, "quantidade_estoque": -1, **base},
            {"id_produto": "no_stock", "preco": 1.0, "quantidade_estoque": 0, **base},
            {"id_produto": "no_cost", "preco": 10.0, "custo": None, "quantidade_estoque": 5, **base},
            {"id_produto": "loss", "preco": 10.0, "custo": 12.0, "quantidade_estoque": 5, **base},
            {"id_produto": "nan", "preco": float("nan"), "quantidade_estoque": 5, **base}]
    got = {r["id_produto"]: r["margem_lucro"] for r in cleanse.clean_products(raw(spark, PRODUCTS, rows), NOW).collect()}
    assert got == {"no_stock": None, "no_cost": None, "loss": -0.2}


@pytest.mark.parametrize("n,tier", [(0, "Sem Compras"), (1, "Baixo Valor"), (5, "Baixo Valor"), (6, "Valor Médio"),
                                    (10, "Valor Médio"), (11, "Alto Valor")])
def test_value_tiers(spark, n, tier):
    customers = cleanse.clean_customers(raw(spark, CUSTOMERS, [
        {"id_cliente": "C1", "nome": "x", "email": "x", "data_cadastro": dt.date(2024, 1, 1)}]), NOW)
    sales = [sale(f"s{i}") for i in range(n)] + [sale("p", status="pending")]
    tx = cleanse.clean_transactions(raw(spark, TRANSACTIONS, sales), NOW)
    r = reports.customer_lifetime_value(customers, tx, AS_OF).first()
    assert r["segmento_valor_cliente"] == tier and r["numero_transacoes"] == n
    if n == 0:
        assert r["valor_vida"] == 0 and r["valor_medio_pedido"] is None and r["dias_desde_ultima_compra"] is None


def test_stock_bands_and_recent_window(spark):
    base = {"nome": "n", "categoria": "c", "preco": 1.0, "criado_em": T0}
    stocks = {"s0": 0, "s1": 1, "s10": 10, "s11": 11, "s50": 50, "s51": 51}
    products = cleanse.clean_products(raw(spark, PRODUCTS, [{"id_produto": k, "quantidade_estoque": v, **base}
                                                            for k, v in stocks.items()]), NOW)

    def day(offset: int) -> dt.datetime:
        return dt.datetime.combine(AS_OF + dt.timedelta(days=offset), dt.time(12), UTC)

    sales = [sale("m31", prod="s1", when=day(-31)), sale("m30", prod="s1", qty=2, total=20.0, when=day(-30)),
             sale("p1", prod="s1", qty=4, total=40.0, when=day(1)),
             sale("late", prod="s1", qty=8, total=80.0, when=dt.datetime.combine(AS_OF - dt.timedelta(days=31),
                                                                               dt.time(23, 30), dt.timezone(dt.timedelta(hours=-3))))]
    tx = cleanse.clean_transactions(raw(spark, TRANSACTIONS, sales), NOW)
    got = {r["id_produto"]: (r["status_estoque"], r["vendido_ultimos_30_dias"])
           for r in reports.inventory_status(products, tx, AS_OF).collect()}
    assert got == {"s0": ("Esgotado", 0), "s1": ("Estoque Baixo", 14), "s10": ("Estoque Baixo", 0),
                   "s11": ("Estoque Médio", 0), "s50": ("Estoque Médio", 0), "s51": ("Bem Estoqueado", 0)}


def test_unknown_keys_only_drop_from_joined_reports(spark):
    customers = cleanse.clean_customers(raw(spark, CUSTOMERS, [
        {"id_cliente": "C1", "nome": "x", "email": "x", "data_cadastro": dt.date(2024, 1, 1)}]), NOW)
    products = cleanse.clean_products(raw(spark, PRODUCTS, [
        {"id_produto": "P1", "nome": "n", "categoria": "c", "preco": 1.0, "quantidade_estoque": 1, "criado_em": T0}]), NOW)
    tx = cleanse.clean_transactions(raw(spark, TRANSACTIONS, [
        sale("known"), sale("unk_prod", prod="P9"), sale("unk_cust", cust="c1")]), NOW)
    assert reports.customer_summary(customers, tx).first()["total_transacoes"] == 2
    assert reports.product_performance(products, tx).first()["total_vendas"] == 2
    assert reports.daily_sales(tx).first()["total_transacoes"] == 3
    assert reports.category_sales(products, tx).first()["total_transacoes"] == 2
