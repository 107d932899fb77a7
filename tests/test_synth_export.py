"""Seeded generators and the envelope export round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.jobs import lakehouse
from vitrine.jobs.lake import Lake
from vitrine.plans import cleanse, synth

AS_OF = dt.datetime(2025, 1, 6, 12, 0, tzinfo=dt.timezone.utc)


def test_synthetic_sales_shares_and_rules(spark, sf001):
    lake = Lake(spark, sf001)
    n = 100_000
    df = synth.synth_transactions(lake.customers(), lake.products(), n, 7, AS_OF).cache()
    assert df.count() == n
    assert df.select("id_transacao").distinct().count() == n
    shares = {r["status"]: r["count"] / n for r in df.groupBy("status").count().collect()}
    for s, w in zip(synth.STATUSES, synth.STATUS_WEIGHTS):
        assert abs(shares[s] - w) < 0.01
    pay = {r["metodo_pagamento"]: r["count"] / n for r in df.groupBy("metodo_pagamento").count().collect()}
    assert all(abs(v - 0.2) < 0.01 for v in pay.values()) and len(pay) == 5
    age = df.select(F.datediff(F.lit(AS_OF.date()), F.to_date("data_transacao")).alias("d"))
    assert age.filter("d < 0 or d > 365").count() == 0
    # every row passes the cleansing rules, and keys point at existing rows
    raw = df.withColumns({"carregado_em": F.lit(AS_OF).cast("timestamp"), "_load_id": F.lit(1).cast("long"),
                          "_source_file": F.lit("synthetic"), "_file_mtime": F.lit(AS_OF).cast("timestamp"),
                          "_source_pos": F.col("id_transacao").substr(5, 9).cast("long")})
    assert cleanse.clean_transactions(raw, AS_OF).count() == n
    assert df.join(lake.customers(), "id_cliente", "left_anti").count() == 0
    assert df.join(lake.products(), "id_produto", "left_anti").count() == 0
    prices = df.join(lake.products().select("id_produto", "preco"), "id_produto")
    assert prices.filter((F.col("preco_unitario") < F.col("preco") * 0.8 - 0.005)
                         | (F.col("preco_unitario") > F.col("preco") * 1.2 + 0.005)).count() == 0


def test_synthetic_sales_do_not_depend_on_partitioning(spark, sf001):
    lake = Lake(spark, sf001)
    a = synth.synth_transactions(lake.customers().repartition(3), lake.products().repartition(5), 5000, 3, AS_OF)
    b = synth.synth_transactions(lake.customers().repartition(7), lake.products().coalesce(1), 5000, 3, AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _as_loaded(df, key: str):
    """Synthetic rows with the lineage of one load."""
    return df.withColumns({"carregado_em": F.lit(AS_OF).cast("timestamp"), "_load_id": F.lit(1).cast("long"), "_source_file": F.lit("synthetic"),
                           "_file_mtime": F.lit(AS_OF).cast("timestamp"), "_source_pos": F.col(key).substr(6, 12).cast("long")})


def test_synthetic_customers(spark, sf001):
    df = synth.synth_customers(spark, 100_000, 1, AS_OF.date())
    shares = {r["segmento_cliente"]: r["count"] / 100_000 for r in df.groupBy("segmento_cliente").count().collect()}
    assert set(shares) == set(synth.SEGMENTS) and all(abs(v - 0.25) < 0.01 for v in shares.values())
    cleansed = cleanse.clean_customers(_as_loaded(df, "id_cliente"), AS_OF).select(df.columns)
    assert cleansed.count() == 100_000 and cleansed.exceptAll(df).isEmpty()
    made = lakehouse.synth_customers(spark, sf001)
    assert made.count() == Lake(spark, sf001).customers().count()


def test_synthetic_products_use_given_categories_and_suppliers(spark, sf001):
    products = Lake(spark, sf001).products().cache()
    df = synth.synth_products(products, 1, AS_OF).cache()
    assert df.count() == products.count()
    assert df.exceptAll(synth.synth_products(products.repartition(7), 1, AS_OF)).isEmpty()
    assert not df.exceptAll(synth.synth_products(products, 2, AS_OF)).isEmpty()
    kinds = {tuple(r) for r in products.select("categoria", "subcategoria").collect()}
    suppliers = {r[0] for r in products.select("fornecedor").collect()} - {None}
    for r in df.collect():
        assert (r["categoria"], r["subcategoria"]) in kinds and r["fornecedor"] in suppliers
        assert 10 <= r["preco"] <= 2000 and 0.3 * r["preco"] - 0.01 <= r["custo"] <= 0.7 * r["preco"] + 0.01
    cleansed = cleanse.clean_products(_as_loaded(df, "id_produto"), AS_OF).select(df.columns)
    assert cleansed.count() == df.count() and cleansed.exceptAll(df).isEmpty()
    unsupplied = synth.synth_products(products.withColumn("fornecedor", F.lit(None).cast("string")), 1, AS_OF)
    assert unsupplied.where("fornecedor is null").count() == df.count()
