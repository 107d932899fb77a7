"""Sales-side reports over cleansed sales (and products where paired)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import month_start, utc_date
from vitrine.functions.numeric import safe_ratio
from vitrine.functions.params import Instant
from vitrine.functions.random import uniform_draw
from vitrine.operators.ranking import top_k_per_group
from vitrine.operators.spread import join_unique
from vitrine.plans import cleanse, reports
from vitrine.plans.cleanse import completed
from vitrine.plans.reports import sales_with_products


def orphan_transactions(customers: DataFrame, products: DataFrame, tx: DataFrame) -> DataFrame:
    """Cleansed sales (any status) whose customer or product key is unknown, compared exactly."""
    known_c = customers.select("id_cliente", F.lit(True).alias("_c"))
    known_p = products.select("id_produto", F.lit(True).alias("_p"))
    sales = tx.select("id_transacao", "id_cliente", "id_produto", "status", "valor_total", "data_transacao")
    flagged = (join_unique(join_unique(sales, known_c, "id_cliente", "id_transacao", "left"), known_p, "id_produto", "id_transacao", "left")
               .withColumn("cliente_desconhecido", F.col("_c").isNull())
               .withColumn("produto_desconhecido", F.col("_p").isNull()))
    return (flagged.filter(F.col("cliente_desconhecido") | F.col("produto_desconhecido"))
            .select("id_transacao", "id_cliente", "id_produto", "status", "valor_total", "data_transacao",
                    "cliente_desconhecido", "produto_desconhecido"))


def status_by_day(tx: DataFrame) -> DataFrame:
    return (tx.withColumn("data_venda", utc_date("data_transacao"))
            .groupBy("data_venda", "status")
            .agg(F.count(F.lit(1)).alias("transacoes"),
                 F.sum("valor_total").alias("valor"),
                 F.count_distinct("id_cliente").alias("clientes")))


def payment_method_sales(tx: DataFrame) -> DataFrame:
    return (completed(tx).groupBy("metodo_pagamento")
            .agg(F.count(F.lit(1)).alias("total_transacoes"),
                 F.sum("valor_total").alias("receita_total"),
                 F.avg("valor_total").alias("valor_medio_transacao"),
                 F.count_distinct("id_cliente").alias("clientes_unicos")))


def supplier_performance(products: DataFrame, tx: DataFrame) -> DataFrame:
    """Completed sales per supplier of the sold (cleansed) products.

    Sales are aggregated per product, and per (product, customer), before the
    join to products, so the large side shrinks first; the two per-supplier
    results then meet on the supplier (NULL-safe, NULL being a supplier group).
    No two distinct counts share one aggregate, so Spark needs no ``Expand``.
    """
    sold = completed(tx)
    suppliers = products.select("id_produto", "fornecedor")
    per_product = (sold.groupBy("id_produto")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantidade").alias("_q"),
                        F.sum("valor_total").alias("_v"))
                   .join(suppliers, "id_produto")
                   .groupBy("fornecedor")
                   .agg(F.count(F.lit(1)).alias("produtos_vendidos"), F.sum("_n").alias("total_transacoes"),
                        F.sum("_q").alias("quantidade_vendida"), F.sum("_v").alias("receita_total")))
    buyers = (join_unique(sold.select("id_produto", "id_cliente").distinct(), suppliers, "id_produto", "id_cliente")
              .groupBy("fornecedor").agg(F.count_distinct("id_cliente").alias("clientes_unicos")))
    joined = per_product.alias("p").join(buyers.alias("b"), F.col("p.fornecedor").eqNullSafe(F.col("b.fornecedor")))
    return joined.select(F.col("p.fornecedor").alias("fornecedor"), "produtos_vendidos", "total_transacoes",
                         "quantidade_vendida", "receita_total", "clientes_unicos")


def top_products_per_category(performance: DataFrame, k: int = 5) -> DataFrame:
    sold = performance.filter(F.col("total_vendas") > 0)
    ranked = top_k_per_group(sold, ["categoria"], [F.col("receita_total").desc(), F.col("id_produto").asc()], k)
    return ranked.select("categoria", "posicao", "id_produto", "nome", "receita_total", "quantidade_vendida")


def category_gross_profit(products: DataFrame, tx: DataFrame) -> DataFrame:
    paired = sales_with_products(products, tx, ["categoria", "custo"])
    has_cost = F.col("custo").isNotNull()
    cogs = F.col("quantidade").cast("double") * F.col("custo")
    agg = paired.groupBy("categoria").agg(
        F.sum("valor_total").alias("receita_total"),
        F.coalesce(F.sum(F.when(has_cost, cogs)), F.lit(0.0)).alias("custo_total"),
        F.coalesce(F.sum(F.when(has_cost, F.col("valor_total") - cogs)), F.lit(0.0)).alias("lucro_bruto"),
        F.sum(F.when(has_cost, F.col("valor_total"))).alias("_receita_com_custo"),
        F.count_if(~has_cost).alias("vendas_sem_custo"))
    return agg.select("categoria", "receita_total", "custo_total", "lucro_bruto",
                      safe_ratio(F.col("lucro_bruto"), F.col("_receita_com_custo")).alias("margem_bruta"),
                      "vendas_sem_custo")


def monthly_category_rollup(products: DataFrame, tx: DataFrame) -> DataFrame:
    """Revenue by (month, category) with month subtotals and a grand total.

    The fine level is aggregated once from the sales; the subtotal and total
    levels are re-aggregated from that small result instead of expanding every
    sale three times as ``rollup`` would.
    """
    paired = sales_with_products(products, tx, ["categoria"]).withColumn("mes", month_start(utc_date("data_transacao")))
    fine = (paired.groupBy("mes", "categoria")
            .agg(F.count(F.lit(1)).alias("total_transacoes"), F.sum("valor_total").alias("receita_total"),
                 F.sum("quantidade").alias("quantidade"))).cache()
    measures = [F.sum("total_transacoes").alias("total_transacoes"), F.sum("receita_total").alias("receita_total"),
                F.sum("quantidade").alias("quantidade")]
    by_month = fine.groupBy("mes").agg(*measures).withColumn("categoria", F.lit(None).cast("string"))
    total = fine.agg(*measures).withColumn("mes", F.lit(None).cast("date")).withColumn(
        "categoria", F.lit(None).cast("string"))
    cols = ["mes", "categoria", "total_transacoes", "receita_total", "quantidade"]
    out = (fine.select(F.lit("categoria").alias("nivel"), *cols)
           .unionByName(by_month.select(F.lit("mes").alias("nivel"), *cols))
           .unionByName(total.filter(F.col("total_transacoes") > 0).select(F.lit("total").alias("nivel"), *cols)))
    return out.withColumn("total_transacoes", F.col("total_transacoes").cast("long")).withColumn(
        "quantidade", F.col("quantidade").cast("long"))


def restated_days(raw_tx: DataFrame, cutoff: Instant, now: Instant, tolerance: float = 0.005) -> DataFrame:
    """Days whose completed daily totals differ between the state at ``cutoff`` and now."""
    before = reports.daily_sales(cleanse.clean_transactions(cleanse.as_of_load(raw_tx, cutoff), now)).alias("a")
    after = reports.daily_sales(cleanse.clean_transactions(raw_tx, now)).alias("b")
    joined = before.join(after, F.col("a.data_venda") == F.col("b.data_venda"), "full_outer")
    differs = (F.col("a.data_venda").isNull() | F.col("b.data_venda").isNull()
               | (F.col("a.total_transacoes") != F.col("b.total_transacoes"))
               | (F.col("a.itens_totais_vendidos") != F.col("b.itens_totais_vendidos"))
               | (F.abs(F.col("a.receita_total") - F.col("b.receita_total")) > tolerance))
    return joined.filter(differs).select(
        F.coalesce("a.data_venda", "b.data_venda").alias("data_venda"),
        F.col("a.total_transacoes").alias("transacoes_antes"), F.col("b.total_transacoes").alias("transacoes_depois"),
        F.col("a.receita_total").alias("receita_antes"), F.col("b.receita_total").alias("receita_depois"))


def sample_transactions(tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of completed sales decided by a hash of (seed, id).

    The decision depends only on the seed and the sale id, never on partitioning
    or row order, so the same seed always returns the same rows.
    """
    return (completed(tx).filter(uniform_draw(seed, F.col("id_transacao")) < F.lit(fraction))
            .select("id_transacao", "id_cliente", "id_produto", "quantidade", "valor_total", "data_transacao"))

