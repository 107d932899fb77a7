"""The six analytics reports over the cleansed tables.

Each takes the cleansed DataFrames and returns a lazy DataFrame; nothing is
collected. Reports with a left join aggregate completed sales per key first
(see ``operators.activity``), then attach the result to the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import day_start, days_between, utc_date
from vitrine.functions.params import Day, date_param
from vitrine.functions.labels import stock_band, value_tier
from vitrine.operators.activity import attach_activity
from vitrine.operators.spread import join_unique
from vitrine.plans.cleanse import completed

# View names under which the reports are published.
VIEW_NAMES = {
    "customer_summary": "resumo_clientes",
    "product_performance": "performance_produtos",
    "category_sales": "vendas_por_categoria",
    "daily_sales": "vendas_diarias",
    "customer_lifetime_value": "valor_vida_cliente",
    "inventory_status": "status_inventario",
}


def _as_of(as_of: Day | None) -> Column:
    """The report date; today's UTC date, evaluated at read time, when not given."""
    return date_param(as_of) if as_of is not None else utc_date(F.current_timestamp())


def customer_summary(customers: DataFrame, tx: DataFrame) -> DataFrame:
    out = attach_activity(
        customers.select("id_cliente", "nome", "email", "cidade", "estado", "segmento_cliente", "data_cadastro"),
        completed(tx), "id_cliente",
        [F.count("id_transacao").alias("total_transacoes"),
         F.sum("valor_total").alias("valor_total_gasto"),
         F.avg("valor_total").alias("valor_medio_transacao"),
         F.max("data_transacao").alias("ultima_transacao"),
         F.min("data_transacao").alias("primeira_transacao")],
        zero_fill=["total_transacoes", "valor_total_gasto"])
    return out.select("id_cliente", "nome", "email", "cidade", "estado", "segmento_cliente", "data_cadastro",
                      "total_transacoes", "valor_total_gasto", "valor_medio_transacao",
                      "ultima_transacao", "primeira_transacao")


def product_performance(products: DataFrame, tx: DataFrame) -> DataFrame:
    out = attach_activity(
        products.select("id_produto", "nome", "categoria", "subcategoria", "preco", "custo", "margem_lucro",
                        "quantidade_estoque", "fornecedor"),
        completed(tx), "id_produto",
        [F.count("id_transacao").alias("total_vendas"),
         F.sum("quantidade").alias("quantidade_vendida"),
         F.sum("valor_total").alias("receita_total"),
         F.avg("preco_unitario").alias("preco_medio_vendido"),
         F.max("data_transacao").alias("ultima_venda")],
        zero_fill=["total_vendas", "quantidade_vendida", "receita_total"])
    return out.select("id_produto", "nome", "categoria", "subcategoria", "preco", "custo", "margem_lucro",
                      "quantidade_estoque", "fornecedor", "total_vendas", "quantidade_vendida",
                      "receita_total", "preco_medio_vendido", "ultima_venda")


def sales_with_products(products: DataFrame, tx: DataFrame, product_cols: list[str]) -> DataFrame:
    """Completed sales paired with the cleansed product of the same key; unpaired sales drop."""
    return join_unique(completed(tx), products.select("id_produto", *product_cols), "id_produto", "id_transacao")


def category_sales(products: DataFrame, tx: DataFrame) -> DataFrame:
    """Totals per (category, subcategory) with sales.

    Cleansed sale ids are unique, so counting ids equals counting distinct ids;
    with a single distinct aggregate (customers) Spark needs no ``Expand``.
    """
    paired = sales_with_products(products, tx, ["categoria", "subcategoria"])
    return (paired.groupBy("categoria", "subcategoria")
            .agg(F.count("id_transacao").alias("total_transacoes"),
                 F.sum("quantidade").alias("quantidade_total_vendida"),
                 F.sum("valor_total").alias("receita_total"),
                 F.avg("valor_total").alias("valor_medio_transacao"),
                 F.count_distinct("id_cliente").alias("clientes_unicos")))


def daily_sales(tx: DataFrame) -> DataFrame:
    """Totals per UTC day with completed sales; no join, so every sale counts."""
    return (completed(tx).withColumn("data_venda", utc_date("data_transacao"))
            .groupBy("data_venda")
            .agg(F.count("id_transacao").alias("total_transacoes"),
                 F.count_distinct("id_cliente").alias("clientes_unicos"),
                 F.sum("valor_total").alias("receita_total"),
                 F.sum("quantidade").alias("itens_totais_vendidos"),
                 F.avg("valor_total").alias("valor_medio_transacao")))


def customer_lifetime_value(customers: DataFrame, tx: DataFrame, as_of: Day | None = None) -> DataFrame:
    day = _as_of(as_of)
    out = attach_activity(
        customers.select("id_cliente", "nome", "segmento_cliente", "data_cadastro"),
        completed(tx), "id_cliente",
        [F.count("id_transacao").alias("numero_transacoes"),
         F.sum("valor_total").alias("valor_vida"),
         F.avg("valor_total").alias("valor_medio_pedido"),
         F.max("data_transacao").alias("ultima_compra")],
        zero_fill=["numero_transacoes", "valor_vida"])
    return out.select(
        "id_cliente", "nome", "segmento_cliente", "data_cadastro", "numero_transacoes", "valor_vida",
        "valor_medio_pedido", "ultima_compra",
        days_between("data_cadastro", day).alias("dias_desde_cadastro"),
        days_between(utc_date("ultima_compra"), day).alias("dias_desde_ultima_compra"),
        value_tier("numero_transacoes").alias("segmento_valor_cliente"))


def inventory_status(products: DataFrame, tx: DataFrame, as_of: Day | None = None,
                     days: int = 30) -> DataFrame:
    """Stock band and units sold on or after ``as_of - days`` (no upper bound)."""
    since = F.date_sub(_as_of(as_of), days)
    # utc_date(ts) >= since  <=>  ts >= midnight UTC of since; the instant form can reach a scan filter.
    recent = completed(tx).filter(F.col("data_transacao") >= day_start(since))
    out = attach_activity(
        products.select("id_produto", "nome", "categoria", "quantidade_estoque", "fornecedor"),
        recent, "id_produto",
        [F.sum("quantidade").alias("vendido_ultimos_30_dias")],
        zero_fill=["vendido_ultimos_30_dias"])
    return out.select("id_produto", "nome", "categoria", "quantidade_estoque", "fornecedor",
                      stock_band("quantidade_estoque").alias("status_estoque"),
                      F.col("vendido_ultimos_30_dias").cast("long").alias("vendido_ultimos_30_dias"))
