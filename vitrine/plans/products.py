"""Product and stock analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numeric import safe_ratio
from vitrine.operators.pairs import pair_counts
from vitrine.plans.cleanse import completed


def price_realization(performance: DataFrame) -> DataFrame:
    sold = performance.filter(F.col("total_vendas") > 0)
    return sold.select(
        "id_produto", "preco", "preco_medio_vendido",
        safe_ratio(F.col("receita_total"), F.col("quantidade_vendida")).alias("preco_medio_ponderado"),
        (F.lit(1.0) - F.col("preco_medio_vendido") / F.col("preco")).alias("desconto_medio"))


def stock_cover(inventory: DataFrame, days: int = 30) -> DataFrame:
    """Days of stock left at the recent daily sales rate; NULL without recent sales."""
    rate = F.col("vendido_ultimos_30_dias").cast("double") / F.lit(float(days))
    return inventory.select(
        "id_produto", "quantidade_estoque", "vendido_ultimos_30_dias",
        F.when(F.col("vendido_ultimos_30_dias") != 0, F.col("quantidade_estoque").cast("double") / rate)
        .alias("dias_cobertura"))


def reorder_alerts(inventory: DataFrame) -> DataFrame:
    short = inventory.filter(F.col("vendido_ultimos_30_dias") > F.col("quantidade_estoque"))
    return short.select("id_produto", "nome", "categoria", "fornecedor", "quantidade_estoque",
                        "vendido_ultimos_30_dias", "status_estoque",
                        (F.col("vendido_ultimos_30_dias") - F.col("quantidade_estoque")).alias("falta"))


def product_co_purchase(tx: DataFrame, min_clientes: int = 3, heavy_basket: int = 1000) -> DataFrame:
    """Product pairs bought by at least ``min_clientes`` distinct customers (completed sales)."""
    pairs = pair_counts(completed(tx).select("id_cliente", "id_produto"), "id_cliente", "id_produto",
                        min_groups=min_clientes, heavy_size=heavy_basket)
    return pairs.select(F.col("item_a").alias("produto_a"), F.col("item_b").alias("produto_b"),
                        F.col("groups").alias("clientes"))
