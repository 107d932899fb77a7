"""Approximate aggregates for dashboards at scale.

Distinct counts use mergeable HLL sketches: exact while a sketch is still a
list of coupons (a few hundred values) and about 0.8% relative error beyond.
Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` with a rank error
of at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.plans.cleanse import completed
from vitrine.plans.reports import sales_with_products

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("long")


def approx_daily_unique_customers(tx: DataFrame) -> DataFrame:
    return (completed(tx).withColumn("data_venda", utc_date("data_transacao")).groupBy("data_venda")
            .agg(F.count(F.lit(1)).alias("total_transacoes"), approx_distinct("id_cliente").alias("clientes_unicos_aprox")))


def approx_category_customers(products: DataFrame, tx: DataFrame) -> DataFrame:
    paired = sales_with_products(products, tx, ["categoria", "subcategoria"])
    return paired.groupBy("categoria", "subcategoria").agg(
        F.sum("valor_total").alias("receita_total"), approx_distinct("id_cliente").alias("clientes_aprox"))


def approx_order_value_quantiles(products: DataFrame, tx: DataFrame) -> DataFrame:
    paired = sales_with_products(products, tx, ["categoria"])
    q = F.percentile_approx("valor_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = paired.groupBy("categoria").agg(F.count(F.lit(1)).alias("vendas"), q.alias("_q"))
    return agg.select("categoria", "vendas", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))
