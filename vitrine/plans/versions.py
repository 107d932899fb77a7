"""Analyses that compare the versions of a key over the load history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.dedup import latest_per_key
from vitrine.operators.spread import join_unique
from vitrine.plans import rules
from vitrine.plans.cleanse import completed, normalize_customer, normalize_product
from vitrine.schema import CUSTOMERS, ENTITIES, NEWEST_FIRST, PRODUCTS, TRANSACTIONS

_DAY = 86_400_000_000
_VALID = {CUSTOMERS: rules.valid_customer, PRODUCTS: rules.valid_product, TRANSACTIONS: rules.valid_transaction}


def price_changes(raw_products: DataFrame) -> DataFrame:
    """(id_produto, alterado_em, preco_antes, preco_depois) for every valid load of a product with another price than the one before."""
    order = F.struct("_file_mtime", "_source_file", "_source_pos")
    prices = raw_products.where(rules.valid_product()).groupBy("id_produto", "carregado_em").agg(F.max_by("preco", order).alias("preco_depois"))
    before = F.lag("preco_depois").over(Window.partitionBy("id_produto").orderBy("carregado_em"))
    return (prices.withColumn("preco_antes", before).where("preco_antes <> preco_depois")
            .select("id_produto", F.col("carregado_em").alias("alterado_em"), "preco_antes", "preco_depois"))


def price_change_effect(raw_products: DataFrame, tx: DataFrame, days: int = 30) -> DataFrame:
    """Units and revenue sold in the ``days`` before and after each price change.

    Each change looks up three running totals of its product: at its instant and
    at both ends of its periods. A running total is that of all earlier days, one
    row a day, plus that within the day, so neither are sales paired with changes
    nor does a best seller's history lie in one group.
    """
    def moment(instant: Column) -> list[Column]:
        return [F.unix_micros(instant).alias("em"), F.floor(F.unix_micros(instant) / F.lit(_DAY)).alias("dia")]

    money = F.col("valor_total").cast("decimal(28,6)")  # exact, so that differences of large totals are
    sold = completed(tx).select("id_produto", *moment(F.col("data_transacao")), F.col("quantidade").alias("n"), money.alias("v"))
    changes = price_changes(raw_products)
    ends = F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("fim")
    asked = changes.select("id_produto", F.unix_micros("alterado_em").alias("mudou"), ends).withColumn("em", F.col("mudou") + F.col("fim").cast("long") * (days * _DAY))
    asked = asked.withColumn("dia", F.floor(F.col("em") / F.lit(_DAY)))

    def total(column: str, over: Window) -> Column:
        return F.coalesce(F.sum(column).over(over), F.lit(0))

    nothing = [F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(28,6)").alias("v")]
    by_day = sold.groupBy("id_produto", "dia").agg(F.sum("n").alias("n"), F.sum("v").cast("decimal(28,6)").alias("v"))
    all_days = by_day.union(asked.select("id_produto", "dia").distinct().select("id_produto", "dia", *nothing)).groupBy("id_produto", "dia").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    earlier = Window.partitionBy("id_produto").orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    before = all_days.select("id_produto", "dia", total("n", earlier).alias("n0"), total("v", earlier).alias("v0"))
    # At equal instants a question comes first, as a period ends before its last instant.
    same_day = Window.partitionBy("id_produto", "dia").orderBy("em", F.col("mudou").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = sold.select("id_produto", "dia", "em", "n", "v", F.lit(None).cast("long").alias("mudou"), F.lit(None).cast("int").alias("fim")).join(
        asked.select("id_produto", "dia").distinct(), ["id_produto", "dia"], "left_semi").union(asked.select("id_produto", "dia", "em", *nothing, "mudou", "fim"))
    answers = (events.select("id_produto", "dia", "mudou", "fim", total("n", same_day).alias("n1"), total("v", same_day).alias("v1")).where("mudou is not null")
               .join(before, ["id_produto", "dia"]).select("id_produto", "mudou", "fim", (F.col("n0") + F.col("n1")).alias("n"), (F.col("v0") + F.col("v1")).alias("v")))

    def at(end: int, column: str) -> Column:
        return F.max(F.when(F.col("fim") == end, F.col(column)))

    found = answers.groupBy("id_produto", "mudou").agg(
        (at(0, "n") - at(-1, "n")).alias("unidades_antes"), (at(1, "n") - at(0, "n")).alias("unidades_depois"),
        (at(0, "v") - at(-1, "v")).cast("double").alias("receita_antes"), (at(1, "v") - at(0, "v")).cast("double").alias("receita_depois"))
    return (changes.withColumn("mudou", F.unix_micros("alterado_em")).join(found, ["id_produto", "mudou"])
            .select("id_produto", "alterado_em", "preco_antes", "preco_depois", "unidades_antes", "unidades_depois", "receita_antes", "receita_depois"))


def outdated_cleansed_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Cleansed keys that show an older version because all newer ones were rejected.

    ``raw`` has the raw rows by section. Each table is dealt out by its key once;
    the version kept, the newest one and those between them come from that pass.
    """
    parts = []
    for entity in ENTITIES:
        rows = raw[entity.section].select(F.col(entity.key).alias("chave"), F.struct(*NEWEST_FIRST).alias("versao"), "carregado_em", "_load_id", "_source_pos",
                                          F.coalesce(_VALID[entity](), F.lit(False)).alias("valida"))
        kept = F.max(F.when(F.col("valida"), F.col("versao"))).over(Window.partitionBy("chave"))
        newer = rows.withColumn("usada", kept).where("versao > usada")
        parts.append(newer.groupBy("chave").agg(
            F.max("usada.carregado_em").alias("usada_em"), F.max("carregado_em").alias("recusada_em"), F.count_distinct("_load_id", "_source_pos").alias("versoes_recusadas"))
            .select(F.lit(entity.section).alias("tabela"), "chave", "usada_em", "recusada_em", "versoes_recusadas"))
    return parts[0].union(parts[1]).union(parts[2])


def _in_force(sales: DataFrame, versions: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``sales`` with ``columns`` (name: name in ``versions``) of the version of ``key`` in force at data_transacao."""
    newest = latest_per_key(versions, [key, "carregado_em"])
    by_time, loaded = Window.partitionBy(key).orderBy("carregado_em"), F.col("carregado_em")
    periods = newest.select(key, *(F.col(c).alias(name) for name, c in columns.items()),
                            F.when(F.lag(loaded).over(by_time).isNotNull(), loaded).alias("_de"), F.lead(loaded).over(by_time).alias("_ate"))
    # The periods of a key cover all time, so each sale meets exactly one of them.
    at = F.col("data_transacao")
    return (join_unique(sales, periods, key, by="id_transacao", how="left")
            .where((F.col("_de").isNull() | (F.col("_de") <= at)) & (F.col("_ate").isNull() | (at < F.col("_ate")))).drop("_de", "_ate"))


def sales_as_sold(raw_customers: DataFrame, raw_products: DataFrame, tx: DataFrame) -> DataFrame:
    """Every cleansed sale with the customer and product details that were in force when it was made.

    In force is the newest valid version loaded up to the sale, or the first one
    if all came later. Loads after a sale therefore never change it. Keys without
    a valid version keep their sales, with null details.
    """
    sales = tx.select("id_transacao", "id_cliente", "id_produto", "data_transacao", "status", "quantidade", "valor_total")
    customers = normalize_customer(raw_customers.where(rules.valid_customer()))
    products = normalize_product(raw_products.where(rules.valid_product()))
    sales = _in_force(sales, customers, "id_cliente", {"segmento_cliente": "segmento_cliente", "estado": "estado", "cliente_versao_em": "carregado_em"})
    sales = _in_force(sales, products, "id_produto", {"categoria": "categoria", "preco_tabela": "preco", "custo": "custo", "produto_versao_em": "carregado_em"})
    return sales.select("id_transacao", "id_cliente", "id_produto", "data_transacao", "status", "quantidade", "valor_total", "segmento_cliente", "estado",
                        "cliente_versao_em", "categoria", "preco_tabela", "custo", "produto_versao_em")
