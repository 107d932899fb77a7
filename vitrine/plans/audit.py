"""Audits of the raw layer: arrival, redelivery, load profile, rule flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import days_between, utc_date
from vitrine.functions.text import clean_text
from vitrine.operators.dedup import latest_per_key
from vitrine.plans import rules
from vitrine.plans.cleanse import normalize_customer
from vitrine.schema import LINEAGE, TRANSACTIONS

ROW_ID = ("_load_id", "_source_pos")


def one_per_row_id(raw: DataFrame) -> DataFrame:
    """Raw rows equal in (_load_id, _source_pos) are copies of one appended record; keep one."""
    return raw.dropDuplicates(list(ROW_ID))


def latest_raw_per_key(raw_tx: DataFrame) -> DataFrame:
    """Newest raw row per sale key, valid or not, exactly as stored."""
    return latest_per_key(raw_tx, "id_transacao").select(*TRANSACTIONS.names, *LINEAGE)


def normalize_customer_text(raw_customers: DataFrame) -> DataFrame:
    rows = normalize_customer(one_per_row_id(raw_customers))
    return rows.select("_load_id", "_source_pos", "id_cliente", "nome", "email", "telefone", "endereco",
                       "cidade", "estado", "pais", "segmento_cliente")


def transaction_rule_flags(raw_tx: DataFrame) -> DataFrame:
    flags = one_per_row_id(raw_tx).select(
        "_load_id", "_source_pos", "id_transacao",
        rules.missing_key().alias("falta_chave"), rules.bad_amount().alias("valor_invalido"),
        rules.bad_status().alias("status_invalido"), (~rules.reconciles()).alias("nao_concilia"))
    return flags.withColumn(
        "valida", ~(F.col("falta_chave") | F.col("valor_invalido") | F.col("status_invalido") | F.col("nao_concilia")))


def amount_reconciliation(raw_tx: DataFrame) -> DataFrame:
    rows = one_per_row_id(raw_tx).filter(
        F.col("quantidade").isNotNull() & F.col("preco_unitario").isNotNull() & F.col("valor_total").isNotNull())
    return rows.select(
        "_load_id", "_source_pos", "id_transacao",
        rules.computed_total().alias("valor_calculado"), rules.total_difference().alias("diferenca"),
        rules.reconciles().alias("concilia"))


def raw_profit_margin(raw_products: DataFrame) -> DataFrame:
    return one_per_row_id(raw_products).select("_load_id", "_source_pos", "id_produto", "preco", "custo",
                                                rules.profit_margin().alias("margem_lucro"))


def late_arrivals(raw_tx: DataFrame, late_days: int = 7) -> DataFrame:
    """Per sale day: keys, keys first loaded more than ``late_days`` days after the sale, worst delay."""
    first_load = Window.partitionBy("id_transacao").orderBy(
        F.col("carregado_em").asc(), F.col("_file_mtime").desc(), F.col("_source_file").desc(),
        F.col("_source_pos").desc())
    first = (raw_tx.filter(F.col("id_transacao").isNotNull())
             .withColumn("_r", F.row_number().over(first_load)).filter("_r = 1")
             .select(utc_date("data_transacao").alias("data_venda"),
                     days_between(utc_date("data_transacao"), utc_date("carregado_em")).alias("atraso")))
    return first.groupBy("data_venda").agg(
        F.count(F.lit(1)).alias("transacoes"), F.count_if(F.col("atraso") > late_days).alias("atrasadas"),
        F.max("atraso").alias("atraso_maximo_dias"))


def _loads(raw_customers: DataFrame, raw_products: DataFrame, raw_tx: DataFrame) -> DataFrame:
    cols = ["_source_file", "_load_id", "carregado_em"]
    return (raw_customers.select(*cols).distinct()
            .unionByName(raw_products.select(*cols).distinct())
            .unionByName(raw_tx.select(*cols).distinct()))


def redelivered_files(raw_customers: DataFrame, raw_products: DataFrame, raw_tx: DataFrame) -> DataFrame:
    loads = _loads(raw_customers, raw_products, raw_tx).distinct()
    return (loads.groupBy("_source_file")
            .agg(F.count_distinct("_load_id").alias("cargas"), F.min("carregado_em").alias("primeira_carga"),
                 F.max("carregado_em").alias("ultima_carga"))
            .filter(F.col("cargas") > 1))


def bronze_load_profile(raw_customers: DataFrame, raw_products: DataFrame, raw_tx: DataFrame) -> DataFrame:
    """Per load: file, stamp, distinct records per entity and rows appended more than once."""
    def per_load(df: DataFrame, entity: str) -> DataFrame:
        return df.groupBy("_load_id").agg(
            F.max("carregado_em").alias("carregado_em"), F.max("_source_file").alias("_source_file"),
            F.count(F.lit(1)).alias("_rows"), F.count_distinct("_source_pos").alias("_distinct"),
        ).withColumn("_entity", F.lit(entity))

    parts = (per_load(raw_customers, "c").unionByName(per_load(raw_products, "p"))
             .unionByName(per_load(raw_tx, "t")))
    return parts.groupBy("_load_id").agg(
        F.max("carregado_em").alias("carregado_em"), F.max("_source_file").alias("_source_file"),
        F.coalesce(F.sum(F.when(F.col("_entity") == "c", F.col("_distinct"))), F.lit(0)).cast("long").alias("clientes"),
        F.coalesce(F.sum(F.when(F.col("_entity") == "p", F.col("_distinct"))), F.lit(0)).cast("long").alias("produtos"),
        F.coalesce(F.sum(F.when(F.col("_entity") == "t", F.col("_distinct"))), F.lit(0)).cast("long").alias("transacoes"),
        F.sum(F.col("_rows") - F.col("_distinct")).cast("long").alias("linhas_repetidas"))


def status_transitions(raw_tx: DataFrame) -> DataFrame:
    """Counts of status changes between successive load instants of the same sale."""
    per_instant = Window.partitionBy("id_transacao", "carregado_em").orderBy(
        F.col("_file_mtime").desc(), F.col("_source_file").desc(), F.col("_source_pos").desc())
    snaps = (raw_tx.filter(F.col("id_transacao").isNotNull())
             .withColumn("_r", F.row_number().over(per_instant)).filter("_r = 1")
             .select("id_transacao", "carregado_em", clean_text("status").alias("status")))
    by_time = Window.partitionBy("id_transacao").orderBy("carregado_em")
    pairs = (snaps.withColumn("status_de", F.lag("status").over(by_time))
             .withColumn("_prev", F.lag("carregado_em").over(by_time))
             .filter(F.col("_prev").isNotNull()))
    moves = pairs.filter(~F.col("status_de").eqNullSafe(F.col("status"))).withColumnRenamed("status", "status_para")
    return moves.groupBy("status_de", "status_para").agg(
        F.count(F.lit(1)).alias("transicoes"), F.count_distinct("id_transacao").alias("transacoes"))
