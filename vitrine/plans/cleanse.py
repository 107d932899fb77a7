"""The cleansed (silver) tables: newest valid raw version per key, normalised.

The order is always filter, then deduplicate, then project: a key whose newest
version is invalid keeps its newest valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.params import Instant, timestamp_param
from vitrine.functions.text import clean_text, lower_clean, upper_clean
from vitrine.operators.dedup import latest_per_key
from vitrine.plans import rules
from vitrine.schema import (CLEAN_CUSTOMER_COLUMNS, CLEAN_PRODUCT_COLUMNS,
                            CLEAN_TRANSACTION_COLUMNS, COMPLETED, NEWEST_FIRST)


def _stamp(now: Instant | None):
    return timestamp_param(now) if now is not None else F.current_timestamp()


def normalize_customer(df: DataFrame) -> DataFrame:
    """Customer text as the cleansed layer stores it. Keys are never trimmed."""
    return df.withColumns({
        "nome": clean_text("nome"),
        "email": lower_clean("email"),
        "telefone": clean_text("telefone"),
        "endereco": clean_text("endereco"),
        "cidade": clean_text("cidade"),
        "estado": upper_clean("estado"),
        "pais": clean_text("pais"),
        "segmento_cliente": clean_text("segmento_cliente"),
    })


def normalize_product(df: DataFrame) -> DataFrame:
    return df.withColumns({c: clean_text(c) for c in ("nome", "categoria", "subcategoria", "fornecedor")})


def normalize_transaction(df: DataFrame) -> DataFrame:
    return df.withColumns({"status": clean_text("status"), "metodo_pagamento": clean_text("metodo_pagamento")})


def clean_customers(raw: DataFrame, now: Instant | None = None) -> DataFrame:
    valid = raw.filter(rules.valid_customer())
    newest = latest_per_key(valid, "id_cliente")
    return normalize_customer(newest).withColumn("atualizado_em", _stamp(now)).select(*CLEAN_CUSTOMER_COLUMNS)


def clean_products(raw: DataFrame, now: Instant | None = None) -> DataFrame:
    valid = raw.filter(rules.valid_product())
    newest = latest_per_key(valid, "id_produto")
    return (normalize_product(newest)
            .withColumn("margem_lucro", rules.profit_margin())
            .withColumn("atualizado_em", _stamp(now))
            .select(*CLEAN_PRODUCT_COLUMNS))


def clean_transactions(raw: DataFrame, now: Instant | None = None) -> DataFrame:
    valid = raw.filter(rules.valid_transaction())
    newest = latest_per_key(valid, "id_transacao")
    return normalize_transaction(newest).withColumn("atualizado_em", _stamp(now)).select(*CLEAN_TRANSACTION_COLUMNS)


def completed(tx: DataFrame) -> DataFrame:
    """Only completed sales count in the reports."""
    return tx.filter(F.col("status") == COMPLETED)


def as_of_load(raw: DataFrame, cutoff: Instant) -> DataFrame:
    """Raw rows loaded up to and including ``cutoff``."""
    return raw.filter(F.col("carregado_em") <= timestamp_param(cutoff))


def transaction_periods(raw: DataFrame) -> DataFrame:
    """Every valid version of each sale that was ever the newest, with the load that replaced it in ``_ate``.

    One pass over the raw rows serves ``transactions_as_of`` for any number of instants.
    """
    by_age = Window.partitionBy("id_transacao").orderBy(*NEWEST_FIRST)
    versions = raw.filter(rules.valid_transaction()).withColumn("_ate", F.lead("carregado_em").over(by_age))
    kept = versions.filter(F.col("_ate").isNull() | (F.col("_ate") > F.col("carregado_em")))
    return kept.select(*(c for c in CLEAN_TRANSACTION_COLUMNS if c != "atualizado_em"), "carregado_em", "_ate")


def transactions_as_of(periods: DataFrame, cutoff: Instant, now: Instant | None = None) -> DataFrame:
    """The cleansed sales as they stood after the loads up to ``cutoff``, from ``transaction_periods``."""
    current = as_of_load(periods, cutoff).filter(F.col("_ate").isNull() | (F.col("_ate") > timestamp_param(cutoff)))
    return normalize_transaction(current).withColumn("atualizado_em", _stamp(now)).select(*CLEAN_TRANSACTION_COLUMNS)
