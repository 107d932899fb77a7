"""Erasing personal data of inactive customers from the raw history and all that is built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.functions.params import Day, Instant, date_param
from vitrine.plans.cleanse import clean_customers
from vitrine.schema import CUSTOMERS, TRANSACTIONS
from vitrine.sources.catalog import publish_layers
from vitrine.sources.raw import table_path
from vitrine.sources.store import Lakehouse


def without_personal_data(raw_customers: DataFrame, raw_tx: DataFrame, cutoff: Day) -> DataFrame:
    """All raw customer rows, with the personal fields of customers inactive since ``cutoff`` emptied.

    A customer is active if one of its raw rows was registered, or one of its raw
    sales of any status made, on or after that UTC day. Required fields become
    empty text, so that the rows stay valid; optional ones become null.
    """
    day = date_param(cutoff)
    active = (raw_customers.where(F.col("data_cadastro") >= day).select("id_cliente")
              .union(raw_tx.where(utc_date("data_transacao") >= day).select("id_cliente")).distinct().withColumn("_ativo", F.lit(True)))
    gone = F.col("_ativo").isNull()
    return (raw_customers.join(active, "id_cliente", "left")
            .withColumns({c: F.when(gone & F.col(c).isNotNull(), "").otherwise(F.col(c)) for c in ("nome", "email")}
                         | {c: F.when(~gone, F.col(c)) for c in ("telefone", "endereco")})
            .select(*raw_customers.columns))


def erase_inactive(spark: SparkSession, lake: Lakehouse, cutoff: Day, now: Instant, publish: bool = True) -> list[str]:
    """Erase inactive customers' personal data from the raw and the cleansed customer table of ``lake``.

    Both tables change in one commit, so readers see them before or after it.
    Then every older copy is deleted. Returns the copies that are still there:
    folders written by others, and the read-only history the lake started from.
    Their owners must delete them. Versions in use by a reader go with the next
    call of ``remove_versions``. ``publish`` renews the layers' lasting names.
    """
    had_own_history = lake.complete_version(CUSTOMERS.table) is not None
    with lake.refresh_lock() as lock:
        sales = lake.raw(TRANSACTIONS)
        paths, replaced = lake.rewrite_raw(CUSTOMERS, lambda rows: without_personal_data(rows, sales, cutoff))
        erased = spark.read.parquet(paths[CUSTOMERS.table])
        paths["clientes"] = lake.write_snapshot("clientes", clean_customers(erased, now), commit=False)
        lake.commit(paths, lock)
    left = lake.discard_replaced(replaced)
    if publish:
        publish_layers(spark, lake)
    for table in ("clientes", CUSTOMERS.table):
        left += lake.remove_versions(table, keep=1)
    if lake.history_root is not None and not had_own_history:
        left.append(table_path(lake.history_root, CUSTOMERS.table))
    return left
