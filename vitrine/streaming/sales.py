"""Cleansed tables and reports kept current while raw rows stream in.

Spark's own stream state holds the newest valid version that each load has of
every key. Each micro-batch appends the versions that changed to a log, and the
tables and reports are read from the log's newest version of each key. Rows may
therefore arrive in any order and however late, and a batch that is repeated
after a crash replaces what it had written before.

A micro-batch takes as many loads as have arrived, so that catching up does not
cost one batch for each. The log still tells them apart: the tables can be read
as they stood after any load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitrine.functions.params import Instant, timestamp_param
from vitrine.plans import cleanse, rules
from vitrine.plans.cleanse import completed
from vitrine.schema import CUSTOMERS, NEWEST_FIRST, PRODUCTS, TRANSACTIONS, Entity

#: Rule for valid rows and cleansing of each kind of raw row.
RULES = {CUSTOMERS: (rules.valid_customer, cleanse.clean_customers), PRODUCTS: (rules.valid_product, cleanse.clean_products),
         TRANSACTIONS: (rules.valid_transaction, cleanse.clean_transactions)}


def raw_stream(spark: SparkSession, entity: Entity, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of one entity arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(entity.raw_ddl).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def newest_versions(streams: dict[Entity, DataFrame]) -> DataFrame:
    """The newest valid version of each key in each load, as one stream with a column for every entity."""
    parts = None
    for entity, rows in streams.items():
        row = F.struct(*entity.raw_columns)
        columns = [(row if e is entity else F.lit(None).cast(StructType.fromDDL(e.raw_ddl))).alias(e.section) for e in streams]
        part = rows.where(RULES[entity][0]()).select(F.lit(entity.section).alias("secao"), F.col(entity.key).alias("chave"), "carregado_em",
                                                     F.struct(*NEWEST_FIRST).alias("ordem"), F.struct(*columns).alias("versao"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("secao", "chave", "carregado_em").agg(F.max_by("versao", "ordem").alias("versao")).select("secao", "carregado_em", "versao.*")


class CurrentTables:
    """Reads the tables that a stream keeps current in the folder ``log``."""

    def __init__(self, spark: SparkSession, log: str):
        self.spark, self.log = spark, log

    def cleansed(self, entity: Entity, now: Instant | None = None, until: Instant | None = None) -> DataFrame:
        """The cleansed table of ``entity`` over all rows that have arrived, or over those of the loads up to ``until``."""
        versions = self.spark.read.parquet(self.log).where(F.col("secao") == entity.section)
        if until is not None:
            versions = versions.where(F.col("carregado_em") <= timestamp_param(until))
        return RULES[entity][1](versions.select(f"{entity.section}.*"), now)


def start_current_tables(streams: dict[Entity, DataFrame], log: str, checkpoint: str, available_now: bool = True,
                         on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Keeps the tables of ``streams`` current in ``log``; ``on_batch`` is called after each written batch."""
    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{log}/lote={batch}")
        if on_batch is not None:
            on_batch(batch)

    writer = newest_versions(streams).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def hourly_revenue(tx: DataFrame) -> DataFrame:
    w = F.window("data_transacao", "1 hour")
    return (completed(tx).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("total_transacoes"), F.sum("valor_total").alias("receita_total"),
                 F.sum("quantidade").alias("itens"))
            .select(F.col("w.start").alias("janela_inicio"), F.col("w.end").alias("janela_fim"),
                    "total_transacoes", "receita_total", "itens"))


def customer_spend(tx: DataFrame) -> DataFrame:
    return (completed(tx).groupBy("id_cliente")
            .agg(F.count(F.lit(1)).alias("total_transacoes"), F.sum("valor_total").alias("valor_total_gasto"),
                 F.min("data_transacao").alias("primeira_transacao"),
                 F.max("data_transacao").alias("ultima_transacao")))
