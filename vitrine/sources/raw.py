"""Access to the raw (bronze) tables and landed uploads stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.schema import CUSTOMERS, PRODUCTS, TRANSACTIONS, Entity

LANDING_TABLE = "arquivos_recebidos"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table of the lake root by name."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Raw rows of an entity with its declared columns and lineage, in order."""
    return read_table(spark, root, entity.table).select(*entity.raw_columns)


def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, CUSTOMERS)


def raw_products(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, PRODUCTS)


def raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, TRANSACTIONS)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Upload notifications: id_evento, bucket, nome_arquivo, recebido_em, tamanho_bytes, conteudo."""
    return read_table(spark, root, LANDING_TABLE)
