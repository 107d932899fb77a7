"""Jobs that build the cleansed tables and the six analytics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.lake import Lake
from vitrine.plans import reports
from vitrine.session import scratch_path
from vitrine.sources.store import Lakehouse


def _replaced(spark: SparkSession, root: str, table: str, rows: DataFrame) -> DataFrame:
    """Replaces the cleansed table of a lake over ``root`` in full and returns it as readers see it."""
    lake = Lakehouse(spark, scratch_path(spark, "cleansed"), history_root=root)
    lake.write_snapshot(table, rows)
    return lake.snapshot(table)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid raw version per customer key, text trimmed and case-normalised."""
    return _replaced(spark, root, "clientes", Lake(spark, root).customers())


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid raw version per product key, text trimmed, with the profit margin."""
    return _replaced(spark, root, "produtos", Lake(spark, root).products())


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid raw version per sale key: known status, reconciled total."""
    return _replaced(spark, root, "transacoes", Lake(spark, root).transactions())


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reports.customer_summary(lake.customers(), lake.transactions())


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reports.product_performance(lake.products(), lake.transactions())


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reports.category_sales(lake.products(), lake.transactions())


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales(Lake(spark, root).transactions())


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reports.customer_lifetime_value(lake.customers(), lake.transactions(), lake.as_of)


def inventory_status(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return reports.inventory_status(lake.products(), lake.transactions(), lake.as_of)
