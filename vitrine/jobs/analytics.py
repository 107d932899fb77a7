"""Jobs for the sales, customer, product, audit and approximate analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.params import Instant, days_before, timestamp_param
from vitrine.jobs.lake import Lake
from vitrine.plans import activity, approx, audit, cleanse, customers, products, reports, sales, versions
from vitrine.session import scratch_path
from vitrine.sources.store import Lakehouse

# Days before the end of the history of the earlier state that some jobs compare with.
RESTATEMENT_DAYS = 60
# Days between the two dates of the tier migration report.
MIGRATION_DAYS = 365
# Loads up to here build the first state of the count of active customers.
ACTIVE_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def cutoff(lake: Lake):
    return days_before(lake.now, RESTATEMENT_DAYS)


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sales.orphan_transactions(lake.customers(), lake.products(), lake.transactions())


def status_by_day(spark: SparkSession, root: str) -> DataFrame:
    return sales.status_by_day(Lake(spark, root).transactions())


def payment_method_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.payment_method_sales(Lake(spark, root).transactions())


def supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sales.supplier_performance(lake.products(), lake.transactions())


def top_products_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    lake = Lake(spark, root)
    return sales.top_products_per_category(reports.product_performance(lake.products(), lake.transactions()), k)


def category_gross_profit(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sales.category_gross_profit(lake.products(), lake.transactions())


def monthly_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sales.monthly_category_rollup(lake.products(), lake.transactions())


def restated_days(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sales.restated_days(lake.raw_transactions, cutoff(lake), lake.now)


def silver_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return cleanse.clean_transactions(cleanse.as_of_load(lake.raw_transactions, cutoff(lake)), lake.now)


def sample_transactions(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sales.sample_transactions(Lake(spark, root).transactions(), fraction, seed)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return customers.cohort_retention(lake.customers(), lake.transactions())


def first_purchase_latency(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return customers.first_purchase_latency(lake.customers(), lake.transactions())


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return customers.repeat_purchase_rate(lake.customers(), lake.transactions())


def tier_migration(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return customers.tier_migration(lake.customers(), lake.transactions(), F.date_sub(lake.as_of, MIGRATION_DAYS),
                                    lake.as_of)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    clv = reports.customer_lifetime_value(lake.customers(), lake.transactions(), lake.as_of)
    return customers.rfm_scores(clv)


def customer_spend_rank(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    lake = Lake(spark, root)
    return customers.customer_spend_rank(reports.customer_summary(lake.customers(), lake.transactions()), k)


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return customers.duplicate_emails(Lake(spark, root).customers())


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the customer history table and returns it as stored."""
    lake = Lake(spark, root)
    path = scratch_path(spark, "customer-history")
    customers.customer_history(lake.raw_customers).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_realization(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return products.price_realization(reports.product_performance(lake.products(), lake.transactions()))


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return products.stock_cover(reports.inventory_status(lake.products(), lake.transactions(), lake.as_of))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return products.reorder_alerts(reports.inventory_status(lake.products(), lake.transactions(), lake.as_of))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audit.late_arrivals(Lake(spark, root).raw_transactions)


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return audit.redelivered_files(lake.raw_customers, lake.raw_products, lake.raw_transactions)


def bronze_load_profile(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return audit.bronze_load_profile(lake.raw_customers, lake.raw_products, lake.raw_transactions)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return audit.status_transitions(Lake(spark, root).raw_transactions)


def latest_raw_per_key(spark: SparkSession, root: str) -> DataFrame:
    return audit.latest_raw_per_key(Lake(spark, root).raw_transactions)


def normalize_customer_text(spark: SparkSession, root: str) -> DataFrame:
    return audit.normalize_customer_text(Lake(spark, root).raw_customers)


def transaction_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flags every distinct raw sale row and writes the failing rows to a quarantine table."""
    flags = audit.transaction_rule_flags(Lake(spark, root).raw_transactions)
    quarantine = scratch_path(spark, "quarantine-transactions")
    flags.filter(~flags["valida"]).write.mode("overwrite").parquet(quarantine)
    return flags


def amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audit.amount_reconciliation(Lake(spark, root).raw_transactions)


def profit_margin(spark: SparkSession, root: str) -> DataFrame:
    return audit.raw_profit_margin(Lake(spark, root).raw_products)


def approx_daily_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_unique_customers(Lake(spark, root).transactions())


def approx_category_customers(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return approx.approx_category_customers(lake.products(), lake.transactions())


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return approx.approx_order_value_quantiles(lake.products(), lake.transactions())


def customer_identity_components(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_identity_components(Lake(spark, root).customers())


def product_co_purchase(spark: SparkSession, root: str, min_clientes: int = 3) -> DataFrame:
    return products.product_co_purchase(Lake(spark, root).transactions(), min_clientes)


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    from vitrine.plans import ml

    lake = Lake(spark, root)
    return ml.customer_segments(reports.customer_lifetime_value(lake.customers(), lake.transactions(), lake.as_of), k)


def product_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    from vitrine.plans import ml

    return ml.product_recommendations(Lake(spark, root).transactions(), k)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import ml

    lake = Lake(spark, root)
    return ml.demand_forecast(lake.products(), lake.transactions(), lake.as_of)


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return versions.price_change_effect(lake.raw_products, lake.transactions())


def outdated_cleansed_rows(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return versions.outdated_cleansed_rows({"clientes": lake.raw_customers, "produtos": lake.raw_products, "transacoes": lake.raw_transactions})


def sales_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Sales with the details in force when they were made, stored as a table for reports."""
    lake = Lake(spark, root)
    store = Lakehouse(spark, scratch_path(spark, "as-sold"))
    store.write_snapshot("vendas_como_vendidas", versions.sales_as_sold(lake.raw_customers, lake.raw_products, lake.transactions()))
    return store.snapshot("vendas_como_vendidas")


def active_customers(spark: SparkSession, root: str, cutoff: Instant = ACTIVE_CUTOFF) -> DataFrame:
    """Distinct buyers per day, week and month, built from the loads up to ``cutoff`` and brought up to date with the later ones."""
    lake = Lake(spark, root)
    store = Lakehouse(spark, scratch_path(spark, "active-customers"))
    activity.update(store, cleanse.as_of_load(lake.raw_transactions, cutoff))
    activity.update(store, lake.raw_transactions.where(F.col("carregado_em") > timestamp_param(cutoff)))
    return activity.active_customers(store)
