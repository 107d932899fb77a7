"""Jobs for landing, loading, refreshing and publishing.

Jobs that write use a new folder under the checkpoint root as their lake; the
tables under ``root`` are the read-only raw history.
"""

from __future__ import annotations

import datetime as dt
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.params import days_before
from vitrine.jobs.lake import Lake, latest_notice
from vitrine.plans import cleanse, loading, reports, synth
from vitrine.plans.erasure import erase_inactive
from vitrine.schema import CUSTOMERS, PRODUCTS, TRANSACTIONS
from vitrine.session import scratch_path
from vitrine.sources import landing
from vitrine.sources.catalog import publish_layers
from vitrine.sources.store import Lakehouse

MERGE_WINDOW_DAYS = 60


def select_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.select_landing_files(Lake(spark, root).landed)


def envelope_validation(spark: SparkSession, root: str) -> DataFrame:
    return landing.envelope_validation(Lake(spark, root).landed)


def extract_customers(spark: SparkSession, root: str) -> DataFrame:
    return landing.extract(Lake(spark, root).landed, CUSTOMERS)


def extract_products(spark: SparkSession, root: str) -> DataFrame:
    return landing.extract(Lake(spark, root).landed, PRODUCTS)


def extract_transactions(spark: SparkSession, root: str) -> DataFrame:
    return landing.extract(Lake(spark, root).landed, TRANSACTIONS)


def contract_check(spark: SparkSession, root: str) -> DataFrame:
    return landing.contract_check(Lake(spark, root).landed)


def load_manifest(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_manifest(Lake(spark, root).landed)


def _new_lake(spark: SparkSession, root: str, name: str) -> Lakehouse:
    return Lakehouse(spark, scratch_path(spark, name), history_root=root)


def ingest_landing_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file into the raw tables; refresh the cleansed tables if rows were loaded."""
    lake = Lake(spark, root)
    load_time = latest_notice(lake.landed)
    store = _new_lake(spark, root, "ingest")
    manifest = loading.ingest(spark, store, lake.landed, load_time, batch=f"batch-{load_time:%Y%m%dT%H%M%S%f}")
    if manifest.filter(F.col("linhas_carregadas") > 0).limit(1).count() > 0:
        loading.refresh(spark, store, load_time)
    return manifest


def land_to_views(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed files on top of the raw history, refresh, and report the customer summary."""
    lake = Lake(spark, root)
    load_time = latest_notice(lake.landed)
    store = _new_lake(spark, root, "land-to-views")
    loading.ingest(spark, store, lake.landed, load_time, batch=f"batch-{load_time:%Y%m%dT%H%M%S%f}")
    loading.refresh(spark, store, load_time)
    return reports.customer_summary(store.snapshot("clientes"), store.snapshot("transacoes"))


def refresh_silver(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return loading.refresh(spark, _new_lake(spark, root, "refresh"), lake.now)


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Build the cleansed tables once, then register the six report views over them."""
    lake = Lake(spark, root)
    store = _new_lake(spark, root, "views")
    loading.refresh(spark, store, lake.now)
    return loading.publish_views(spark, store)


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed files, refresh, publish all layers, and count the rows of every name in a session of its own."""
    lake = Lake(spark, root)
    load_time = latest_notice(lake.landed)
    store = _new_lake(spark, root, "warehouse")
    loading.ingest(spark, store, lake.landed, load_time, batch=f"batch-{load_time:%Y%m%dT%H%M%S%f}")
    loading.refresh(spark, store, load_time, publish=False)
    reader = spark.newSession()
    names = publish_layers(spark, store)
    return spark.createDataFrame([(*name.split("."), reader.table(name).count()) for name in names], "camada string, nome string, linhas bigint")


def refresh_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """A refresh that stops while writing a table leaves readers on complete tables; a rerun completes it.

    The job builds a first version of the tables, starts a second refresh that
    writes the customers and then fails inside the product write, checks that
    every table still opens as a complete version, and reruns the refresh.
    """
    lake = Lake(spark, root)
    store = _new_lake(spark, root, "refresh-recovery")
    loading.refresh(spark, store, days_before(lake.now, 1))
    before = {name: store.complete_version(name) for name, _, _ in loading.CLEANSED}
    try:
        with store.refresh_lock():
            store.write_snapshot("clientes", cleanse.clean_customers(store.raw(CUSTOMERS), lake.now), commit=False)
            broken = cleanse.clean_products(store.raw(PRODUCTS), lake.now).withColumn(
                "id_produto", F.when(F.col("quantidade_estoque") >= 0, F.raise_error(F.lit("refresh stopped")))
                .otherwise(F.col("id_produto")))
            store.write_snapshot("produtos", broken, commit=False)
    except Exception:  # the interrupted refresh
        pass
    for name, _, _ in loading.CLEANSED:
        current = store.complete_version(name)
        if current is None or current != before[name]:
            raise RuntimeError(f"table {name} is not readable as a complete version after the interruption")
    return loading.refresh(spark, store, lake.now)


def merge_loads_into_silver(spark: SparkSession, root: str) -> DataFrame:
    """Store the sales table as of a cutoff, then merge only the later loads into a new snapshot."""
    lake = Lake(spark, root)
    cutoff = days_before(lake.now, MERGE_WINDOW_DAYS)
    then = cutoff
    store = _new_lake(spark, root, "merge")
    store.write_snapshot("transacoes", cleanse.clean_transactions(cleanse.as_of_load(lake.raw_transactions, cutoff), then))
    merged = loading.merge_new_loads(store.snapshot("transacoes"), lake.raw_transactions, cutoff, lake.now)
    store.write_snapshot("transacoes", merged)
    return store.snapshot("transacoes")


def erase_inactive_customers(spark: SparkSession, root: str, inactive_days: int = 365) -> DataFrame:
    """Take the raw customers over into a lake, erase those inactive for ``inactive_days``, and return the raw table afterwards."""
    lake = Lake(spark, root)
    store = _new_lake(spark, root, "erasure")
    store.commit(store.rewrite_raw(CUSTOMERS, lambda rows: rows)[0])
    store.write_snapshot("clientes", cleanse.clean_customers(store.raw(CUSTOMERS), lake.now))
    erase_inactive(spark, store, F.date_sub(lake.as_of, inactive_days), lake.now, publish=False)
    return store.raw(CUSTOMERS)


def expire_versions(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Ten monthly refreshes of the sales table, each followed by a removal of old versions, while a reader stays on the third."""
    lake = Lake(spark, root)
    store = _new_lake(spark, root, "expiry")
    # The history is dealt out by sale once, not for each refresh.
    history = scratch_path(spark, "sale-periods")
    cleanse.transaction_periods(lake.raw_transactions).write.parquet(history)
    periods = spark.read.parquet(history)
    with ExitStack() as reader:
        for n in range(10):
            month = dt.datetime(2024 + (n + 3) // 12, (n + 3) % 12 + 1, 1, tzinfo=dt.timezone.utc)
            store.write_snapshot("transacoes", cleanse.transactions_as_of(periods, month, lake.now))
            store.remove_versions("transacoes", keep)
            if n == 2:
                reader.enter_context(store.reading("transacoes"))
        newest = store.newest_versions("transacoes", keep)
        rows = [(v, rows.count(), v not in newest) for v, rows in store.stored_versions("transacoes").items()]
    return spark.createDataFrame(rows, "versao bigint, linhas bigint, so_leitor boolean")


# Records per exported file at most, on average; the file count grows with the tables.
RECORDS_PER_FILE = 5_000
SYNTH_SEED = 42


def export_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleansed tables as upload files of one envelope each; one row per file with its counts."""
    from vitrine.sources.envelopes import write_envelopes

    lake = Lake(spark, root)
    c = lake.customers().drop("atualizado_em")
    p = lake.products().drop("atualizado_em", "margem_lucro")
    t = lake.transactions().drop("atualizado_em")
    total = c.count() + p.count() + t.count()
    n_files = max(1, -(-total // RECORDS_PER_FILE))
    return write_envelopes(spark, c, p, t, scratch_path(spark, "export"), n_files)


def synth_transactions(spark: SparkSession, root: str) -> DataFrame:
    """As many seeded synthetic sales as there are cleansed sales, over the cleansed customers and products."""
    lake = Lake(spark, root)
    n = lake.transactions().count()
    return synth.synth_transactions(lake.customers(), lake.products(), max(n, 1), SYNTH_SEED, lake.now)


def synth_customers(spark: SparkSession, root: str) -> DataFrame:
    """As many seeded synthetic customers as there are cleansed customers."""
    lake = Lake(spark, root)
    return synth.synth_customers(spark, lake.customers().count(), SYNTH_SEED, lake.as_of)


def synth_products(spark: SparkSession, root: str) -> DataFrame:
    """As many seeded synthetic products as there are cleansed products, in their categories and from their suppliers."""
    lake = Lake(spark, root)
    return synth.synth_products(lake.products(), SYNTH_SEED, lake.now)
