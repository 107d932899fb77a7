"""Loading landed files into the raw tables, refreshing the cleansed tables and
publishing the reports as views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.params import Day, Instant, timestamp_param
from vitrine.plans import cleanse, reports
from vitrine.schema import CUSTOMERS, ENTITIES, PRODUCTS, TRANSACTIONS
from vitrine.sources import landing
from vitrine.sources.catalog import publish_layers
from vitrine.sources.store import Lakehouse

# Cleansed tables: name in the lake, raw entity, cleansing rule.
CLEANSED = (("clientes", CUSTOMERS, cleanse.clean_customers),
            ("produtos", PRODUCTS, cleanse.clean_products),
            ("transacoes", TRANSACTIONS, cleanse.clean_transactions))

_MAX_LONG = (1 << 63) - 1


def load_id(batch: Column, name: Column) -> Column:
    """A non-negative 63-bit load id from the batch key and the file name, stable across replays."""
    return F.pmod(F.xxhash64(batch, name), F.lit(_MAX_LONG))


def ingest(spark: SparkSession, lake: Lakehouse, landed: DataFrame, load_time: Instant, batch: str,
           skip_known: bool = False, on_raw_written: Callable[[str], None] | None = None) -> DataFrame:
    """Load landed files into the raw tables and record them in the manifest.

    Every distinct file name is one file. Records of 'sucesso' files become raw
    rows stamped with ``load_time`` and lineage (load id, file name, first
    notice time as the file time, array position). Raw rows are written first,
    the manifest last. ``batch`` names this load attempt; rerunning the same
    batch overwrites its own partitions, so it adds no duplicate rows. With
    ``skip_known`` files already in the manifest are not loaded again.
    ``on_raw_written`` is called with the batch key between the raw write and
    the manifest write (for monitoring, or to stop a load at that point).
    Returns the manifest rows of this batch.
    """
    files = landing.announced_files(landed)
    known = lake.manifest()
    if skip_known and known is not None:
        files = files.join(known.select(F.col("arquivo_origem").alias("nome_arquivo")).distinct(),
                           "nome_arquivo", "left_anti")
    parsed = landing.parse_envelopes(files).drop("conteudo").persist(StorageLevel.MEMORY_AND_DISK)
    manifest = (landing.manifest_of(parsed)
                .withColumn("_load_id", F.when(F.col("status") == "sucesso",
                                               load_id(F.lit(batch), F.col("arquivo_origem"))))
                .withColumn("carregado_em", timestamp_param(load_time))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        ok = manifest.filter(F.col("status") == "sucesso").select(
            F.col("arquivo_origem").alias("nome_arquivo"), "_load_id")
        loaded = parsed.join(ok, "nome_arquivo").select("nome_arquivo", "primeiro_aviso", "_load_id", "_doc")
        recs = landing.records(loaded, carry=("nome_arquivo", "primeiro_aviso", "_load_id"))
        for entity in ENTITIES:
            rows = (landing.typed_records(recs, entity)
                    .withColumn("carregado_em", timestamp_param(load_time))
                    .withColumnRenamed("nome_arquivo", "_source_file")
                    .withColumnRenamed("primeiro_aviso", "_file_mtime"))
            lake.write_raw(entity, rows, batch)
        if on_raw_written is not None:
            on_raw_written(batch)
        lake.write_manifest(manifest.select(*landing.MANIFEST_COLUMNS, "_load_id", "carregado_em"), batch)
    finally:
        manifest.unpersist()
        parsed.unpersist()
    return lake.manifest().filter(F.col("_lote") == batch).select(*landing.MANIFEST_COLUMNS)


def publish_views(spark: SparkSession, lake: Lakehouse, as_of: Day | None = None) -> DataFrame:
    """Register the six reports as temporary views over the current cleansed snapshots.

    Without ``as_of`` the views use ``current_date()``, which Spark evaluates
    each time a view is queried. Call again after every refresh (``refresh``
    does) so the views follow the newest snapshots.
    """
    c, p, t = (lake.snapshot(name) for name, _, _ in CLEANSED)
    if c is None or p is None or t is None:
        raise RuntimeError("the cleansed tables have not been built yet")
    views = {
        "customer_summary": reports.customer_summary(c, t),
        "product_performance": reports.product_performance(p, t),
        "category_sales": reports.category_sales(p, t),
        "daily_sales": reports.daily_sales(t),
        "customer_lifetime_value": reports.customer_lifetime_value(c, t, as_of),
        "inventory_status": reports.inventory_status(p, t, as_of),
    }
    for report, df in views.items():
        df.createOrReplaceTempView(reports.VIEW_NAMES[report])
    return spark.createDataFrame([(reports.VIEW_NAMES[r],) for r in views], "view_name string")


def refresh(spark: SparkSession, lake: Lakehouse, now: Instant, as_of: Day | None = None, publish: bool = True) -> DataFrame:
    """Rebuild the three cleansed tables from the whole raw history, then republish the views.

    Each table is written as a new snapshot; all become current together. The
    published layers follow by themselves, so ``publish`` only matters for the
    first refresh of a lake and for this session's report views. Returns
    (tabela, linhas) per table.
    """
    with lake.refresh_lock() as lock:
        paths = {name: lake.write_snapshot(name, rule(lake.raw(entity), now), commit=False) for name, entity, rule in CLEANSED}
        lake.commit(paths, lock)
    if publish:
        publish_layers(spark, lake)
        publish_views(spark, lake, as_of)
    return spark.createDataFrame([(name, spark.read.parquet(path).count()) for name, path in paths.items()], "tabela string, linhas bigint")


def merge_new_loads(stored: DataFrame, raw_tx: DataFrame, cutoff: Instant, now: Instant) -> DataFrame:
    """Bring a cleansed sales table built from loads up to ``cutoff`` up to date.

    Rows loaded after ``cutoff`` are newer than anything in ``stored`` (they have
    a later load instant), so each key with a valid new row takes its newest
    valid new version stamped ``now``; every other key keeps its stored row.
    """
    fresh = cleanse.clean_transactions(raw_tx.filter(F.col("carregado_em") > timestamp_param(cutoff)), now)
    kept = stored.join(fresh.select("id_transacao"), "id_transacao", "left_anti")
    return kept.unionByName(fresh)
