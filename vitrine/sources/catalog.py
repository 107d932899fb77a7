"""The raw, cleansed and report layers under lasting names in the catalog.

Every name is a view that finds its data when it is read: raw rows of all
committed loads, the current version of a cleansed table, and reports over these
names. A new load or refresh therefore shows at once, in any session of the
catalog, without being published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.schema import CUSTOMERS, ENTITIES, PRODUCTS, TRANSACTIONS, Entity
from vitrine.sources.raw import table_path
from vitrine.sources.report_views import REPORT_VIEWS
from vitrine.sources.store import Lakehouse, absorbed_table

RAW_LAYER, CLEAN_LAYER, REPORT_LAYER = "bronze", "silver", "analytics"
# Table names inside the raw and the cleansed layer.
LAYER_TABLES = {CUSTOMERS.table: "clientes", PRODUCTS.table: "produtos", TRANSACTIONS.table: "transacoes"}


def _files(kind: str, path: str) -> str:
    return f"{kind}.`{path.replace('`', '``')}`"


def _current(lake: Lakehouse, table: str) -> str:
    """Source and condition that read the version of ``table`` that the newest commit names; only its folder is read."""
    newest = (f"SELECT max(CAST(split_part(value, ' ', 2) AS INT)) FROM {_files('text', lake.commits_dir)} "
              f"WHERE split_part(value, ' ', 1) = '{table}'")
    return f"{_files('parquet', lake.snapshot_dir(table))} WHERE v = ({newest})"


def _raw_view(lake: Lakehouse, entity: Entity) -> str | None:
    """The whole raw history: the rows the lake started from, or their rewritten form, and those of committed loads."""
    columns, parts, absorbed = ", ".join(entity.raw_columns), [], ""
    if lake.complete_version(entity.table):
        parts.append(f"SELECT {columns} FROM {_current(lake, entity.table)}")
        absorbed = f" AND _load_id NOT IN (SELECT _load_id FROM {_current(lake, absorbed_table(entity))})"
    elif lake.history_root is not None:
        parts.append(f"SELECT {columns} FROM {_files('parquet', table_path(lake.history_root, entity.table))}")
    if lake.loaded(entity) is not None:
        parts.append(f"SELECT {columns} FROM {_files('parquet', lake.raw_dir(entity))} "
                     f"WHERE _load_id IN (SELECT _load_id FROM {_files('parquet', lake.manifest_dir)} WHERE _load_id IS NOT NULL{absorbed})")
    return " UNION ALL ".join(parts) or None


def _clean_view(lake: Lakehouse, table: str) -> str | None:
    current = lake.snapshot(table)
    return None if current is None else f"SELECT {', '.join(current.columns)} FROM {_current(lake, table)}"


def publish_layers(spark: SparkSession, lake: Lakehouse, prefix: str = "") -> list[str]:
    """Create or replace the names of every table that exists, and return them.

    ``prefix`` goes before the layer names, so that several lakes can share a catalog.
    """
    raw, clean, report = (prefix + layer for layer in (RAW_LAYER, CLEAN_LAYER, REPORT_LAYER))
    for layer in (raw, clean, report):
        location = f"{lake.base}/catalog/{layer}.db".replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")
    views = {f"{raw}.{LAYER_TABLES[entity.table]}": _raw_view(lake, entity) for entity in ENTITIES}
    views |= {f"{clean}.{table}": _clean_view(lake, table) for table in LAYER_TABLES.values()}
    if all(views[f"{clean}.{table}"] for table in LAYER_TABLES.values()):
        views |= {f"{report}.{name}": query.format(silver=clean) for name, query in REPORT_VIEWS.items()}
    names = [name for name, query in views.items() if query]
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {views[name]}")
    return names


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Scan a published table by layer and name, e.g. ``read_table(spark, "silver", "clientes")``."""
    return spark.table(f"{layer}.{name}")
