"""Tables and reports kept current by a stream, over small raw files made up here."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same
from vitrine.plans import cleanse, reports
from vitrine.schema import PRODUCTS, TRANSACTIONS
from vitrine.session import scratch_path
from vitrine.streaming import sales

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 6, 1, tzinfo=UTC)
DAY = dt.date(2024, 5, 20)


def _sales(load: int, items) -> list[tuple]:
    when = dt.datetime(2024, 5, 9 + load, tzinfo=UTC)
    return [(key, "C1", product, qty, 10.0, qty * 10.0, dt.datetime(2024, 5, day, 12, tzinfo=UTC), status, "pix", when, load, f"load{load}.json", when, pos)
            for pos, (key, product, qty, status, day) in enumerate(items)]


def _products(load: int, items) -> list[tuple]:
    when = dt.datetime(2024, 5, 9 + load, tzinfo=UTC)
    return [(key, name, "Casa", None, price, None, stock, "F1", when, when, load, f"load{load}.json", when, pos) for pos, (key, name, price, stock) in enumerate(items)]


SALES = [
    _sales(1, [("T1", "P1", 1, "pending", 1), ("T2", "P1", 2, "completed", 1), ("T3", "P2", 1, "completed", 2)]),
    _sales(2, [("T1", "P1", 1, "completed", 1), ("T2", "P1", 0, "completed", 1), ("T4", "P1", 3, " completed ", 3)]),
    _sales(3, [("T3", "P2", 2, "cancelled", 2), ("T3", "P2", 2, "cancelled", 2), ("T4", "P2", 4, "completed", 4)]),  # T4 moves to P2
]
PRODUCT_ROWS = [_products(1, [("P1", "one", 5.0, 3)]), _products(2, [("P1", "uno", 5.0, 60), ("P2", "two", 2.0, 0)]), _products(3, [("P1", "bad", -1.0, 9)])]


def _arrive(spark, entity, loads, folder: str) -> None:
    """One file for each load, read in this order."""
    base = time.time() - 100
    for i, rows in enumerate(loads):
        path = os.path.join(folder, f"part{i}")
        spark.createDataFrame(rows, entity.raw_ddl).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (base + i, base + i))


def _all(spark, entity, loads):
    return spark.createDataFrame([r for rows in loads for r in rows], entity.raw_ddl)


@pytest.mark.parametrize("order", [1, -1])
def test_tables_and_reports_ignore_arrival_order_and_survive_a_crash(spark, tmp_path, order):
    streams = {}
    for entity, loads in ((TRANSACTIONS, SALES), (PRODUCTS, PRODUCT_ROWS)):
        folder = str(tmp_path / entity.section)
        _arrive(spark, entity, loads[::order], folder)
        streams[entity] = (folder, loads)

    def start(on_batch=None):
        return sales.start_current_tables({e: sales.raw_stream(spark, e, f, 1) for e, (f, _) in streams.items()}, log, str(tmp_path / "ckpt"), on_batch=on_batch)

    def stop(batch: int) -> None:
        if batch == 1:
            raise InterruptedError("stopped after a batch was written, before it was noted as done")

    log = scratch_path(spark, "current")
    with pytest.raises(StreamingQueryException):
        start(stop).awaitTermination(600)
    start().awaitTermination(600)
    assert len([d for d in os.listdir(log) if d.startswith("lote=")]) >= 3  # one load at a time
    current = sales.CurrentTables(spark, log)
    tx, products = cleanse.clean_transactions(_all(spark, TRANSACTIONS, SALES), NOW), cleanse.clean_products(_all(spark, PRODUCTS, PRODUCT_ROWS), NOW)
    got = current.cleansed(TRANSACTIONS, NOW)
    assert_same(got, tx.toPandas(), key=["id_transacao"])
    assert {r.id_transacao: r.quantidade for r in got.collect()} == {"T1": 1, "T2": 2, "T3": 2, "T4": 4}
    for report, key in ((reports.daily_sales, "data_venda"), (sales.customer_spend, "id_cliente"), (sales.hourly_revenue, "janela_inicio")):
        assert_same(report(got), report(tx).toPandas(), key=[key])
    stock = reports.inventory_status(current.cleansed(PRODUCTS), got, DAY)
    assert_same(stock, reports.inventory_status(products, tx, DAY).toPandas(), key=["id_produto"])
    assert {r.id_produto: (r.nome, r.vendido_ultimos_30_dias) for r in stock.collect()} == {"P1": ("uno", 3), "P2": ("two", 4)}


def test_loads_of_one_batch_are_told_apart(spark, tmp_path):
    folder, log = str(tmp_path / "sales"), scratch_path(spark, "current")
    _all(spark, TRANSACTIONS, SALES).coalesce(1).write.parquet(folder)
    sales.start_current_tables({TRANSACTIONS: sales.raw_stream(spark, TRANSACTIONS, folder)}, log, str(tmp_path / "ckpt")).awaitTermination(600)
    assert len([d for d in os.listdir(log) if d.startswith("lote=")]) == 1
    for n in range(1, len(SALES) + 1):
        want = cleanse.clean_transactions(_all(spark, TRANSACTIONS, SALES[:n]), NOW)
        got = sales.CurrentTables(spark, log).cleansed(TRANSACTIONS, NOW, until=SALES[n - 1][0][9])
        assert_same(got, want.toPandas(), key=["id_transacao"])
        assert_same(reports.daily_sales(got), reports.daily_sales(want).toPandas(), key=["data_venda"])
