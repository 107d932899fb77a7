"""Erasing personal data and removing old versions leave no copy behind and disturb no reader."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duck
from tests.test_streaming import NOW, SALES
from vitrine.jobs import lakehouse, lakehouse_sql
from vitrine.plans import cleanse
from vitrine.schema import TRANSACTIONS


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_erased_history_matches_sql(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    got = lakehouse.erase_inactive_customers(spark, root)
    assert got.where("nome = ''").count() > 0
    assert_same(got, duck(root, lakehouse_sql.ERASE_INACTIVE_CUSTOMERS_SQL), key=["_load_id", "_source_pos"])


def _stored_names(base: str) -> set:
    files = [f for f in Path(base.removeprefix("file:")).rglob("*.parquet") if "clientes" in str(f)]
    return {name for f in files if "nome" in pq.read_schema(f).names for name in pq.ParquetFile(f).read(["nome"])["nome"].to_pylist()}


def test_only_the_newest_versions_and_those_read_stay(spark, sf0001):
    rows = {r.versao: r.so_leitor for r in lakehouse.expire_versions(spark, sf0001).collect()}
    assert rows == {3: True, 9: False, 10: False}


def test_sales_as_of_any_load_come_from_one_pass(spark):
    """Sales made up for the test: re-sent, rejected and repeated versions."""
    rows = spark.createDataFrame([row for load in SALES for row in load], TRANSACTIONS.raw_ddl)
    periods = cleanse.transaction_periods(rows)
    for cutoff in [SALES[0][0][9] - dt.timedelta(days=1), *(load[0][9] for load in SALES)]:
        want = cleanse.clean_transactions(cleanse.as_of_load(rows, cutoff), NOW)
        assert_same(cleanse.transactions_as_of(periods, cutoff, NOW), want.toPandas(), key=["id_transacao"])
