"""Loading, refresh, recovery, merge and view publishing."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from tests.compare import assert_same, duck
from vitrine.jobs import lakehouse, lakehouse_sql
from vitrine.jobs.lake import Lake
from vitrine.plans import  reports
from vitrine.session import scratch_path
from vitrine.sources.lock import FolderLock, LockedError

SQL_CASES = [("select_landing_files", ["nome_arquivo"]), ("refresh_silver", ["tabela"]),
             ("refresh_after_failure", ["tabela"]), ("publish_views", ["view_name"])]


@pytest.mark.parametrize("name,key", SQL_CASES, ids=[n for n, _ in SQL_CASES])
def test_matches_sql(spark, sf001, name, key):
    sql = getattr(lakehouse_sql, name.upper() + "_SQL")
    assert_same(getattr(lakehouse, name)(spark, sf001), duck(sf001, sql, spark), key=key)


def test_views_read_current_snapshot(spark, sf001):
    lakehouse.publish_views(spark, sf001)
    lake = Lake(spark, sf001)
    expected = reports.daily_sales(lake.transactions())
    assert_same(spark.table("vendas_diarias"), expected.toPandas(), key=["data_venda"])


def test_warehouse_counts(spark, sf001):
    rows = {(r.camada, r.nome): r.linhas for r in lakehouse.publish_warehouse(spark, sf001).collect()}
    assert len(rows) == 12 and min(rows.values()) > 0
    assert rows["analytics", "resumo_clientes"] == rows["silver", "clientes"] < rows["bronze", "clientes"]


def test_a_lock_of_a_dead_process_goes_to_one_of_two(spark):
    folder, stale = f"{scratch_path(spark, 'dead-lock')}/silver/_lock", dt.timedelta(seconds=1)
    dead, a, b = (FolderLock(spark, folder, stale) for _ in range(3))
    dead._add(1, dead.owner)
    with pytest.raises(LockedError):
        a.take(a.newest())
    time.sleep(1.5)
    seen = a.newest(), b.newest()  # both find the old lock
    a.take(seen[0])
    with pytest.raises(LockedError):
        b.take(seen[1])
    with pytest.raises(LockedError):
        dead.check()
    time.sleep(1.5)
    a.check()  # renewed meanwhile
    a.release()
    b.take(b.newest())
    b.release()


def test_merged_sales_equal_a_rebuild(spark, sf001):
    merged = lakehouse.merge_loads_into_silver(spark, sf001).drop("atualizado_em")
    assert_same(merged, Lake(spark, sf001).transactions().drop("atualizado_em").toPandas(), key=["id_transacao"])
