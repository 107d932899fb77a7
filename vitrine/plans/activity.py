"""Distinct buyers per day, week and month, kept current from new loads alone.

Distinct counts cannot be added up, so two tables are stored that can be
corrected: the day and customer of every completed sale, and the number of sales
of each customer on each day. A new load looks up only the sales that it
changes, takes them off where they counted before, and adds them where they
count now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.plans.cleanse import clean_transactions
from vitrine.schema import COMPLETED
from vitrine.sources.store import Lakehouse

SALES, DAYS = "vendas_por_cliente", "dias_por_cliente"
PERIODS = {"ativos_dia": 1, "ativos_7_dias": 7, "ativos_30_dias": 30}


def update(store: Lakehouse, new_rows: DataFrame) -> None:
    """Bring the stored tables up to date with raw sales loaded after all those seen before."""
    sales, days = store.snapshot(SALES), store.snapshot(DAYS)
    fresh = clean_transactions(new_rows).select("id_transacao", "id_cliente", utc_date("data_transacao").alias("data_venda"), (F.col("status") == COMPLETED).alias("conta"))
    counted = fresh.where("conta").drop("conta")
    changes = counted.select("id_cliente", "data_venda", F.lit(1).cast("long").alias("vendas"))
    if sales is not None:
        replaced = sales.join(fresh.select("id_transacao"), "id_transacao", "left_semi")
        changes = days.union(changes).union(replaced.select("id_cliente", "data_venda", F.lit(-1).cast("long")))
        counted = sales.join(fresh.select("id_transacao"), "id_transacao", "left_anti").union(counted)
    days = changes.groupBy("id_cliente", "data_venda").agg(F.sum("vendas").alias("vendas")).where("vendas > 0")
    store.commit({SALES: store.write_snapshot(SALES, counted, commit=False), DAYS: store.write_snapshot(DAYS, days, commit=False)})


def active_customers(store: Lakehouse) -> DataFrame:
    """Distinct customers with a completed sale in the 1, 7 and 30 days that end with each day of sales.

    A customer starts to count on a day of purchase and stops when the period is
    over or the next purchase takes its place. So each customer's day adds one
    start and one end per period, and running totals over the calendar give the
    counts; no day is joined with the days before it.
    """
    following = F.datediff(F.lead("data_venda").over(Window.partitionBy("id_cliente").orderBy("data_venda")), "data_venda")
    days = store.snapshot(DAYS).select("data_venda", following.alias("_proxima"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    starts = F.struct(F.col("data_venda").alias("dia"), one.alias("compras"), *(one.alias(name) for name in PERIODS))
    ends = [F.struct(F.date_add("data_venda", F.least(F.lit(n), "_proxima")).alias("dia"), zero.alias("compras"), *((-one if name == ended else zero).alias(name) for name in PERIODS))
            for ended, n in PERIODS.items()]
    by_day = days.select(F.explode(F.array(starts, *ends)).alias("x")).select("x.*").groupBy("dia").agg(*(F.sum(c).alias(c) for c in ("compras", *PERIODS)))
    calendar = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day by now
    return by_day.select(F.col("dia").alias("data_venda"), "compras", *(F.sum(c).over(calendar).alias(c) for c in PERIODS)).where("compras > 0").drop("compras")
