"""Shared access to the tables of a lake root for the jobs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.functions.params import Instant
from vitrine.plans import cleanse
from vitrine.session import use_utc
from vitrine.sources import raw


class Lake:
    """The raw tables under ``root`` and the cleansed tables derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    @cached_property
    def raw_customers(self) -> DataFrame:
        return raw.raw_customers(self.spark, self.root)

    @cached_property
    def raw_products(self) -> DataFrame:
        return raw.raw_products(self.spark, self.root)

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return raw.raw_transactions(self.spark, self.root)

    @cached_property
    def landed(self) -> DataFrame:
        return raw.landed_files(self.spark, self.root)

    @cached_property
    def now(self) -> Column:
        """End of the raw history: the newest load instant over the three raw tables.

        A scalar subquery, so it stays inside each plan: Spark computes it (once,
        from the load-stamp column only) only when a result uses it, and never
        brings data to the Python driver.
        """
        stamps = (self.raw_customers.select("carregado_em")
                  .unionByName(self.raw_products.select("carregado_em"))
                  .unionByName(self.raw_transactions.select("carregado_em")))
        return F.coalesce(stamps.agg(F.max("carregado_em")).scalar(), F.current_timestamp())

    @cached_property
    def as_of(self) -> Column:
        """UTC day of the end of the raw history."""
        return utc_date(self.now)

    def customers(self, now: Instant | None = None) -> DataFrame:
        return cleanse.clean_customers(self.raw_customers, self.now if now is None else now)

    def products(self, now: Instant | None = None) -> DataFrame:
        return cleanse.clean_products(self.raw_products, self.now if now is None else now)

    def transactions(self, now: Instant | None = None) -> DataFrame:
        return cleanse.clean_transactions(self.raw_transactions, self.now if now is None else now)


def latest_notice(landed: DataFrame) -> dt.datetime:
    """Newest notification instant of the landed files; the default load instant of a batch load."""
    micros = landed.agg(F.max(F.unix_micros("recebido_em")).alias("m")).first()["m"]
    if micros is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
