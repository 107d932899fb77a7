"""Learned analyses: segments, recommendations (held-out hit rate), forecast (backtest)."""

from __future__ import annotations

import datetime as dt

import pytest
from vitrine.jobs import analytics
from vitrine.jobs.lake import Lake
from vitrine.plans import reports


@pytest.fixture(scope="module")
def lake(spark, sf001):
    return Lake(spark, sf001)


def test_segments_cover_every_buyer(spark, sf001, lake):
    seg = analytics.customer_segments_kmeans(spark, sf001).cache()
    clv = reports.customer_lifetime_value(lake.customers(), lake.transactions(), lake.as_of)
    assert seg.count() == clv.filter("numero_transacoes > 0").count()
    assert {r["segmento"] for r in seg.select("segmento").distinct().collect()} == {0, 1, 2, 3}
    again = analytics.customer_segments_kmeans(spark, sf001)
    assert seg.exceptAll(again).count() == 0
