"""Properties on generated raw sales: rules match a plain-Python statement, partitioning does not matter,
and cleansing is idempotent."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.text import WHITESPACE
from vitrine.plans import cleanse
from vitrine.schema import TRANSACTIONS

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 6, 1, tzinfo=UTC)
STATUS_TEXT = ["completed", "pending", "cancelled", " completed", "pending\t", "Completed", "refunded", "", None]

row = st.fixed_dictionaries({
    "id_transacao": st.sampled_from(["T1", "T2", "T3", " T1", None]),
    "id_cliente": st.sampled_from(["C1", "C2", None]),
    "id_produto": st.sampled_from(["P1", "P2"]),
    "quantidade": st.sampled_from([-1, 0, 1, 2, 3, None]),
    "preco_unitario": st.sampled_from([0.0, 9.99, 10.0, 100.0, 0.07, float("nan"), None]),
    "delta": st.sampled_from([0.0, 0.01, -0.01, 0.05, None]),
    "status": st.sampled_from(STATUS_TEXT),
    "load": st.integers(1, 3),
    "pos": st.integers(0, 2),
})


def _r2(x: float) -> float:
    scaled = x * 100.0
    return math.copysign(math.floor(abs(scaled) + 0.5), scaled) / 100.0


def _valid(r) -> bool:
    if r["id_transacao"] is None or r["id_cliente"] is None or r["id_produto"] is None:
        return False
    q, p, t = r["quantidade"], r["preco_unitario"], r["valor_total"]
    if q is None or p is None or t is None or math.isnan(p) or math.isnan(t) or not (q > 0 and p > 0 and t > 0):
        return False
    if r["status"] is None or r["status"].strip(WHITESPACE) not in ("completed", "pending", "cancelled"):
        return False
    return abs(_r2(q * p) - _r2(t)) <= 0.01


def _expected(rows):
    best = {}
    for r in rows:
        if not _valid(r):
            continue
        order = (r["carregado_em"], r["_file_mtime"], r["_source_file"], r["_source_pos"])
        k = r["id_transacao"]
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: (v["quantidade"], v["status"].strip(WHITESPACE)) for k, (_, v) in best.items()}


def _frame(spark, rows, parts):
    tuples = [tuple(r[c] for c in TRANSACTIONS.raw_columns) for r in rows]
    return spark.createDataFrame(tuples, TRANSACTIONS.raw_ddl).repartition(parts)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.integers(1, 5))
def test_clean_transactions_matches_rules_at_any_partitioning(spark, drafts, parts):
    rows = []
    for d in drafts:
        total = None
        if d["quantidade"] is not None and d["preco_unitario"] is not None and d["delta"] is not None:
            total = round(d["quantidade"] * d["preco_unitario"], 2) + d["delta"]
        when = dt.datetime(2024, 1, d["load"], tzinfo=UTC)
        rows.append({**{k: d[k] for k in ("id_transacao", "id_cliente", "id_produto", "quantidade", "preco_unitario",
                                         "status")},
                     "valor_total": total, "data_transacao": dt.datetime(2023, 12, 1, tzinfo=UTC),
                     "metodo_pagamento": " pix ", "carregado_em": when, "_load_id": d["load"],
                     "_source_file": f"f{d['load']}.json", "_file_mtime": when, "_source_pos": d["pos"]})
    # rows equal in (_load_id, _source_pos) must be copies: keep the first draft of each
    seen, unique = set(), []
    for r in rows:
        if (r["_load_id"], r["_source_pos"]) not in seen:
            seen.add((r["_load_id"], r["_source_pos"]))
            unique.append(r)
    got = cleanse.clean_transactions(_frame(spark, unique, parts), NOW)
    result = {r["id_transacao"]: (r["quantidade"], r["status"]) for r in got.collect()}
    assert result == _expected(unique)


def test_cleansing_is_idempotent(spark, sf001):
    from vitrine.jobs.lake import Lake

    lake = Lake(spark, sf001)
    once = lake.transactions()
    again = cleanse.clean_transactions(
        once.withColumns({"carregado_em": F.lit(NOW).cast("timestamp"), "_load_id": F.lit(1).cast("long"),
                          "_source_file": F.lit("x"), "_file_mtime": F.lit(NOW).cast("timestamp"),
                          "_source_pos": F.monotonically_increasing_id()}).select(*TRANSACTIONS.raw_columns),
        lake.now)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
