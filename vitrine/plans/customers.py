"""Customer analyses over the cleansed customers and completed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import days_between, month_start, months_between_starts, utc_date
from vitrine.functions.labels import value_tier
from vitrine.functions.params import Day, date_param
from vitrine.functions.numeric import round_half_away, safe_ratio
from vitrine.operators.graph import connected_components
from vitrine.operators.ranking import count_below, top_k
from vitrine.plans import rules
from vitrine.plans.cleanse import completed, normalize_customer

CUSTOMER_ATTRIBUTES = ("nome", "email", "telefone", "endereco", "cidade", "estado", "pais",
                       "data_cadastro", "segmento_cliente")


def cohort_retention(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Active customers per (sign-up month, months since sign-up month)."""
    months = (completed(tx).select("id_cliente", month_start(utc_date("data_transacao")).alias("mes_venda"))
              .distinct())
    cohort = customers.select("id_cliente", month_start("data_cadastro").alias("coorte"))
    active = (months.join(cohort, "id_cliente")
              .withColumn("mes_relativo", months_between_starts("coorte", "mes_venda"))
              .filter(F.col("mes_relativo") >= 0)
              .groupBy("coorte", "mes_relativo").agg(F.count(F.lit(1)).alias("clientes_ativos")))
    sizes = cohort.groupBy("coorte").agg(F.count(F.lit(1)).alias("tamanho_coorte"))
    return (active.join(sizes, "coorte")
            .select("coorte", "mes_relativo", "clientes_ativos", "tamanho_coorte",
                    safe_ratio(F.col("clientes_ativos"), F.col("tamanho_coorte")).alias("taxa")))


def first_purchase_latency(customers: DataFrame, tx: DataFrame) -> DataFrame:
    first = completed(tx).groupBy("id_cliente").agg(F.min("data_transacao").alias("primeira_compra"))
    return (customers.select("id_cliente", "data_cadastro").join(first, "id_cliente")
            .select("id_cliente", "data_cadastro", "primeira_compra",
                    days_between("data_cadastro", utc_date("primeira_compra")).alias("dias_ate_primeira_compra")))


def repeat_purchase_rate(customers: DataFrame, tx: DataFrame) -> DataFrame:
    days = (completed(tx).select("id_cliente", utc_date("data_transacao").alias("dia")).distinct()
            .groupBy("id_cliente").agg(F.count(F.lit(1)).alias("dias")))
    buyers = customers.select("id_cliente", "segmento_cliente").join(days, "id_cliente")
    agg = buyers.groupBy("segmento_cliente").agg(
        F.count(F.lit(1)).alias("clientes_com_compra"),
        F.count_if(F.col("dias") >= 2).alias("clientes_recorrentes"))
    return agg.withColumn("taxa_recompra", safe_ratio(F.col("clientes_recorrentes"), F.col("clientes_com_compra")))


def tier_migration(customers: DataFrame, tx: DataFrame, first: Day, second: Day) -> DataFrame:
    """Customers per (tier at ``first``, tier at ``second``); tiers count completed sales up to each day."""
    day = utc_date("data_transacao")
    counts = completed(tx).groupBy("id_cliente").agg(
        F.count_if(day <= date_param(first)).alias("n1"), F.count_if(day <= date_param(second)).alias("n2"))
    joined = customers.select("id_cliente").join(counts, "id_cliente", "left").fillna(0, ["n1", "n2"])
    return (joined.groupBy(value_tier("n1").alias("segmento_antes"), value_tier("n2").alias("segmento_depois"))
            .agg(F.count(F.lit(1)).alias("clientes")))


def rfm_scores(lifetime_value: DataFrame) -> DataFrame:
    """Quintile-style scores: 1 + floor(5 w / n), w = buyers with a strictly worse value.

    ``count_below`` gives w without ranking all buyers in one task.
    """
    buyers = lifetime_value.filter(F.col("numero_transacoes") > 0).select(
        "id_cliente", F.col("dias_desde_ultima_compra").alias("recencia_dias"),
        F.col("numero_transacoes").alias("frequencia"), F.col("valor_vida").alias("valor"))
    buyers = buyers.withColumns({"_r": -F.col("recencia_dias"), "_m": round_half_away("valor", 2)}).cache()
    n = buyers.count()
    scored = count_below(count_below(count_below(buyers, "_r", "_wr"), "frequencia", "_wf"), "_m", "_wm")

    def score(w: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / F.lit(max(n, 1)))).cast("long")

    return scored.select("id_cliente", "recencia_dias", "frequencia", "valor",
                         score("_wr").alias("r_score"), score("_wf").alias("f_score"), score("_wm").alias("m_score"))


def customer_spend_rank(summary: DataFrame, k: int = 100) -> DataFrame:
    order = [round_half_away("valor_total_gasto", 2).desc(), F.col("id_cliente").asc()]
    return top_k(summary, order, k).select("posicao", "id_cliente", "nome", "total_transacoes", "valor_total_gasto")


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Non-empty cleansed e-mails held by two or more customer keys, with the sorted keys."""
    return (customers.filter(F.col("email") != "")
            .groupBy("email").agg(F.count(F.lit(1)).alias("clientes"), F.sort_array(F.collect_list("id_cliente")).alias("ids"))
            .filter(F.col("clientes") >= 2))


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Type-2 history: one row per distinct consecutive version of each customer.

    Valid raw rows are normalised as in the cleansed table; per key and load
    instant the newest row stands for that instant; a new version starts
    whenever any of the nine attributes differs (NULL equal to NULL) from the
    previous instant.
    """
    valid = normalize_customer(raw_customers.filter(rules.valid_customer()))
    per_instant = Window.partitionBy("id_cliente", "carregado_em").orderBy(
        F.col("_file_mtime").desc(), F.col("_source_file").desc(), F.col("_source_pos").desc())
    snap = valid.withColumn("_r", F.row_number().over(per_instant)).filter("_r = 1").drop("_r")
    by_time = Window.partitionBy("id_cliente").orderBy("carregado_em")
    changed = F.lit(False)
    for a in CUSTOMER_ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(by_time))
    first_row = F.lag("carregado_em").over(by_time).isNull()
    starts = snap.withColumn("_new", first_row | changed).filter("_new")
    versions = starts.withColumn("valido_ate", F.lead("carregado_em").over(by_time))
    return versions.select("id_cliente", *CUSTOMER_ATTRIBUTES, F.col("carregado_em").alias("valido_de"),
                           "valido_ate", F.col("valido_ate").isNull().alias("atual"))


# Phone numbers link customers when their digits are equal and at least this long.
MIN_PHONE_DIGITS = 8


def customer_identity_components(customers: DataFrame, min_phone_digits: int = MIN_PHONE_DIGITS) -> DataFrame:
    """Group customer keys linked, transitively, by a shared non-empty e-mail or phone digits."""
    digits = F.regexp_replace(F.col("telefone"), "[^0-9]", "")
    by_email = customers.filter(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "id_cliente", F.concat(F.lit("e:"), F.col("email")).alias("_link"))
    by_phone = customers.filter(F.length(digits) >= min_phone_digits).select(
        "id_cliente", F.concat(F.lit("p:"), digits).alias("_link"))
    comps = connected_components(by_email.unionByName(by_phone), "id_cliente", "_link")
    keyed = customers.select("id_cliente").join(comps, "id_cliente", "left").select(
        "id_cliente", F.coalesce(F.col("componente"), F.col("id_cliente")).alias("id_grupo"))
    sizes = keyed.groupBy("id_grupo").agg(F.count(F.lit(1)).alias("tamanho_grupo"))
    return keyed.join(sizes, "id_grupo").select("id_cliente", "id_grupo", "tamanho_grupo")
