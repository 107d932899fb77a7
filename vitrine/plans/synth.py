"""Seeded synthetic data at any scale.

Every value is drawn from a hash of (seed, field tag, row id), so the output
does not depend on partitioning, executor count or reruns. Rows are generated
by ``spark.range`` on the executors; nothing is built on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.functions.params import Day, Instant, date_param, timestamp_param
from vitrine.functions.random import uniform_draw, uniform_int, weighted_choice
from vitrine.operators.ranking import dense_index

# Customer segments, equally likely.
SEGMENTS = ["Bronze", "Prata", "Ouro", "Platinum"]

# Sale statuses and their probabilities.
STATUSES = ["completed", "pending", "cancelled"]
STATUS_WEIGHTS = [0.75, 0.15, 0.10]

# Payment methods, equally likely.
PAYMENT_METHODS = ["credit_card", "debit_card", "pix", "boleto", "paypal"]

# Age of a sale: first a cap in days with these probabilities, then a uniform age from 0 to the cap.
AGE_CAPS = [7, 30, 90, 365]
AGE_CAP_WEIGHTS = [0.4, 0.3, 0.2, 0.1]

# Invented name parts for synthetic customers and products.
FIRST_NAMES = ["Ana", "Bruno", "Carla", "Diego", "Elisa", "Fábio", "Gabriela", "Heitor", "Isabela", "João",
               "Larissa", "Marcos", "Natália", "Otávio", "Paula", "Rafael", "Sofia", "Tiago", "Vitória", "William"]
LAST_NAMES = ["Almeida", "Barbosa", "Cardoso", "Dias", "Esteves", "Ferreira", "Gomes", "Lima", "Moura", "Nunes",
              "Oliveira", "Pereira", "Ribeiro", "Santos", "Teixeira", "Vieira"]
CITIES = ["São Paulo", "Rio de Janeiro", "Belo Horizonte", "Curitiba", "Porto Alegre", "Salvador", "Recife",
          "Fortaleza", "Manaus", "Goiânia"]
STATES = ["SP", "RJ", "MG", "PR", "RS", "BA", "PE", "CE", "AM", "GO"]
PRODUCT_WORDS = ["Prime", "Max", "Plus", "Lite", "Pro", "Eco", "Flex", "Nova", "Ultra", "Smart"]

_DAY_MICROS = 86_400_000_000


def _pick(values: list, draw: Column) -> Column:
    """Element of ``values`` at floor(draw x len) (1-based for element_at)."""
    idx = (F.floor(draw * F.lit(len(values))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _days_before(instant: Instant, days: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_param(instant)) - days * F.lit(_DAY_MICROS))


def synth_customers(spark: SparkSession, n: int, seed: int, as_of: Day) -> DataFrame:
    """``n`` customers CUST-0001...: sign-up within 2 years of ``as_of``, 4 equally likely segments.

    Names, addresses and contacts are put together from the word lists above.
    """
    i = F.col("id")

    def u(tag: str) -> Column:
        return uniform_draw(seed, F.lit(tag), i)

    first, last = _pick(FIRST_NAMES, u("first")), _pick(LAST_NAMES, u("last"))
    city_idx = F.floor(u("city") * F.lit(len(CITIES))).cast("int") + 1
    return spark.range(1, n + 1).select(
        F.format_string("CUST-%04d", i).alias("id_cliente"),
        F.concat_ws(" ", first, last).alias("nome"),
        F.lower(F.concat(first, F.lit("."), last, i.cast("string"), F.lit("@example.com"))).alias("email"),
        F.format_string("+55 %02d 9%04d-%04d", uniform_int(seed, 11, 99, F.lit("ddd"), i),
                        uniform_int(seed, 0, 9999, F.lit("p1"), i), uniform_int(seed, 0, 9999, F.lit("p2"), i)).alias("telefone"),
        F.format_string("Rua %s, %d", last, uniform_int(seed, 1, 3000, F.lit("num"), i)).alias("endereco"),
        F.element_at(F.array(*[F.lit(c) for c in CITIES]), city_idx).alias("cidade"),
        F.element_at(F.array(*[F.lit(s) for s in STATES]), city_idx).alias("estado"),
        F.lit("Brasil").alias("pais"),
        F.date_sub(date_param(as_of), uniform_int(seed, 0, 730, F.lit("signup"), i).cast("int")).alias("data_cadastro"),
        _pick(SEGMENTS, u("segment")).alias("segmento_cliente"))


def _drawn_rows(rows: DataFrame, key: str, columns: list[str], n: int, draw: Column) -> DataFrame:
    """(id, columns) for ids 1 to ``n``: the values of one of ``rows`` each, equally likely; none if there are no rows."""
    numbered = dense_index(rows.select(key), key, "_row").join(rows.select(key, *columns), key).select("_row", *columns)
    drawn = F.floor(draw * F.lit(rows.count())).cast("long").alias("_row")
    return rows.sparkSession.range(1, n + 1).select("id", drawn).join(numbered, "_row", "left").drop("_row")


def synth_products(products: DataFrame, seed: int, as_of: Instant) -> DataFrame:
    """As many products PROD-0001... as the cleansed ``products``, with their categories and suppliers.

    A product takes category and subcategory from one given row and the supplier
    from another that has one. Prices are 10 to 2000, costs 30 to 70 % of the price.
    """
    i, n = F.col("id"), products.count()

    def u(tag: str) -> Column:
        return uniform_draw(seed, F.lit(tag), i)

    kinds = _drawn_rows(products, "id_produto", ["categoria", "subcategoria"], n, u("category"))
    suppliers = _drawn_rows(products.where("fornecedor is not null"), "id_produto", ["fornecedor"], n, u("supplier"))
    priced = kinds.join(suppliers, "id").withColumn("preco", round_half_away(F.lit(10.0) + u("price") * F.lit(1990.0), 2))
    return priced.select(
        F.format_string("PROD-%04d", i).alias("id_produto"),
        F.concat_ws(" ", _pick(PRODUCT_WORDS, u("w1")), _pick(PRODUCT_WORDS, u("w2"))).alias("nome"),
        "categoria", "subcategoria", "preco",
        round_half_away(F.col("preco") * (F.lit(0.3) + u("cost") * F.lit(0.4)), 2).alias("custo"),
        uniform_int(seed, 0, 500, F.lit("stock"), i).alias("quantidade_estoque"), "fornecedor",
        F.timestamp_micros(F.unix_micros(timestamp_param(as_of))
                           - F.floor(u("created") * F.lit(365 * _DAY_MICROS)).cast("long")).alias("criado_em"))


def synth_transactions(customers: DataFrame, products: DataFrame, n: int, seed: int,
                       as_of: Instant) -> DataFrame:
    """``n`` sales TXN-000001... over the given customers and products.

    Keys are uniform over the customers and products (numbered in key order
    with a distributed rank); quantity 1-5; unit price the list price times a
    uniform factor in [0.8, 1.2], rounded to cents; total = quantity x unit price
    rounded to cents; weighted status; uniform payment method; date ``as_of``
    minus a uniform number of whole days up to a weighted cap. Every row passes
    the cleansed-sales rules.
    """
    cust = dense_index(customers.select("id_cliente"), "id_cliente", "_c").select("_c", "id_cliente")
    prod = dense_index(products.select("id_produto"), "id_produto", "_p").join(
        products.select("id_produto", "preco"), "id_produto").select("_p", "id_produto", "preco")
    n_c, n_p = customers.count(), products.count()
    if n_c == 0 or n_p == 0:
        raise ValueError("synthetic sales need at least one customer and one product")
    i = F.col("id")

    def u(tag: str) -> Column:
        return uniform_draw(seed, F.lit(tag), i)

    base = customers.sparkSession.range(1, n + 1).select(
        i,
        F.floor(u("customer") * F.lit(n_c)).cast("long").alias("_c"),
        F.floor(u("product") * F.lit(n_p)).cast("long").alias("_p"),
        uniform_int(seed, 1, 5, F.lit("quantity"), i).alias("quantidade"),
        (F.lit(0.8) + u("price") * F.lit(0.4)).alias("_factor"),
        weighted_choice(u("status"), STATUSES, STATUS_WEIGHTS).alias("status"),
        _pick(PAYMENT_METHODS, u("payment")).alias("metodo_pagamento"),
        weighted_choice(u("age_cap"), AGE_CAPS, AGE_CAP_WEIGHTS).alias("_cap"))
    joined = base.join(cust, "_c").join(prod, "_p")
    unit = F.greatest(round_half_away(F.col("preco") * F.col("_factor"), 2), F.lit(0.01))
    age = F.floor(uniform_draw(seed, F.lit("age"), i) * (F.col("_cap") + F.lit(1))).cast("long")
    return joined.withColumn("preco_unitario", unit).select(
        F.format_string("TXN-%06d", i).alias("id_transacao"), "id_cliente", "id_produto", "quantidade",
        "preco_unitario",
        round_half_away(F.col("quantidade").cast("double") * F.col("preco_unitario"), 2).alias("valor_total"),
        _days_before(as_of, age).alias("data_transacao"), "status", "metodo_pagamento")

