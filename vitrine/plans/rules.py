"""Validity rules of the cleansed layer, as boolean columns over raw rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.numeric import is_non_negative, is_positive, round_half_away
from vitrine.functions.text import clean_text
from vitrine.schema import STATUSES

# Largest accepted gap between the billed total and quantity x unit price, both
# rounded to cents, compared in doubles.
RECONCILE_TOLERANCE = 0.01


def all_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_customer() -> Column:
    """A customer needs an id, a name and an e-mail; empty strings pass."""
    return all_present("id_cliente", "nome", "email")


def valid_product() -> Column:
    """A product needs id, name, category, a positive price and non-negative stock."""
    return (all_present("id_produto", "nome", "categoria")
            & is_positive("preco") & is_non_negative("quantidade_estoque"))


def missing_key() -> Column:
    return ~all_present("id_transacao", "id_cliente", "id_produto")


def bad_amount() -> Column:
    return ~(is_positive("quantidade") & is_positive("preco_unitario") & is_positive("valor_total"))


def bad_status() -> Column:
    return ~F.coalesce(clean_text("status").isin(*STATUSES), F.lit(False))


def computed_total() -> Column:
    """Quantity x unit price rounded to cents, in doubles."""
    return round_half_away(F.col("quantidade").cast("double") * F.col("preco_unitario"), 2)


def total_difference() -> Column:
    return computed_total() - round_half_away("valor_total", 2)


def reconciles(tolerance: float = RECONCILE_TOLERANCE) -> Column:
    """|r2(quantity x unit price) - r2(total)| <= tolerance; NULL operands do not reconcile."""
    return F.coalesce(F.abs(total_difference()) <= F.lit(tolerance), F.lit(False))


def valid_transaction() -> Column:
    return ~missing_key() & ~bad_amount() & ~bad_status() & reconciles()


def profit_margin(price: str = "preco", cost: str = "custo", places: int = 4) -> Column:
    """(price - cost) / price rounded half away from zero; NULL unless price > 0 and cost known.

    The guard also keeps ANSI mode from raising on a zero price.
    """
    p, c = F.col(price), F.col(cost)
    return F.when(is_positive(p) & c.isNotNull(), round_half_away((p - c) / p, places))
