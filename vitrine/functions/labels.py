"""Business labels of the reports. The Portuguese labels are the output contract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer value tiers by number of completed purchases, highest first:
# more than 10, more than 5, more than 0, none.
TIER_HIGH = "Alto Valor"
TIER_MEDIUM = "Valor Médio"
TIER_LOW = "Baixo Valor"
TIER_NONE = "Sem Compras"

# Stock bands: exactly 0, up to 10, up to 50, more.
STOCK_OUT = "Esgotado"
STOCK_LOW = "Estoque Baixo"
STOCK_MEDIUM = "Estoque Médio"
STOCK_HIGH = "Bem Estoqueado"


def value_tier(purchases: Column | str, bounds: tuple[int, int, int] = (0, 5, 10)) -> Column:
    """Tier by purchase count: > bounds[2] high, > bounds[1] medium, > bounds[0] low, else none."""
    n = F.col(purchases) if isinstance(purchases, str) else purchases
    low, mid, high = bounds
    return (F.when(n > high, TIER_HIGH)
            .when(n > mid, TIER_MEDIUM)
            .when(n > low, TIER_LOW)
            .otherwise(TIER_NONE))


def stock_band(stock: Column | str, bounds: tuple[int, int, int] = (0, 10, 50)) -> Column:
    """Band by stock on hand: == bounds[0] out, <= bounds[1] low, <= bounds[2] medium, else high."""
    q = F.col(stock) if isinstance(stock, str) else stock
    zero, low, mid = bounds
    return (F.when(q == zero, STOCK_OUT)
            .when(q <= low, STOCK_LOW)
            .when(q <= mid, STOCK_MEDIUM)
            .otherwise(STOCK_HIGH))
