"""Exact money arithmetic, rounding and price bands.

Shares and means are reported rounded half away from zero.  Spark's decimal
division keeps as few as six digits once operands are wide, and rounding
that rounded value again can move a result across a half; doubles are worse.
So a rounded ratio is computed on whole numbers (counts, or money in cents)
with exact integer division, and only the final value becomes a DOUBLE:

    round(n / d, k) = sign(n / d) * ((2 * 10^k * |n| + |d|) div (2 * |d|)) / 10^k

The rounding helpers take SQL expressions (a column name, ``sum(x)``,
``sum(x) OVER ()`` ...) and return one Spark expression.  Handing Spark a
single expression text costs one call into the JVM, where composing the same
arithmetic from Column objects costs dozens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(money_sql: str) -> str:
    """SQL for a DECIMAL(_,2) amount as a whole number of cents."""
    return f"CAST(({money_sql}) * 100 AS DECIMAL(38,0))"


def line_total(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Price plus freight of an item line; NULL if either is NULL."""
    return _col(price) + _col(freight)


def rounded_ratio_units_sql(num_sql: str, den_sql: str, digits: int) -> str:
    """SQL for ``num / den`` rounded half away from zero, in whole units of 10**-digits.

    Both inputs must hold whole numbers (counts, cents).  0.125 at 3 digits
    is 125.  NULL when either input is NULL or ``den`` is 0.
    """
    n = f"CAST(({num_sql}) AS DECIMAL(38,0))"
    d = f"CAST(({den_sql}) AS DECIMAL(38,0))"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    magnitude = f"((abs({n}) * {2 * 10**digits} + abs({d})) div (abs({d}) * 2))"
    return f"(CASE WHEN {d} <> 0 THEN CAST({sign} * {magnitude} AS BIGINT) END)"


def rounded_ratio_units(num_sql: str, den_sql: str, digits: int) -> Column:
    """``num / den`` rounded half away from zero, as a BIGINT count of 10**-digits units."""
    return F.expr(rounded_ratio_units_sql(num_sql, den_sql, digits))


def rounded_ratio(num_sql: str, den_sql: str, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a DOUBLE.

    The whole number of units is divided by ``10**digits`` as an exact
    DECIMAL and only that result becomes a DOUBLE, so it is the DOUBLE
    nearest the rounded value even when the units exceed 2**53.
    """
    units = rounded_ratio_units_sql(num_sql, den_sql, digits)
    scale = f"CAST({10**digits} AS DECIMAL(20,0))"
    return F.expr(f"CAST(CAST({units} AS DECIMAL(20,0)) / {scale} AS DOUBLE)")


def share_of_total(value_sql: str, total_sql: str, digits: int, percent: bool = False) -> Column:
    """A whole-number value's rounded fraction (or percentage) of a whole-number total."""
    num = f"CAST(({value_sql}) AS DECIMAL(38,0)) * 100" if percent else value_sql
    return rounded_ratio(num, total_sql, digits)


def money_share(value_sql: str, total_sql: str, digits: int, percent: bool = False) -> Column:
    """An amount's rounded fraction (or percentage) of a total amount, both DECIMAL(_,2)."""
    return share_of_total(cents(value_sql), cents(total_sql), digits, percent)


def plain_ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` in DOUBLE; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


# Price bands for totals: upper edges (exclusive) and the label of each band;
# the last label covers everything from the last edge up, and NULL totals.
PRICE_BAND_EDGES: tuple[int, ...] = (50, 100, 150, 200, 300, 400, 500, 600)
PRICE_BAND_LABELS: tuple[str, ...] = (
    "1. less than 50",
    "2. between 50- 99",
    "3. between 100-149",
    "4. between 150-199",
    "5. between 200-299",
    "6. between 300-399",
    "7. between 400-499",
    "8. between 500-599",
    "9. more than 500",
)


def price_band(
    value: Column | str,
    edges: Sequence[float] = PRICE_BAND_EDGES,
    labels: Sequence[str] = PRICE_BAND_LABELS,
) -> Column:
    """Label of the first band whose upper edge exceeds ``value``; the last label otherwise."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    col = _col(value)
    expr = None
    for edge, label in zip(edges, labels):
        cond = col < F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def bin_lower_edge(money_sql: str, width: int) -> Column:
    """Lower edge of the ``width``-wide bin holding an amount, as a BIGINT.

    ``floor(x / width) * width`` computed on cents, so 49.99 falls in 45 and
    50.00 in 50 for width 5.  NULL stays NULL.
    """
    if int(width) != width or width <= 0:
        raise ValueError("bin width must be a positive whole number")
    c = cents(money_sql)
    return F.expr(f"CAST(({c} - pmod({c}, {100 * int(width)})) div 100 AS BIGINT)")
