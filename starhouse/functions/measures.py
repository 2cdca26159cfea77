"""Sales measure repairs.

The recorded amount never decides the result: a correct amount already
equals quantity times absolute price, and every other amount is replaced by
that product. The price repair then reads the repaired amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_amount(quantity, price) -> Column:
    """Quantity times absolute price, NULLs read as 0, as a 32-bit integer.

    A product beyond 32 bits fails the job rather than wrapping, in every
    session.
    """
    q = F.coalesce(_col(quantity), F.lit(0)).cast("long")
    p = F.coalesce(_col(price), F.lit(0)).cast("long")
    amount = q * F.abs(p)
    too_large = F.raise_error(F.lit("sales amount overflow: beyond 32 bits")).cast("int")
    return F.when(amount.between(-(1 << 31), (1 << 31) - 1), amount.cast("int")).otherwise(too_large)


def repaired_price(quantity, price) -> Column:
    """Keep a positive price; otherwise repaired amount / quantity, or 0.

    The division is exact (the repaired amount is quantity times the
    absolute price), so it is written as the absolute price directly.
    """
    q = F.coalesce(_col(quantity), F.lit(0))
    p = F.coalesce(_col(price), F.lit(0))
    raw = _col(price)
    return (
        F.when(raw > 0, raw)
        .when(q != 0, F.abs(p))
        .otherwise(F.lit(0))
        .cast("int")
    )


def exact_mean(total, count) -> Column:
    """Mean from an exact integer sum and a count, as a double; NULL on 0 rows."""
    return F.try_divide(_col(total).cast("double"), _col(count).cast("double"))
