"""Display labels the reports print beside their figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def euros(c) -> Column:
    """Whole euros with thousands separators: ``1,234 €``."""
    return F.concat(F.format_number(_col(c), 0), F.lit(" €"))


def euros_short(c) -> Column:
    """Whole euros without separators: ``12€``."""
    return F.concat(F.regexp_replace(F.format_number(_col(c), 0), ",", ""), F.lit("€"))


def millions(c, decimals: int = 1, spaced: bool = False) -> Column:
    """Millions of euros: ``1.2M€`` (or ``1.23M €`` with ``spaced``)."""
    value = F.regexp_replace(F.format_number(_col(c) / F.lit(1e6), decimals), ",", "")
    return F.concat(value, F.lit("M €" if spaced else "M€"))


def count_label(c) -> Column:
    """A count with thousands separators: ``1,234``."""
    return F.format_number(_col(c), 0)


def percent(c, decimals: int = 1) -> Column:
    """A percentage: ``12.3%``."""
    return F.concat(F.regexp_replace(F.format_number(_col(c), decimals), ",", ""), F.lit("%"))


def year_month(c) -> Column:
    """A month label: ``2024-01``."""
    return F.date_format(_col(c), "yyyy-MM")
