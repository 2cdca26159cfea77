"""Sort specifications with explicit NULL placement.

Spark sorts NULL first when ascending; the warehouse rules need NULL last
in most orderings and NULL first (newest) in a few, so every sort in the
library is spelled out through these helpers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Key:
    """One sort column: ``descending`` and where NULLs go."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def asc(name: str) -> Key:
    """Ascending, NULLs last."""
    return Key(name)


def desc(name: str, nulls_first: bool = False) -> Key:
    return Key(name, descending=True, nulls_first=nulls_first)


def columns(keys) -> list[Column]:
    return [k.column() if isinstance(k, Key) else k for k in keys]
