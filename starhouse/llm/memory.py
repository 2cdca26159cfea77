"""One large lookup table per Python worker.

Workers are reused from stage to stage. A table that speeds up one stage would
still take memory in the next, so a new one replaces it.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_held: dict[str, Any] = {}


def hold(key: str, build: Callable[[], Any]) -> Any:
    """The table of this name; if another one is held, it is released first."""
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def let_go() -> None:
    """Release the table and give freed memory back to the system, at the end of a task."""
    _held.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
