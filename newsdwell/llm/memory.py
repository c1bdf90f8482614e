"""Release memory freed by a task back to the operating system.

Spark reuses Python workers across tasks, and their allocators retain freed memory. Without an explicit
release, every worker on an executor, even an idle one, stays at the peak memory usage of its largest task.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from functools import wraps
from typing import Any

import pyarrow as pa


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing(function: Callable[..., Any]) -> Callable[..., Any]:
    """Wrap a task function to release unused worker memory after it returns."""

    @wraps(function)
    def wrapper(*args: Any) -> Any:
        result = function(*args)
        release_memory()
        return result

    return wrapper
