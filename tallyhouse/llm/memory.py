"""Utilities for reducing the memory footprint of long-lived Python processes."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return freed memory to the operating system. Arrow and glibc otherwise retain it until the process exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
