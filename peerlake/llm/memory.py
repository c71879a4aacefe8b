"""Reduce the memory use of Python workers, which outlive tasks and run outside the executor heap."""

import ctypes
import sys

import pyarrow as pa


def release_free_memory() -> None:
    """Release freed memory to the OS instead of letting the allocators retain it for reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
