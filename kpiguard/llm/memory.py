"""Keep an executor's idle Python workers small.

Spark keeps workers for later tasks, and their allocators keep what a task has freed. An
executor's workers share its memory, so each gives freed memory back to the system.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

_TRIM = getattr(ctypes.pythonapi, "malloc_trim", None)  # only the GNU C library has it


def give_back() -> None:
    """Return freed memory of Arrow and of malloc, which numpy's arrays come from, to the system."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def tidy_batches(work: Callable) -> Callable:
    """A function for mapInArrow that gives back memory at the end of its task.

    Whoever reads the results holds on to one until the next one comes, so an empty one follows the last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for found in work(batches):
            schema = found.schema
            yield found
            del found
        if schema is not None:
            yield pa.RecordBatch.from_pylist([], schema=schema)
        give_back()

    return run


def tidy_group(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """A function for applyInArrow that gives back memory after each group."""

    def run(table: pa.Table) -> pa.Table:
        found = work(table)
        give_back()
        return found

    return run
