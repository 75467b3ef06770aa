"""What Python workers still hold when their task has ended."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from kpiguard.llm.memory import give_back, tidy_batches, tidy_group


def resident_mb() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_freed_memory_goes_back_to_the_system():
    """Small arrays lie in a heap that shrinks only from its end, where one of them stays."""
    kept = []

    def work(data):
        arrays = [np.ones(12_000) for _ in range(1000)]
        kept.append(np.ones(12_000))
        assert resident_mb() > before + 60
        return data if arrays else None

    batch = pa.RecordBatch.from_pydict({"n": [1]})
    give_back()  # what earlier work has freed would be used again
    before = resident_mb()
    assert [b for b in tidy_batches(lambda batches: map(work, batches))(iter([batch])) if b.num_rows] == [batch]
    assert resident_mb() < before + 30
    assert tidy_group(work)(batch) == batch
    assert resident_mb() < before + 30


def test_the_last_result_is_gone_when_a_task_ends():
    def work(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": np.ones(12_000_000)})

    give_back()
    before, rows = resident_mb(), 0
    for batch in tidy_batches(work)(iter([None, None])):
        rows += batch.num_rows
    assert rows == 24_000_000 and batch.num_rows == 0
    assert resident_mb() < before + 30
