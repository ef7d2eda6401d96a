"""Workers don't keep the memory of arrays that their last task has dropped."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa

from merchlens.llm.words import SLICE_BYTES, slices


def _held_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 2**20


def test_freed_arrays_go_back_to_the_system_after_the_last_slice():
    batch = pa.record_batch({"text": ["x" * SLICE_BYTES] * 3})
    arrays = [np.ones(4000) for _ in range(6000)]
    full, last = _held_mb(), arrays[-1]
    del arrays
    assert sum(part.num_rows for part in slices(iter([batch]), "text")) == 3
    assert full - _held_mb() > 120 and last.sum() == 4000
