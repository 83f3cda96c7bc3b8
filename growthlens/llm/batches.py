"""Arrow batches cut so that a task works on a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 8_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, at most `limit` bytes of text or one row at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
