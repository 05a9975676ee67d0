"""Going through Arrow batches of long texts without a second copy of a whole batch."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows that are turned into Python objects at a time.
PART_ROWS = 256


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``rows`` at a time; each part is a view of its batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
