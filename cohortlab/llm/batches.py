"""Walking Arrow batches in slices of bounded text size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``most`` bytes of text.

    A text longer than that is a slice of its own; no text is cut.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    """A batch of the given schema from Python lists or numpy arrays."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)],
        schema=schema,
    )


def optional(kind: pa.DataType) -> pa.DataType:
    """The type with all its parts nullable, as Spark declares the columns that a function returns."""
    if pa.types.is_struct(kind):
        return pa.struct([pa.field(part.name, optional(part.type)) for part in kind])
    if pa.types.is_list(kind):
        return pa.list_(optional(kind.value_type))
    if pa.types.is_map(kind):
        return pa.map_(kind.key_type, optional(kind.item_type))
    return kind
