"""Arrow batches of long texts, read and answered a few rows at a time.

Spark hands a Python worker thousands of rows at once. Turned into Python
objects all together, long texts would take their memory twice, and nested
values many times over.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

PART_ROWS = 500


def parts(batches: Iterable[pa.Array | tuple[pa.Array, ...]], rows: int = PART_ROWS) -> Iterator[list[list]]:
    """The columns of each batch as lists of Python values, at most `rows` at a time."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for k in range(0, len(columns[0]), rows):
            yield [column.slice(k, rows).to_pylist() for column in columns]


def struct_rows(rows: Sequence[tuple], kind: pa.StructType) -> pa.StructArray:
    """One struct of type `kind` per tuple of `rows`, of which there is at least one."""
    columns = zip(*rows, strict=True)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))
