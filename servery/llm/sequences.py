"""Rows of one key in their order, read as a stream.

A conversation or a list of ids can be longer than memory. Here all rows of a
key come to one task, sorted by Spark, and are read batch by batch, so a task
holds one batch and a few values per key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_order(rows: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """`rows` with those of a key next to each other in one partition, sorted by `order`."""
    return rows.repartition(key).sortWithinPartitions(F.col(key), *order)


def turn_order(turn: str = "turn", role: str = "role", digest: str = "digest") -> list[Column]:
    """The order of turns: by number, null first; turns of one number by role, then by a digest of their text."""
    return [F.col(c).asc_nulls_first() for c in (turn, role, digest)]


def text_digest(text: Column | str) -> Column:
    """16 bytes that stand for a text; null for null."""
    return F.unhex(F.md5(F.encode(text, "UTF-8")))


def ordered_digests(rows: DataFrame, key: str, pieces: dict[str, str], sums: tuple[str, ...] = ()) -> DataFrame:
    """Per key, the sum of each column of `sums` and one lower-case SHA-256 per column of `pieces`.

    A digest is that of a column's texts, one after another; `pieces` maps the
    columns to what stands between two of their texts. Null texts are skipped,
    also the separator. `rows` must come from `in_order`, with nothing but
    narrow steps since.
    """
    names = [key, *sums, *pieces]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, totals, running, begun = None, None, None, None
        for batch in batches:
            key_type = batch.schema.field(key).type
            numbers = [batch.column(name).to_pylist() for name in sums]
            texts = [batch.column(name).to_pylist() for name in pieces]
            at, finished = 0, []
            for value, group in groupby(batch.column(key).to_pylist()):
                end = at + sum(1 for _ in group)
                if running is None or value != current:
                    if running is not None:
                        finished.append((current, *totals, *(h.hexdigest() for h in running)))
                    current, totals = value, [0] * len(sums)
                    running, begun = [hashlib.sha256() for _ in pieces], [False] * len(pieces)
                for i, column in enumerate(numbers):
                    totals[i] += sum(column[at:end])
                for i, separator in enumerate(pieces.values()):
                    found = [t for t in texts[i][at:end] if t is not None]
                    if found:
                        running[i].update(((separator if begun[i] else "") + separator.join(found)).encode())
                        begun[i] = True
                at = end
            yield table(finished, key_type)
        if running is not None:
            yield table([(current, *totals, *(h.hexdigest() for h in running))], key_type)

    def table(found: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        types = [key_type, *[pa.int64()] * len(sums), *[pa.string()] * len(pieces)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    kinds = [rows.schema[key].dataType.simpleString(), *["bigint"] * len(sums), *["string"] * len(pieces)]
    return rows.select(*names).mapInArrow(digest, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))
