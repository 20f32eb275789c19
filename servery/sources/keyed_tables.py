"""Stored tables with one current row per key, kept current by batches of changes.

Every batch is kept in a log, in a folder of its own, so storing a batch again
replaces it and a job that was cut off can simply run again. The table itself
is partitioned by ranges of the key. A merge works out only the ranges that its
batch touches, from the log, and writes one file for each; all others stay as
they are, and reading the table takes no longer however many batches came in.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servery.sources.sinks import checkpoint_root, read_or_empty, write_table

RANGE = "key_range"


@dataclass(frozen=True)
class KeyedTable:
    """Where a table and its log are stored, and how the current row of a key is chosen.

    `current` maps rows to one row per `key`; its choice must not depend on
    the order of the rows. `width` is the number of keys in a range.
    """

    path: str
    log: str
    schema: T.StructType
    key: str
    current: Callable[[DataFrame], DataFrame]
    width: int = 1_000_000
    # Up to so many ranges are named in the filter on the log, which then skips all other folders.
    named_ranges: int = 1_000

    def _ranged(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, F.floor(F.col(self.key) / self.width).cast("bigint").alias(RANGE))

    def _stored(self, spark: SparkSession, path: str, *more: str) -> DataFrame:
        return read_or_empty(spark, path, T.StructType(
            [*self.schema.fields, *[T.StructField(c, T.StringType()) for c in more], T.StructField(RANGE, T.LongType())]))

    def _in_ranges(self, rows: DataFrame, ranges: DataFrame) -> DataFrame:
        named = [r[0] for r in ranges.limit(self.named_ranges + 1).collect()]
        if len(named) <= self.named_ranges:
            return rows.where(F.col(RANGE).isin(named))
        return rows.join(ranges, RANGE, "left_semi")

    def _write(self, rows: DataFrame) -> None:
        write_table(rows.repartition(RANGE), self.path, partition_by=[RANGE])

    def merge(self, rows: DataFrame, batch: str) -> None:
        """Take over a batch of rows, replacing an earlier batch of the same name.

        Ranges of the earlier batch are worked out again too, so corrected and
        withdrawn rows leave nothing behind.
        """
        spark = rows.sparkSession
        checkpoint_root(spark)
        ranges_of_batch = lambda: self._stored(spark, self.log, "batch").where(F.col("batch") == batch).select(RANGE).distinct()
        before = ranges_of_batch().checkpoint()
        write_table(self._ranged(rows).repartition(RANGE), f"{self.log}/batch={batch}", partition_by=[RANGE], keep_others=False)
        touched = before.union(ranges_of_batch()).distinct().checkpoint()
        current = self._ranged(self.current(self._in_ranges(self._stored(spark, self.log, "batch"), touched)))
        # Ranges left without any row keep one without a key, which replaces their old rows.
        emptied = before.join(current, RANGE, "left_anti").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema], RANGE)
        self._write(current.unionByName(emptied))

    def rebuild(self, spark: SparkSession) -> None:
        """Work out the whole table from the log again."""
        self._write(self._ranged(self.current(self._stored(spark, self.log, "batch"))))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows, one per key; none if nothing was stored yet."""
        return self._stored(spark, self.path).where(F.col(self.key).isNotNull()).select(*self.schema.names)
