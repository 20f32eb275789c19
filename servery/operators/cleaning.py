"""Operators that turn hand-typed tables into typed, addressable rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servery.functions.text import split_tokens
from servery.sources.sinks import checkpoint_root


def clean_columns(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Apply per-column cleaning expressions in one projection.

    `rules` maps an output column name to the expression that computes it;
    all rules see the input columns, so they can be written independently.
    """
    return df.withColumns(dict(rules))


def explode_list(
    df: DataFrame,
    list_col: str,
    out_col: str,
    keep: Sequence[str],
    sep: str = ",",
) -> DataFrame:
    """One row per separated token of `list_col`, trimmed, beside the `keep` columns.

    An empty list gives one `''` row and repeated tokens give repeated rows.
    A NULL list gives no row.
    """
    return df.select(*keep, F.explode(split_tokens(F.col(list_col), sep)).alias(out_col))


def with_row_id(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "record_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..N in the order of `order_by`, with no gaps or repeats.

    The numbering is a function of the data alone: rows are ordered by
    `order_by`, and rows equal on all of those columns are interchangeable,
    so a rerun produces the same table whatever the partitioning.

    It runs without a single-task global sort: the rows are range-partitioned
    on the order, sorted within each partition, and each row's position in
    its partition is added to the number of rows in earlier partitions. Only
    the per-partition counts (one row per partition) are brought together and
    broadcast back; that table has one row per range, a size fixed by the
    partition count rather than by the data.
    """
    spark = df.sparkSession
    if num_partitions is None:
        # At least as many ranges as the input has splits, so each range is
        # about one input split in size whatever the data volume. Asking an
        # RDD for its partition count plans the scan but runs no job.
        num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    placed = (
        df.repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + position, so the
        # low 33 bits are the row's position within its sorted partition.
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )
    # Range borders come from a sample, so a second run of the shuffle may cut
    # elsewhere. The placed rows are stored once and both uses read that copy.
    checkpoint_root(spark)
    placed = placed.checkpoint()
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )
