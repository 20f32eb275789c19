"""Where jobs store their results, and how.

Output tables are Parquet folders under one root. The root is an argument of
every writer; the `output_root` helper derives a default from the session's
warehouse directory, which on a cluster points at shared storage.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def output_root(spark: SparkSession) -> str:
    """Default folder for stored tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    Uses `spark.checkpoint.dir` when the session names one; otherwise a
    `_checkpoints` folder under the warehouse directory, which is registered
    as the checkpoint directory so `DataFrame.checkpoint()` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    root = f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def source_key(tables_dir: str) -> str:
    """Short stable name for an input folder, so stores of different inputs stay apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def staging_root(spark: SparkSession, tables_dir: str) -> str:
    """Default folder for tables and reports made from one input folder; those of others stay as they are."""
    return f"{output_root(spark)}/staged-{source_key(tables_dir)}"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at `path`."""
    try:
        spark.read.schema("x int").parquet(path)
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return False
        raise


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, keep_others: bool = True) -> None:
    """Store `df` at `path`, replacing it.

    With `partition_by`, only the partitions present in `df` are replaced
    (dynamic partition overwrite), so rebuilding one year keeps the others;
    without `keep_others` the whole table is replaced all the same.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    writer.save(path)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored table at `path` read with `schema`, or an empty frame if nothing is stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
