"""Courier ratings: a typed ratings table with one current rating per order.

Ratings arrive in batches, repeat, and are revised later. Per order, the row
with the latest rating date wins, ties going to the larger rating and then
the larger comment, NULL lowest. The winner is a grouped maximum over
(rating_date, rating, comment), which does not depend on arrival order, so
loading batches in any order, or again, gives the same table.

The table and the log of all batches are a `KeyedTable`: a load rewrites only
the order-id ranges that its rows fall in. Ratings are mostly for recent
orders, so these are few however large the table has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.sources.keyed_tables import KeyedTable
from servery.sources.sinks import output_root, source_key, write_table
from servery.sources.tables import SCHEMAS, Tables

RATING_COLUMNS = ["order_id", "rating", "comment", "rating_date"]
MAX_COMMENT_CHARS = 160
# Orders per partition of the ratings table.
ORDER_RANGE_WIDTH = 1_000_000


def typed_rating_rows(raw: DataFrame) -> DataFrame:
    """Ratings in the declared types, with a `quarantine_reason` for rows that break them.

    The 1-5 range is not enforced: out-of-range and NULL ratings load as they are.
    """
    typed = raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("rating").cast("int").alias("rating"),
        F.col("comment").cast("string").alias("comment"),
        F.col("rating_date").cast("timestamp_ntz").alias("rating_date"),
    )
    return typed.withColumn(
        "quarantine_reason",
        F.when(F.char_length("comment") > MAX_COMMENT_CHARS,
               F.lit(f"comment longer than {MAX_COMMENT_CHARS} characters")),
    )


def current_ratings(rows: DataFrame) -> DataFrame:
    """One row per order: the latest rating, ties to the larger rating, then comment (NULL lowest)."""
    best = rows.groupBy("order_id").agg(F.max(F.struct("rating_date", "rating", "comment")).alias("_r"))
    return best.select("order_id", "_r.rating", "_r.comment", "_r.rating_date")


def loadable_ratings(raw: DataFrame) -> DataFrame:
    """The rows a load keeps (quarantined rows removed), in the declared types."""
    return typed_rating_rows(raw).where(F.col("quarantine_reason").isNull()).select(*RATING_COLUMNS)


def ratings_table(table_dir: str, range_width: int = ORDER_RANGE_WIDTH) -> KeyedTable:
    return KeyedTable(f"{table_dir}/runner_ratings", f"{table_dir}/rating_log", SCHEMAS["runner_ratings"], "order_id",
                      current_ratings, range_width)


def load_runner_ratings(raw: DataFrame, table_dir: str, batch_id: str,
                        range_width: int = ORDER_RANGE_WIDTH) -> DataFrame:
    """Load one batch of ratings into the ratings table under `table_dir` and read it back.

    An earlier load of the same batch is replaced, also its rows in
    `rating_quarantine/batch=<id>`.
    """
    rows = typed_rating_rows(raw)
    write_table(rows.where(F.col("quarantine_reason").isNotNull()), f"{table_dir}/rating_quarantine/batch={batch_id}")
    ratings_table(table_dir, range_width).merge(loadable_ratings(raw), batch_id)
    return stored_ratings(raw.sparkSession, table_dir)


def stored_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current ratings under `table_dir`, one per order."""
    return ratings_table(table_dir).read(spark)


def ratings_dir(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Where the ratings table of one input folder is kept."""
    return f"{out_dir or output_root(spark)}/ratings-{source_key(tables_dir)}"


def run_load_runner_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = Tables(spark, tables_dir).runner_ratings
    return load_runner_ratings(raw, ratings_dir(spark, tables_dir, out_dir), batch_id="runner_ratings")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

CURRENT_RATINGS_CTE = f"""
(SELECT order_id, rating, comment, rating_date FROM (
   SELECT *, row_number() OVER (PARTITION BY order_id
                                ORDER BY rating_date DESC, rating DESC NULLS LAST, comment DESC NULLS LAST) AS rn
   FROM runner_ratings WHERE comment IS NULL OR length(comment) <= {MAX_COMMENT_CHARS}) WHERE rn = 1)
"""

LOAD_RUNNER_RATINGS_SQL = f"SELECT * FROM {CURRENT_RATINGS_CTE}"

# The declared ratings schema, for readers of the stored table.
RATINGS_SCHEMA = SCHEMAS["runner_ratings"]
