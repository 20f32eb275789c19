"""Removing lines that many documents repeat, such as menus and notices.

Every line is reduced to a hash; the hashes are range-partitioned and sorted
by document, and one pass over the sorted rows tells the document that keeps
a line from those that repeat it. What comes back per document is a bitmap of the
lines to drop, not text.

A very common line is dealt out by document over several ranges. Each range
can already decide all but its first few documents; only those few meet
again, so no task ever holds all the places of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servery.llm.text import SPACE, ascii_lower
from servery.sources.tables import table_path

WORD_BITS = 64


def text_lines(text: Column) -> Column:
    """The text split at newlines; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                         min_docs: int = 3, spread: int = 32) -> DataFrame:
    """(id, digest, dropped) for each document that loses lines.

    `dropped` maps a word number to 64 bits; bit b of word w stands for line
    64 * w + b, and words without a dropped line are left out. `digest` is the
    xxhash64 of the text, so rows that repeat an id with another text keep
    bitmaps of their own.

    Lines count as equal when they agree after trimming ASCII white space and
    lower-casing A-Z. Those of at least `min_chars` characters found in at
    least `min_docs` documents are dropped everywhere but in the largest id.
    Rows with a null id are neither counted nor changed.
    """
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                     F.posexplode(text_lines(F.col(text_col))).alias("line", "words"))
             .withColumn("words", F.btrim("words", F.lit(SPACE)))
             .where(F.length("words") >= min_chars)
             .withColumn("words", ascii_lower(F.col("words"))))
    # 96 bits tell apart the distinct lines of any corpus that fits on disk.
    hashed = lines.select("id", "digest", "line", F.xxhash64("words").alias("key"), F.hash("words").alias("check"),
                          F.pmod(F.xxhash64("id"), F.lit(spread)).cast("tinyint").alias("part"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    within = Window.partitionBy("key", "check", "part").orderBy(F.col("id").desc())
    ranked = (hashed.repartitionByRange(parts, "key", "check", "part")
              .withColumn("rank", F.dense_rank().over(within)))
    # min_docs larger ids in its own part are enough to drop a line.
    sure = F.col("rank") > min_docs
    across = Window.partitionBy("key", "check")
    places = (ranked.withColumn("part", F.when(sure, F.col("part")))
              .withColumn("place", F.when(sure, F.lit(min_docs + 1)).otherwise(F.lit(0))))
    open_rows = (places.where("place = 0")
                 .withColumn("place", F.dense_rank().over(across.orderBy(F.col("id").desc())))
                 .withColumn("documents", F.max("place").over(across))
                 .where((F.col("place") > 1) & (F.col("documents") >= min_docs)))
    dropped = places.where("place > 0").select("id", "digest", "line").union(open_rows.select("id", "digest", "line"))
    word = F.floor(F.col("line") / WORD_BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, line % {WORD_BITS})")
    return (dropped.groupBy("id", "digest", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("id", "digest").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
            .withColumnRenamed("id", id_col))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """`docs` with repeated lines taken out of the text, and the columns n_lines and n_dropped.

    Columns of these two names are replaced; a document whose lines all go has
    an empty text. See dropped_line_bitmaps for the rules.
    """
    bitmaps = dropped_line_bitmaps(docs, id_col, text_col, **rules).select(
        F.col(id_col).alias("_id"), F.col("digest").alias("_digest"), F.col("dropped").alias("_dropped"))
    joined = docs.join(bitmaps, (docs[id_col] == F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_digest")), "left")
    lines = text_lines(F.col(text_col))

    def stays(_, i):
        bits = F.coalesce(F.try_element_at("_dropped", F.floor(i / WORD_BITS).cast("int")), F.lit(0).cast("long"))
        return F.getbit(bits, i % WORD_BITS) == 0

    counted = F.aggregate(F.map_values("_dropped"), F.lit(0), lambda total, bits: total + F.bit_count(bits))
    kept = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    return (joined.withColumns({"n_lines": F.size(lines).cast("long"),
                                "n_dropped": F.coalesce(counted, F.lit(0)).cast("long"), text_col: kept})
            .drop("_id", "_digest", "_dropped"))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of `documents` before and after removing repeated ones, with a digest of what stays."""
    docs = drop_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
