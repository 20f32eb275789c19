"""From raw documents to an ordered training corpus, in five stages.

Each stage takes the documents its predecessor kept and returns those it
keeps, with the same columns; the last adds their place in the mixture.
`run` stores every stage's result, so a later stage restarts from files
rather than from the beginning.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.llm.decontamination import decontaminate
from servery.llm.line_dedup import drop_repeated_lines
from servery.llm.mixing import mix_sources
from servery.llm.near_duplicates import without_near_duplicates
from servery.llm.quality_model import score_quality
from servery.sources.sinks import checkpoint_root
from servery.sources.tables import table_path


def sized(docs: DataFrame) -> DataFrame:
    """`docs` with n_chars as their text now has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return score_quality(docs).where("quality >= 0.5").select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that many documents repeat, and documents of nothing else."""
    left = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return sized(left.select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages of the evaluation benchmark."""
    return sized(decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their position in the mixture of sources."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", distinct_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; each stage's result is stored in the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
