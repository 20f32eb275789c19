"""A quality classifier that needs no labels.

Several rough labellers look at each text and say good, bad or nothing. How
far each can be trusted is not known beforehand: expectation-maximisation
estimates it from how they agree over the whole corpus, and gives every
document a probability of being good. A linear scorer over hashed word shapes
learns these probabilities and then judges all documents, also those on which
the labellers are silent or split.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.llm.batches import parts, struct_rows
from servery.llm.text import utf8
from servery.sources.sinks import checkpoint_root
from servery.sources.tables import table_path

SYMBOLS, CAPITALS = b"#*$%&|<>{}\\^~=", bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
# Two marks in a row, or a mark standing alone.
STRAY_MARKS = re.compile(rb"[!-/:-@\[-`{-~]{2,}|(?<!\S)[!-/:-@\[-`{-~](?!\S)")
REPEATED = 0  # feature of a word that equals the one before
# Byte table of outlines: one sign for capitals, one for other letters and one for digits.
OUTLINE = bytes(65 if 65 <= b <= 90 else 97 if b >= 128 or 97 <= b <= 122 else 48 if 48 <= b <= 57 else b for b in range(256))
RUNS = re.compile(rb"([Aa0])\1+")

# Per labeller, the value from which a text looks bad and the one up to which it looks good.
LIMITS = {
    "symbols": (0.05, 0.01),         # share of characters
    "marks": (0.20, 0.05),           # stray punctuation per word
    "capitals": (0.30, 0.12),        # share of letters
    "stutter": (0.10, 0.02),         # share of words equal to the one before
    "exclamations": (0.20, 0.05),    # per word
    "sameness": (0.85, 0.60),        # share of words seen before in the text
    "brevity": (0.25, 0.05),         # 1 / words
}


def text_signs(words: list[bytes], raw: bytes) -> list[float]:
    """The measure of each labeller in LIMITS, in order."""
    n, chars = len(words), sum(map(len, words))
    count = lambda of: len(raw) - len(raw.translate(None, of))
    stutter = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [count(SYMBOLS) / chars, len(STRAY_MARKS.findall(raw)) / n, count(CAPITALS) / max(1, count(LETTERS)),
            stutter / n, raw.count(b"!") / n, 1 - len(set(words)) / n, 1 / n]


def votes(text: str | None) -> list[int]:
    """1 for good, -1 for bad, 0 for no opinion, by each labeller; a text without words is bad to all."""
    raw = utf8(text)
    words = raw.split()
    if not words:
        return [-1] * len(LIMITS)
    return [-1 if x >= bad else 1 if x <= good else 0
            for x, (bad, good) in zip(text_signs(words, raw), LIMITS.values(), strict=True)]


def label_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Chance of being good for each vote pattern, from how often the patterns occur.

    Labellers are taken to err independently given the truth. A vote of bad
    needs a clear defect, so texts with any start as bad; the rounds alternate between how often each labeller casts each
    vote on good and on bad texts, and what that makes of each pattern.
    """
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2)
    for _ in range(rounds):
        logs = []
        for weight in (counts * (1 - good), counts * good):
            seen = np.einsum("p,plv->lv", weight, cast) + 1.0
            rates = np.log(seen / seen.sum(axis=1, keepdims=True))
            logs.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", cast, rates))
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            return new
        good = new
    return good


@lru_cache(10_000)
def shape_hash(outline: bytes) -> int:
    """Hash of a word's shape, in which each run of capitals, other letters or digits is one sign."""
    return xxhash.xxh3_64_intdigest(b" " + RUNS.sub(rb"\1", outline))


class WordFeatures(dict):
    """The two hashed features of a word, its shape and itself, as one number; the first words met are remembered.

    Every Python worker of an executor may hold a table, so it stays under about 10 MB.
    """

    LIMIT = 50_000

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        hashes = shape_hash(word.translate(OUTLINE)), xxhash.xxh3_64_intdigest(word)
        shape, itself = (1 + h % (self.size - 1) for h in hashes)
        code = shape * self.size + itself
        if len(self) < self.LIMIT:
            self[word] = code
        return code

    def of(self, text: str | None) -> np.ndarray:
        """Share of each feature among the words; all 0 for a text without words."""
        words = utf8(text).split()
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        found = np.bincount(codes // self.size, minlength=self.size) + np.bincount(codes % self.size, minlength=self.size)
        found[REPEATED] = np.count_nonzero(codes[1:] == codes[:-1])
        return found / max(1, len(words))


def score_quality(docs: DataFrame, text_col: str = "text", features: int = 512, max_fit: int = 10_000) -> DataFrame:
    """`docs` with `quality`, the chance from 0 to 1 that a text is good.

    The labellers vote on every document. The scorer is then fitted on about
    `max_fit` documents picked by a hash of their place in the table (all, if
    there are fewer), so repeated texts count as often as they occur, and
    applied to every row. Null and blank texts score 0. An empty table
    stays empty, and if all texts get one label, that label's chance is the
    score of all. A column named `quality` is replaced.
    """
    @F.arrow_udf("array<int>")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for (texts,) in parts(batches):
            yield pa.array(map(votes, texts), pa.list_(pa.int32()))

    text = F.col(text_col)
    seen = docs.groupBy(vote(text).alias("votes")).count().collect()  # at most 3 ** len(LIMITS) rows
    if not seen:
        return docs.withColumn("quality", F.lit(None).cast("double"))
    total = sum(r["count"] for r in seen)
    chances = label_chances(np.array([r.votes for r in seen]), np.array([r["count"] for r in seen], float))
    by_votes = {tuple(r.votes): float(c) for r, c in zip(seen, chances, strict=True)}

    example_row = pa.struct({"good": pa.float64(), "features": pa.list_(pa.float64())})

    @F.arrow_udf("good double, features array<double>")
    def example(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordFeatures(features)
        for (texts,) in parts(batches):
            yield struct_rows([(by_votes[tuple(votes(t))], table.of(t)) for t in texts], example_row)

    # A number from 0 to 2 ** 62 for each row: fine enough for a small share of any table.
    drawn = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 2)
    picked = docs.select(text).where(drawn <= min(total, max_fit) * 2 ** 62 // total)
    examples = picked.select(example.asNondeterministic()(text).alias("e")).select("e.good", array_to_vector("e.features").alias("features"))
    checkpoint_root(docs.sparkSession)
    examples = examples.checkpoint()  # the fit passes over them many times
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(
        examples.select("features", both.alias("b")).select("features", "b.label", "b.weight"))
    weights, start = model.coefficients.toArray(), float(model.intercept)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordFeatures(features)
        for (texts,) in parts(batches):
            yield pa.array([1 / (1 + np.exp(-np.clip(start + table.of(t) @ weights, -500, 500)))
                            if t and not t.isspace() else 0.0 for t in texts], pa.float64())

    return docs.withColumn("quality", score.asNondeterministic()(text))


def run_quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every one of `documents`, and whether it is good enough to keep."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return score_quality(docs).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
