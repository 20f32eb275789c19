"""Toxicity of documents by a weighted grammar over clauses.

A word alone is weak evidence: it may be negated, quoted, or aimed at no one.
Words are first reduced to a few classes. Small transducers then rewrite the
classes of a clause one after the other: one marks what is negated, one what
is reported speech, one what is aimed at a target. They are composed into a
single machine whose moves carry weights, so a clause costs one table look-up
per word. Which words insult is learned from labelled documents, as word
beginnings that toxic ones hold far more often than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.llm.text import plain_words, utf8
from servery.sources.tables import table_path

# Function words of each class, in English, German, French and Spanish.
CLASSES = {
    "threat": "kill hurt destroy beat shoot töten schlagen tuer frapper matar golpear",
    "target": "you your yours he she they du dich dein ihr tu toi ton vous usted ustedes tú",
    "negation": "not never nicht nie kein keine jamais nunca jamás",
    "reported": "said says wrote quoted claimed sagte schrieb dit écrit dijo escribió",
}
CLAUSE_END = re.compile(rb"[.!?;:\n]+")

Moves = dict[tuple[int, str], tuple[int, str, float]]

# (state, class) -> (next state, class written, weight); what is not listed stays as it is, at weight 1.
NEGATION: Moves = {(0, "negation"): (1, "other", 1.0), (1, "other"): (2, "other", 1.0), (2, "other"): (0, "other", 1.0),
                   (1, "insult"): (0, "insult", 0.3), (2, "insult"): (0, "insult", 0.3),
                   (1, "threat"): (0, "other", 1.0), (2, "threat"): (0, "other", 1.0)}
REPORTED: Moves = {(0, "reported"): (1, "other", 1.0), (1, "insult"): (1, "insult", 0.5), (1, "threat"): (1, "threat", 0.5)}
TARGET: Moves = {(0, "target"): (1, "other", 1.0), (1, "insult"): (1, "insult", 1.5), (0, "threat"): (2, "other", 1.0),
                 (1, "threat"): (1, "threat", 1.0), (2, "target"): (1, "threat", 1.0)}


def compose(first: Moves, second: Moves) -> Moves:
    """One transducer that does what `second` makes of the output of `first`."""
    classes = [*CLASSES, "insult", "other"]
    numbers, todo, moves = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        a, b = pair = todo.pop()
        for read in classes:
            to_a, between, weight_a = first.get((a, read), (a, read, 1.0))
            to_b, written, weight_b = second.get((b, between), (b, between, 1.0))
            if (to_a, to_b) not in numbers:
                numbers[to_a, to_b] = len(numbers)
                todo.append((to_a, to_b))
            moves[numbers[pair], read] = numbers[to_a, to_b], written, weight_a * weight_b
    return moves


class ClauseGrammar:
    """Scores clauses; `insults` gives the weight of word beginnings."""

    def __init__(self, insults: Mapping[str, float], threat_weight: float = 3.0):
        self.moves = compose(compose(NEGATION, REPORTED), TARGET)
        self.insults, self.threat_weight = insults, threat_weight
        self.classes = {word.encode(): (name, 0.0) for name, words in CLASSES.items() for word in words.split()}
        self.known: dict[bytes, tuple[str, float]] = {}

    def word_class(self, word: bytes) -> tuple[str, float]:
        if word not in self.known:
            if len(self.known) > 1_000_000:
                self.known.clear()
            weight = max((self.insults[s] for s in beginnings(word) if s in self.insults), default=0.0)
            self.known[word] = ("insult", weight) if weight else self.classes.get(word, ("other", 0.0))
        return self.known[word]

    def clause(self, words: list[bytes]) -> float:
        classes = list(map(self.word_class, words))
        if not any(name in ("insult", "threat") for name, _ in classes):
            return 0.0
        state, total = 0, 0.0
        for name, weight in classes:
            state, written, factor = self.moves[state, name]
            total += factor * (weight if written == "insult" else self.threat_weight if written == "threat" else 0.0)
        return total

    def evidence(self, text: str | None) -> tuple[float, float, float]:
        """Sum, largest and number of the clause scores above 0."""
        scores = [s for part in CLAUSE_END.split(utf8(text)) if (s := self.clause(plain_words(part.decode("utf-8", "replace"))))]
        return sum(scores), max(scores, default=0.0), float(len(scores))


def beginnings(word: bytes) -> list[str]:
    """The word's first 3 to 6 characters, as far as it has more, and the whole word marked by a closing space."""
    text = word.decode("utf-8", "replace")
    return [text[:n] for n in range(3, 7) if len(text) > n] + [text + " "]


def learn_insults(labelled: DataFrame, min_documents: int = 5, min_odds: float = 2.0, min_evidence: float = 30.0,
                  most: int = 20_000) -> dict[str, float]:
    """Weights (log odds) of word beginnings that mark toxic texts, from rows (text, toxic).

    A beginning counts once per text. It needs `min_documents` toxic texts,
    log odds of `min_odds`, and a likelihood ratio of `min_evidence` against
    chance. The `most` weightiest are kept, which bounds what tasks hold.
    """
    @F.pandas_udf("array<string>")
    def starts(texts: pd.Series) -> pd.Series:
        return pd.Series([list({s for word in set(plain_words(t)) for s in beginnings(word)}) for t in texts])

    size = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    toxic, clean = size.toxic or 0, size.n - (size.toxic or 0)
    if not toxic or not clean:
        return {}
    counts = (labelled.select("toxic", F.explode(starts("text")).alias("start")).groupBy("start")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where(F.col("a") >= min_documents))
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    both, rate = F.col("a") + F.col("b"), toxic / (toxic + clean)
    against = F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / both / (1 - rate))).otherwise(0.0)
    ratio = 2 * (F.col("a") * F.log(F.col("a") / both / rate) + against)
    found = counts.select("start", odds.alias("odds"), ratio.alias("ratio")).where(
        (F.col("odds") >= min_odds) & (F.col("ratio") >= min_evidence))
    return {r.start: r.odds for r in found.orderBy(F.desc("ratio"), "start").limit(most).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_fit: int = 20_000) -> DataFrame:
    """`docs` with `toxicity`, the chance from 0 to 1 that a text is toxic.

    `labels` (id, toxic 0/1) name the documents to learn from; at most
    `max_fit` of them are used, picked by a hash of the id, and null labels are
    ignored. Null and empty texts get the score of a text without any
    evidence. Without labels of both kinds every score is the share of toxic
    labels, or 0. A column named `toxicity` is replaced.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_fit))
    fit = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
           .select("text", "toxic"))
    insults = learn_insults(fit)

    def evidence():
        @F.pandas_udf("array<double>")
        def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            grammar = ClauseGrammar(insults)
            for texts in batches:
                yield pd.Series([grammar.evidence(t) for t in texts])

        return weigh

    def scaled(found):
        return F.array(F.log1p(found[0]), F.log1p(found[1]), F.log1p(found[2]))

    weighed = fit.withColumn("found", evidence()("text"))
    sample = weighed.select(array_to_vector(scaled(F.col("found"))).alias("features"), F.col("toxic").cast("double").alias("label"))
    if insults:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(sample)
        weights, start = model.coefficients.tolist(), float(model.intercept)
        parts = scaled(F.col("_found"))
        total = F.lit(start) + sum((F.lit(w) * parts[i] for i, w in enumerate(weights)), F.lit(0.0))
        score = 1 / (1 + F.exp(-total))
    else:
        score = F.lit(float(fit.agg(F.avg("toxic")).first()[0] or 0.0))
    return docs.withColumn("_found", evidence()(text_col)).withColumn("toxicity", score).drop("_found")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every one of `documents`; a fifth of the ids, by CRC-32, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out)
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
