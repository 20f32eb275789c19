"""Finding and removing passages of evaluation benchmarks in training text.

The benchmark's word windows become a sorted table of hashes, broadcast to
the executors; every document's windows are looked up in it and hits are
confirmed word by word. A benchmark too large for one broadcast is cut into
blocks, and the documents are scanned once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.llm.text import PLAIN_WORD, WordHashes, plain_words, shingle_hashes, utf8
from servery.sources.sinks import checkpoint_root
from servery.sources.tables import table_path

FOUND = "words long, hit_words long, spans array<int>, items array<string>"


class ItemWindows:
    """Word windows of benchmark items; an item shorter than a window is one window."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        hashes = WordHashes()
        texts = [plain_words(text) for _, text in items]
        self.names = [name for name, _ in items]
        self.words = hashes.of((w for words in texts for w in words), sum(map(len, texts)))
        self.by_length = {}
        begin, starts, lengths, owners = 0, [], [], []
        for owner, words in enumerate(texts):
            length = min(size, len(words))
            if length:
                count = len(words) - length + 1
                starts.append(np.arange(begin, begin + count))
                lengths.append(np.full(count, length))
                owners.append(np.full(count, owner))
            begin += len(words)
        if not starts:
            return
        starts, lengths, owners = map(np.concatenate, (starts, lengths, owners))
        for length in np.unique(lengths):
            at, owner = starts[lengths == length], owners[lengths == length]
            keys = shingle_hashes(self.words, int(length))[at]
            order = np.argsort(keys, kind="stable")
            self.by_length[int(length)] = keys[order], at[order], owner[order]

    def search(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of the document that equal a window, and the names of the items they belong to."""
        spans, names = [], set()
        for length, (keys, at, owner) in self.by_length.items():
            windows = shingle_hashes(words, length)
            first = np.searchsorted(keys, windows)
            for i in np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == windows):
                k = first[i]
                while k < len(keys) and keys[k] == windows[i]:
                    if np.array_equal(self.words[at[k]:at[k] + length], words[i:i + length]):
                        spans.append((int(i), int(i) + length))
                        names.add(self.names[owner[k]])
                    k += 1
        return spans, names


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Flat list start, stop, start, stop ... of the union of word ranges."""
    out: list[int] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], stop)
        else:
            out += [start, stop]
    return out


def window_scan(windows):
    """Scan texts for the windows of the broadcast `windows`, adding to what earlier blocks found."""
    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        hashes, table = WordHashes(), windows.value
        for texts, spans, items in batches:
            out = []
            for text, old, known in zip(texts, spans, items, strict=True):
                words = plain_words(text)
                new, names = table.search(hashes.of(words, len(words)))
                flat = merged(new + list(zip(old[::2], old[1::2], strict=True)))
                out.append((len(words), sum(flat[1::2]) - sum(flat[::2]), flat, sorted(names.union(known))))
            yield pd.DataFrame(out, columns=["words", "hit_words", "spans", "items"])

    return scan


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                            size: int = 10, block_bytes: int = 32_000_000) -> DataFrame:
    """`docs` with a column `found`: words, hit_words, spans and items of each text.

    A hit word lies inside any run of `size` words that a benchmark item also
    has; items shorter than that count as one run, items without words or with
    a null id are ignored. `spans` holds the hit word ranges (start, stop, ...)
    and `items` the sorted ids, as text. A null or empty text has no words. Each row is
    judged alone, so repeated rows repeat their result. A column named `found`
    is replaced.

    One broadcast holds about `block_bytes` of benchmark text; more is read in
    further passes over the documents, each stored before the next.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text").alias("words")).dropna()
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    nothing = F.struct(F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    out = docs.withColumn("found", nothing)
    for b in range(blocks):
        if b:
            checkpoint_root(spark)
            out = out.checkpoint()
        held = [tuple(r) for r in items.where(block == b).collect()]
        scan = window_scan(spark.sparkContext.broadcast(ItemWindows(held, size))).asNondeterministic()
        out = out.withColumn("found", scan(F.col(text_col), F.col("found.spans"), F.col("found.items")))
    return out


def without_spans(text: str | None, flat: np.ndarray) -> str | None:
    """The text without the characters of its word ranges; white space beside a cut becomes one space."""
    if text is None or not len(flat):
        return text
    raw = utf8(text)
    places = [m.span() for m in PLAIN_WORD.finditer(raw)]
    kept, at = [], 0
    for start, stop in zip(flat[::2], flat[1::2], strict=True):
        kept.append(raw[at:places[start][0]].rstrip())
        at = places[stop - 1][1]
    kept.append(raw[at:].lstrip(b" .,;:!?"))
    return b" ".join(p for p in kept if p).decode("utf-8", "surrogatepass")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", max_share: float = 0.5,
                  **rules) -> DataFrame:
    """`docs` without benchmark passages.

    A document with more than `max_share` of its words in benchmark passages
    goes as a whole; others lose just the passages. The columns stay the same.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(map(without_spans, texts, spans), dtype=object)

    found = find_benchmark_passages(docs, benchmark, text_col, **rules)
    return (found.where(F.col("found.hit_words") <= max_share * F.col("found.words"))
            .withColumn(text_col, F.when(F.col("found.hit_words") == 0, F.col(text_col))
                        .otherwise(cut(text_col, "found.spans")))
            .drop("found").select(*docs.columns))


def run_benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of `documents` repeats passages of `benchmark`, and of which items."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select("doc_id", F.col("found.words").alias("n_words"), F.col("found.hit_words").alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.hit_words") > 0).alias("contaminated"))
