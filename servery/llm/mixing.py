"""Interleaving sources so that every stretch of the result holds their target shares.

Documents of a source are packed into blocks. Block k of a source with weight
w may not start before floor(k / w) and must be placed by ceil((k + 1) / w),
counted in blocks; of all blocks that may start, the one with the earliest
deadline comes next. At any point each source is then less than one block away
from its share. When a source runs out, the others go on in proportion.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servery.sources.tables import table_path


def fair_order(blocks: Mapping[str, int], weights: Mapping[str, Fraction]) -> list[tuple[str, int, int]]:
    """(source, block, phase) in the order to be read; a new phase starts when a source has no block left.

    Sources of weight 0 wait until all others have run out, then share equally.
    """
    left, done, order, phase = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0), [], 0
    while left:
        weighted = {s: weights[s] for s in left if weights[s]} or dict.fromkeys(left, Fraction(1))
        total = sum(weighted.values())
        share = {s: weight / total for s, weight in weighted.items()}
        waiting = [(0, s, 0) for s in sorted(share)]
        ready: list[tuple[int, str, int]] = []
        slot, ended = 0, False
        while not ended:
            while waiting and waiting[0][0] <= slot:
                _, s, k = heapq.heappop(waiting)
                heapq.heappush(ready, (-int(-(k + 1) // share[s]), s, k))
            _, s, k = heapq.heappop(ready)
            order.append((s, done[s], phase))
            done[s] += 1
            left[s] -= 1
            slot += 1
            ended = not left[s]
            heapq.heappush(waiting, (int((k + 1) // share[s]), s, k + 1))
        left = {s: n for s, n in left.items() if n}
        phase += 1
    return order


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", evenness: float = 0.3, max_blocks: int = 20_000,
                min_block: int = 16) -> DataFrame:
    """`docs` with `position`, `block` and `phase`: where each document comes in the mixture.

    `weights` gives the target share of each source in documents; sources
    without one take part with the smallest weight above 0. Without `weights`
    they are the sources' sizes to the power 1 - `evenness`, which raises small
    ones. Every row is placed exactly once; a source of weight 0 comes after all
    others. In phase 0 all weighted sources take part, so its documents hold the
    target shares; each later phase lacks a source that has run out.

    Positions are 0, 1, 2 ... without gaps. The order inside a source is by a
    hash of the id, ties by the id; repeated rows get positions of their own.
    A null source is a source like any other. Columns with the new names are
    replaced.

    The driver orders blocks, not documents: their size grows with the corpus,
    so there are about `max_blocks` at most, plus one for each source.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    sized = {r.source: r["count"] for r in docs.groupBy(source.alias("source")).count().collect()}
    total = sum(sized.values())
    if weights:
        if min(weights.values()) < 0:
            raise ValueError("weights are 0 or more")
        least = min((w for w in weights.values() if w), default=1)
        target = {s: Fraction(weights.get(s[1:], least)) for s in sized}
    else:
        target = {s: Fraction(n ** (1 - evenness)).limit_denominator(1000) for s, n in sized.items()}
    size = max(min_block, -(-total // max_blocks))
    order = fair_order({s: -(-n // size) for s, n in sized.items()}, target)
    rows, at = [], 0
    for block, (s, k, phase) in enumerate(order):
        rows.append((s, k, block, phase, at))
        at += min(size, sized[s] - k * size)
    plan = docs.sparkSession.createDataFrame(rows, "_source string, _k long, block long, phase int, _at long")

    # Each source is cut by hash into parts small enough to sort, whose sizes give every part its first rank.
    key, parts = F.xxhash64(id_col), max(1, -(-total // 50_000))
    part = F.floor((F.shiftright(key, 32) + 2 ** 31) * parts / 2 ** 32)
    keyed = docs.drop("position", "block", "phase").withColumns({"_source": source, "_key": key, "_part": part})
    before = (keyed.groupBy("_source", "_part").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy("_source").orderBy("_part")) - F.col("_n")))
    rank = F.row_number().over(Window.partitionBy("_source", "_part").orderBy("_key", id_col)) - 1
    ranked = (keyed.withColumn("_rank", rank).join(before.drop("_n"), ["_source", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before"))
              .withColumn("_k", F.floor(F.col("_rank") / size)))
    return (ranked.join(F.broadcast(plan), ["_source", "_k"])
            .withColumn("position", F.col("_at") + F.col("_rank") % size)
            .drop("_source", "_key", "_part", "_rank", "_before", "_k", "_at"))


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every one of `documents` in a mixture that raises small sources."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source")
    return mix_sources(docs)
