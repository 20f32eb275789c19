"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word shingles is hashed once; the hash range is cut
into equal bins and the smallest hash of every bin is the signature. A bin
without a shingle borrows the value of a bin chosen by its own fixed random
sequence (optimal densification), so two sets agree in any position with a
chance equal to their similarity. Runs of positions form bands; documents
that share a band fall into one bucket.

A bucket of n documents would hold n * n / 2 pairs. Instead its members are
joined to one centre: the member that shares the most buckets with others,
which in a group of edited copies is the text they were made from. Members
that this leaves outside the centre's component are compared with every other member
in small buckets. In large ones, such as those of texts made from one template,
they meet through their rarest shingles: two similar sets must share one of
those, and texts that have only the template in common do not.
Small sketches of the sets rule out most false candidates before any text
moves; every other pair is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servery.llm.batches import parts, struct_rows
from servery.llm.components import connected_components, stored
from servery.llm.text import WordHashes, mixed, shingle_hashes, spaced_words
from servery.sources.sinks import checkpoint_root
from servery.sources.tables import table_path

SIGNATURE = "shingles long, digest string, bands array<long>, sketch binary"
SIGNATURE_ROW = pa.struct({"shingles": pa.int64(), "digest": pa.string(), "bands": pa.list_(pa.int64()), "sketch": pa.binary()})

# Node ids of eight bytes that one broadcast may hold.
BROADCAST_NODES = 1_000_000

SKETCH_BITS = 2048


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle, an empty one none."""
    found = spaced_words(text)
    if not found:
        return np.empty(0, np.uint64)
    return np.unique(shingle_hashes(hashes.of(found, len(found)), min(words, len(found))))


def parity_sketch(shingles: np.ndarray) -> bytes:
    """The size of the set, then bits that tell whether an odd number of shingles falls on each."""
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.uint64(len(shingles)).tobytes() + np.packbits(odd.astype(np.uint8)).tobytes()


class Signatures:
    """One-permutation signatures of shingle sets, cut into band keys."""

    def __init__(self, bands: int, rows: int, tries: int = 4096):
        self.bands, self.bins = bands, bands * rows
        self.edges = np.arange(self.bins, dtype=np.uint64) * np.uint64(2**64 // self.bins)
        self.probes = np.random.default_rng(1).integers(0, self.bins, (tries, self.bins))

    def of(self, shingles: np.ndarray) -> np.ndarray:
        first = np.searchsorted(shingles, self.edges)
        last = np.append(first[1:], len(shingles))
        full = first < last
        values = shingles[np.minimum(first, len(shingles) - 1)]
        empty = np.flatnonzero(~full)
        for start in range(0, len(self.probes), 64):
            if not len(empty):
                break
            hit = full[self.probes[start:start + 64][:, empty]]
            done = hit.any(axis=0)
            values[empty[done]] = values[self.probes[start + hit.argmax(axis=0)[done], empty[done]]]
            empty = empty[~done]
        values[empty] = shingles[0]
        keys = np.arange(self.bands, dtype=np.uint64)
        for column in values.reshape(self.bands, -1).T:
            keys = mixed(keys) + column
        return mixed(keys).view(np.int64)


def document_signatures(words: int, bands: int, rows: int):
    @F.arrow_udf(SIGNATURE)
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, signatures = WordHashes(), Signatures(bands, rows)
        for (texts,) in parts(batches):
            out = []
            for text in texts:
                found = shingle_set(text, words, hashes)
                out.append((len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), signatures.of(found),
                            parity_sketch(found))
                           if len(found) else (0, None, [], None))
            yield struct_rows(out, SIGNATURE_ROW)

    return sign


def possibly_similar(percent: int):
    """Whether two parity sketches allow their sets to share `percent` of the shingles.

    Sets differ in at least as many shingles as their sketches do in bits, so
    no similar pair is ever ruled out.
    """
    @F.pandas_udf("boolean")
    def possible(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint64).reshape(-1, 1 + SKETCH_BITS // 64) for side in (lefts, rights))
        differing = np.bitwise_count(a[:, 1:] ^ b[:, 1:]).sum(axis=1, dtype=np.int64)
        return pd.Series((100 + percent) * differing <= (100 - percent) * (a[:, 0] + b[:, 0]).astype(np.int64))

    return possible


def similar_texts(words: int, percent: int):
    """Whether two texts share `percent` of their shingles, on the full sets."""
    @F.arrow_udf("boolean")
    def similar(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashes, before, a = WordHashes(), None, None
        for lefts, rights in parts(pairs):
            out = []
            for left, right in zip(lefts, rights, strict=True):
                if a is None or left != before:
                    before, a = left, shingle_set(left, words, hashes)
                b = shingle_set(right, words, hashes)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.array(out, pa.bool_())

    return similar


def shingle_lists(words: int):
    """The distinct shingles of each text."""
    @F.arrow_udf("array<long>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for (texts,) in parts(batches):
            yield pa.array([shingle_set(text, words, hashes).view(np.int64) for text in texts], pa.list_(pa.int64()))

    return listed


def rare_shingle_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (node, hub) from different groups of `sets` (node, group, shingles) that may share `percent` of them.

    Every set is put in one order, from the rarest shingle to the commonest.
    The first shingle that two sets share bounds how many they can share in
    all, so a similar pair has one near the start of both; none is left out.
    """
    single = sets.select("node", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")).checkpoint()
    held = single.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("node")
    # Shingles of a single set come first and meet nothing, so only their number counts.
    place = F.row_number().over(own.orderBy("holders", "shingle")) + F.col("size") - F.count("*").over(own)
    early = (single.join(held, "shingle").withColumn("left", F.col("size") - place + 1)
             .where(100 * F.col("left") >= percent * F.col("size")).select("node", "group", "size", "shingle", "left").checkpoint())
    other = early.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "group", "size", "left")])
    enough = (100 + percent) * F.least("left", "other_left") >= percent * (F.col("size") + F.col("other_size"))
    return (early.join(other, (early["shingle"] == other["shingle"]) & (F.col("node") < F.col("other_node"))
                       & (F.col("group") != F.col("other_group")) & enough)
            .select("node", F.col("other_node").alias("hub")).distinct())


def both_ends(pairs: DataFrame, values: DataFrame, column: str, test) -> DataFrame:
    """The pairs (a, b) for which `test` holds for the `column` of both nodes."""
    named = lambda side: values.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}"))
    return (pairs.join(named("b"), "b").join(named("a"), "a")
            .where(test(f"{column}_a", f"{column}_b")).select("a", "b"))


def judged_rows(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, bands: int, rows: int,
                small: int) -> DataFrame:
    """(id, check, shingles, component_id, kept) for every row of `docs`; check is a hash of the text."""
    checkpoint_root(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("check"))
    signed = (named.select("id", "check", F.monotonically_increasing_id().alias("row"), document_signatures(words, bands, rows)("text").alias("s"))
              .select("id", "check", "row", "s.*").checkpoint())
    # Of equal texts, the row with the smallest id stands for all; ids may be null or repeat, row numbers do not.
    best = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "check")
    nodes = (signed.where("digest is not null").groupBy("digest")
             .agg(F.min(best).alias("best"), F.first("bands").alias("bands"),
                                    F.first("sketch").alias("sketch"))
             .withColumn("node", F.col("best.row")))
    names = nodes.select("node", "digest", "best", "sketch").checkpoint()
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = buckets.join(crowded, "bucket").checkpoint()
    reach = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    members = shared.select("bucket", "node").join(reach, "node").checkpoint()

    hubs = (members.groupBy("bucket").agg(F.max(F.struct("reach", (-F.col("node")).alias("n"))).alias("top"))
            .select("bucket", (-F.col("top.n")).alias("hub"), F.col("top.reach").alias("hub_reach")))
    stars = members.join(hubs, "bucket").where("node <> hub").select("bucket", "node", "hub", "hub_reach").checkpoint()

    def texts_of(some: DataFrame) -> DataFrame:
        """(node, text) of the given nodes; their list is broadcast if it is short enough."""
        some = stored(some)
        homes = names.join(some, "node", "left_semi").select("node", F.col("best.id").alias("home"), F.col("best.check").alias("same"))
        homes = F.broadcast(homes) if some.count() <= BROADCAST_NODES else homes
        return (named.join(homes, F.col("id").eqNullSafe(F.col("home")) & (F.col("check") == F.col("same")))
                .groupBy("node").agg(F.first("text").alias("text")))

    def linked(pairs: DataFrame) -> DataFrame:
        edges = pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        possible = stored(both_ends(edges, names, "sketch", possibly_similar(percent)))
        paired = possible.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return stored(both_ends(possible, texts_of(paired), "text", similar_texts(words, percent)))

    def component(joined: DataFrame, node: str, name: str) -> DataFrame:
        return joined.select(F.col("node").alias(node), F.col("component").alias(name))

    def apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
        """The pairs whose two ends are in different components so far."""
        both = pairs.join(component(joined, "node", "c"), "node", "left").join(component(joined, "hub", "h"), "hub", "left")
        return both.where(F.coalesce("c", "node") != F.coalesce("h", "hub")).select(pairs.columns)

    # Most members belong to the strongest centre they meet; the others try all their centres.
    nearest = stars.groupBy("node").agg(F.max_by("hub", F.struct("hub_reach", -F.col("hub"))).alias("hub"))
    links = linked(nearest)
    links = links.union(linked(apart(stars.select("node", "hub"), connected_components(links))))

    # A link still missing has an end outside the component of the centre of each bucket it is in.
    joined = connected_components(links)
    outside = stored(apart(stars.select("bucket", "node", "hub"), joined).select("bucket", "node").join(crowded, "bucket"))
    few = outside.where(F.col("size") <= small).select("bucket", F.col("node").alias("hub"))
    pairs = apart(members.select("bucket", "node").join(few, "bucket").where("node <> hub").select("node", "hub").distinct(), joined)
    many = outside.where(F.col("size") > small).select("bucket").distinct()
    family = stored(members.join(many, "bucket", "left_semi").select("node").distinct()
                    .join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("group")))
    if not family.isEmpty():
        sets = texts_of(family.select("node")).join(family, "node").select("node", "group", shingle_lists(words)("text").alias("shingles"))
        pairs = pairs.union(rare_shingle_pairs(sets, percent))
    joined = connected_components(links.union(linked(pairs)))

    grouped = names.join(joined, "node", "left").select("digest", "best", F.coalesce("component", "node").alias("group"))
    tops = grouped.groupBy("group").agg(F.min("best").alias("top"))
    return (signed.join(grouped.join(tops, "group").select("digest", "top"), "digest", "left")
            .select("id", "check", "shingles", F.when(F.col("top").isNull(), F.col("id")).otherwise(F.col("top.id")).alias("component_id"),
                    F.coalesce(F.col("row") == F.col("top.row"), F.lit(True)).alias("kept")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, bands: int = 40, rows: int = 6, small: int = 32) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of `docs`.

    Documents are linked when the shared part of their sets of `words`-word
    shingles is at least `percent` of the union; component_id is the smallest
    id reachable over links, and kept marks one row, with that id. With the default
    bands a pair at 80 percent is missed with a chance of about one in 200,000.

    Texts that the centre of a bucket does not reach are compared with all of
    it in buckets of up to `small` texts, and with those that share a rare
    shingle in larger ones. Neither way loses a link.

    Texts with equal sets are one node, so any number of exact copies costs
    nothing beyond their own rows. Null and empty texts have no shingles and
    stay alone and are kept. Rows are judged by their text alone: those that
    repeat an id all appear, and one with a null id is kept if its component has
    no other id. Other columns are ignored.
    """
    judged = judged_rows(docs, id_col, text_col, words, percent, bands, rows, small)
    return judged.select(F.col("id").alias(id_col), F.col("shingles").alias("n_shingles"), "component_id", "kept")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                            percent: int = 80, bands: int = 40, rows: int = 6, small: int = 32) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, one per group, also where ids are null or repeat."""
    judged = judged_rows(docs, id_col, text_col, words, percent, bands, rows, small)
    kept = (judged.groupBy(F.col("id").alias("_id"), F.col("check").alias("_same"))
            .agg(F.bool_or("kept").alias("kept"), ((F.count("*") > 1) & (F.max("shingles") > 0)).alias("repeated"))
            .where("kept").checkpoint())
    marked = docs.withColumn("_check", F.xxhash64(text_col))

    def chosen(keys: DataFrame) -> DataFrame:
        return marked.join(keys, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_check") == F.col("_same")), "left_semi")

    # Rows equal in id and text can only be told apart by taking one; few rows need that.
    once = chosen(kept.where("repeated")).dropDuplicates([id_col, "_check"])
    return chosen(kept.where("not repeated")).unionByName(once).select(*docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among `documents`, by two-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=2)
