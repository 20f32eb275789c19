"""The tree of conversation beginnings, with totals for every subtree.

Conversations that begin with the same turns share a path from the root. A
subtree's totals need all nodes below it, and a long conversation is a long
path, so going down level by level would take as many passes as the longest
one has turns. The tree is contracted instead. Each round first rakes the
leaves: their totals are final and are added to their parents. Then it
compresses chains: of nodes with a single child, every other one is taken out
and its child hangs from its parent. About half of what is left goes each
time. The nodes taken out of chains get their totals at the end, in reverse
order, each from the child it had.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.llm.components import stored
from servery.llm.sequences import in_order, ordered_digests, text_digest, turn_order
from servery.sources.sinks import checkpoint_root

ROOT = b"\0" * 16

NO_IDS = hashlib.sha256(b"").hexdigest()


def beginnings(turns: DataFrame) -> DataFrame:
    """(id, node, parent, depth, size) for each of `turns` (id, turn, role, digest, size); a node stands for all turns so far."""
    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, node, depth = None, ROOT, 0
        for batch in batches:
            nodes, parents, depths = [], [], []
            for one, role, digest in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "digest")), strict=True):
                if one != current or not depth:
                    current, node, depth = one, ROOT, 0
                parents.append(node)
                node = hashlib.blake2b(node + digest + role.encode(), digest_size=16).digest()
                depth += 1
                nodes.append(node)
                depths.append(depth)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
                                              pa.array(depths, pa.int64()), batch.column("size")],
                                             ["id", "node", "parent", "depth", "size"])

    id_type = turns.schema["id"].dataType.simpleString()
    return (in_order(turns, "id", *turn_order()).select("id", "role", "digest", "size")
            .mapInArrow(chained, f"id {id_type}, node binary, parent binary, depth long, size long"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, one total per column of `values`) over each node's subtree, itself included.

    `tree` has one row per node: node, parent (null for a root), depth and the
    values. The depth is only used to choose which nodes of a chain go first.
    """
    checkpoint_root(tree.sparkSession)
    totals = [F.sum(v).alias(f"{v}_") for v in values]
    grown = [(F.col(v) + F.coalesce(f"{v}_", F.lit(0))).alias(v) for v in values]
    kids = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    # Neighbours in a chain differ in the last bit of `place`, and after every other one
    # went, in the next. It is moved round by one bit a time, so all rounds run the same code.
    place = F.col("depth").cast("long").bitwiseAND(0xFFFF)
    alive = (tree.select("node", "parent", place.alias("place"), *values).join(kids, "node", "left").fillna(0, "kids")
             .select("node", "parent", "place", "kids", *values).checkpoint())
    raked, taken = [], []
    while True:
        # A leaf's total is final, and its parent takes it over.
        leaves = alive.where("kids = 0")
        raked.append(leaves.select("node", *values))
        handed = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("gone"), *totals)
        inner = alive.where("kids > 0").join(handed, "node", "left").select(
            "node", "parent", "place", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"), *grown).checkpoint()
        if inner.isEmpty():
            break
        # Take out nodes with one child and an even place whose parent stays, so never two neighbours.
        movable = (F.col("kids") == 1) & F.col("parent").isNotNull() & (F.col("place") % 2 == 0)
        staying = inner.where(~movable).select(F.col("node").alias("parent"))
        out = inner.where(movable).join(staying, "parent", "left_semi").select("node", "parent", *values).checkpoint()
        below = inner.join(out.select(F.col("node").alias("parent"), F.col("parent").alias("above")), "parent", "left")
        taken.append(below.where("above is not null").select(F.col("parent").alias("node"), F.col("node").alias("child"))
                     .join(out.select("node", *values), "node"))
        given = out.groupBy(F.col("parent").alias("node")).agg(*totals)
        moved = F.shiftright("place", 1) + F.shiftleft(F.col("place") % 2, 15)
        alive = (below.join(out.select("node"), "node", "left_anti").join(given, "node", "left")
                 .select("node", F.coalesce("above", "parent").alias("parent"), moved.alias("place"), "kids", *grown).checkpoint())

    # Each table of this loop is no larger than the tree was when its round began.
    known = raked.pop()
    while taken:
        known = known.union(raked.pop())
        child = known.select(F.col("node").alias("child"), *[F.col(v).alias(f"{v}_") for v in values])
        known = stored(known.union(taken.pop().join(child, "child").select("node", *grown)))
    return known


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per different beginning of the conversations in `turns`, the empty one included.

    Columns: the id column and depth name the node by its smallest conversation
    and number of turns, parent_<id> with depth - 1 its parent; n_convs counts
    the conversations that begin so, n_children and n_leaves the nodes right
    below and the ends of branches in the subtree; saved_bytes is what storing
    each shared turn once saves in the subtree; ends_sha256 is the SHA-256 of
    the ids, in order and comma-joined, of conversations that end here.

    `ids` may name more conversations, which have no turn and end at the root.
    Turns are ordered by number, null first; those that share a number by role
    and text; repeated rows all count. Null roles and texts are empty; turns
    with a null id are one conversation. Without any turn or id there are no
    rows. Texts of any length count by digest and size.
    """
    checkpoint_root(turns.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    light = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                         text_digest(text).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    paths = beginnings(light).checkpoint()
    deepest = paths.groupBy("id").agg(F.max(F.struct("depth", "node")).alias("end")).select("id", "end.node")
    members = paths.select("id").distinct()
    if ids is not None:
        turnless = ids.select(F.col(id_col).alias("id")).distinct().exceptAll(members)
        members = members.union(turnless)
        deepest = deepest.union(turnless.select("id", F.lit(ROOT)))

    root = members.agg(F.min("id").alias("id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "id", "n_convs",
        F.lit(0).cast("long").alias("size"))
    nodes = stored(paths.groupBy("node", "parent", "depth").agg(F.min("id").alias("id"), F.count("*").alias("n_convs"), F.max("size").alias("size"))
                   .select(*root.columns).union(root))
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(kids, "node", "left").fillna(0, "n_children"))
    sums = subtree_totals(nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes")), ["n_leaves", "saved_bytes"])
    ends = ordered_digests(in_order(deepest, "node", "id").select("node", F.col("id").cast("string").alias("ends_sha256")),
                           "node", {"ends_sha256": ","})
    above = nodes.select(F.col("node").alias("parent"), F.col("id").alias(f"parent_{id_col}"))
    return (nodes.join(above, "parent", "left").join(sums, "node").join(ends, "node", "left")
            .select(F.col("id").alias(id_col), "depth", f"parent_{id_col}", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
