"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.sources.sinks import checkpoint_root

# Rows of a few numbers that one task reads with ease, and the fewest tasks to deal them to.
TASK_ROWS, LEAST_TASKS = 100_000, 8


def stored(rows: DataFrame) -> DataFrame:
    """A checkpoint of `rows`, a table of ids, read by as many tasks as its size calls for."""
    rows = rows.checkpoint()
    return rows.coalesce(max(LEAST_TASKS, -(-rows.count() // TASK_ROWS)))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); component is the smallest node reachable.

    Each pass maps every node to the first among itself and its neighbours, in
    the order of a hash, then replaces the edges by those between the mapped
    nodes. The hash makes every pass shrink the graph by a factor, whatever its
    shape: a star is done in two and a path of n nodes in about log n. All
    passes are grouped minimums and key joins; nothing but one count per pass
    reaches the driver. Edges with a null end or equal ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    count = edges.count()
    # No table of a pass has more rows than twice the edges that there were at first.
    tasks = max(LEAST_TASKS, -(-2 * count // TASK_ROWS))
    edges = edges.coalesce(tasks)
    found = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    first = True
    while count:
        ranked = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        step = (both.groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("near"))
                .select("node", F.least(ranked("node"), "near")["id"].alias("to")).coalesce(tasks).checkpoint())
        if first:
            found, first = step.withColumnRenamed("to", "root"), False
        else:
            found = (found.join(step.withColumnRenamed("node", "root"), "root", "left")
                     .select("node", F.coalesce("to", "root").alias("root")))
        found = found.coalesce(tasks).checkpoint()
        edges = (edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
                 .join(step.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
                 .where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                 .distinct().coalesce(tasks).checkpoint())
        count = edges.count()
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component").coalesce(tasks).checkpoint()
