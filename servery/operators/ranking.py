"""Best-row selection: per group with ties, globally as a single winner, and as-of matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the rows whose dense rank within `keys` by `order` is at most `n`.

    Tied rows are all kept. Filtering on the rank directly lets Spark insert
    a group limit before the shuffle, so each task forwards only its own best
    rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def top_by_group_extreme(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    largest: bool = True,
) -> DataFrame:
    """Rows whose `value` equals the largest (or smallest) `value` of their group.

    Same result as `top_per_group` with one order column and n = 1, computed
    as a grouped extreme joined back on the keys. Both sides aggregate or
    scan without a per-group sort, and a group with a very large number of
    rows is split across tasks by the partial aggregate instead of being
    sorted in one task. The join holds the extremes in memory, one row per
    group, and so needs no sort of `df`.
    """
    agg = F.max(value) if largest else F.min(value)
    best = df.groupBy(*keys).agg(agg.alias("_best"))
    return (
        df.join(best.hint("shuffle_hash"), list(keys))
        .where(F.col(value) == F.col("_best"))
        .drop("_best")
    )


def single_best(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The one first row under `order`, which must break every tie.

    Spark plans this as a per-task top-1 followed by a merge of one row per
    task, without sorting the whole input.
    """
    return df.orderBy(*order).limit(1)


def nearest_events(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_time: str,
    anchor_time: str,
    direction: str = "forward",
    inclusive: bool = True,
) -> DataFrame:
    """As-of match of events to one anchor per key, keeping ties.

    For every anchor row, the events with the same `key` whose time is the
    nearest one at or after (`forward`) or before (`backward`) the anchor's
    time. All events on that nearest time are returned, repeats included,
    with the anchor's columns added.

    `anchors` must hold one row per key. The nearest time is picked from the
    distinct times of each key and then joined to the events by key and time,
    so a key with a huge number of events never has to pass through one task.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    et, at = F.col(event_time), F.col(anchor_time)
    if direction == "forward":
        cond = et >= at if inclusive else et > at
    else:
        cond = et <= at if inclusive else et < at
    matched = events.select(key, event_time).distinct().join(anchors, key).where(cond)
    nearest = top_by_group_extreme(matched, [key], event_time, largest=(direction == "backward"))
    nearest = nearest.withColumnRenamed(event_time, "_nearest").hint("shuffle_hash")  # one row per key
    return events.join(nearest, key).where(et == F.col("_nearest")).drop("_nearest")
