"""The shared operators on small hand-built tables, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from servery.operators import (
    explode_list,
    nearest_events,
    single_best,
    top_by_group_extreme,
    top_per_group,
)


def d(s):
    return dt.date.fromisoformat(s)


def test_top_per_group_keeps_ties_and_ranks_densely(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("a", 1), ("b", 2), ("c", None)], "k string, v int")
    top1 = sorted(tuple(r) for r in top_per_group(df, ["k"], [F.desc("v")]).collect())
    assert top1 == [("a", 5), ("a", 5), ("b", 2), ("c", None)]
    top2 = sorted(r.v for r in top_per_group(df.where("k = 'a'"), ["k"], [F.desc("v")], n=2).collect())
    assert top2 == [3, 5, 5]
    extreme = sorted(tuple(r) for r in top_by_group_extreme(df, ["k"], "v").collect())
    assert extreme == [("a", 5), ("a", 5), ("b", 2)]  # a group whose values are all NULL has no extreme


def test_single_best_breaks_ties_by_the_given_order(spark):
    df = spark.createDataFrame([("y", 2), ("x", 2), ("z", 1)], "name string, n int")
    assert tuple(single_best(df, [F.desc("n"), F.asc("name")]).collect()[0]) == ("x", 2)
    assert single_best(df.where("n > 5"), [F.desc("n")]).count() == 0


def test_nearest_events_forward_backward_and_inclusive(spark):
    events = spark.createDataFrame(
        [("a", d("2021-01-05"), "p"), ("a", d("2021-01-05"), "p"), ("a", d("2021-01-07"), "q"),
         ("a", d("2021-01-01"), "r"), ("b", d("2021-01-01"), "s")], "k string, t date, item string")
    anchors = spark.createDataFrame([("a", d("2021-01-05")), ("c", d("2021-01-01"))], "k string, at date")
    fwd = sorted(r.item for r in nearest_events(events, anchors, "k", "t", "at", "forward", True).collect())
    assert fwd == ["p", "p"]
    fwd_strict = [r.item for r in nearest_events(events, anchors, "k", "t", "at", "forward", False).collect()]
    assert fwd_strict == ["q"]
    back = [r.item for r in nearest_events(events, anchors, "k", "t", "at", "backward", False).collect()]
    assert back == ["r"]


def test_explode_list_keeps_blank_and_repeated_tokens(spark):
    df = spark.createDataFrame([(1, " 3 , 5 "), (2, ""), (3, "4,4"), (4, None)], "id int, l string")
    got = sorted((r.id, r.tok) for r in explode_list(df, "l", "tok", ["id"]).collect())
    assert got == [(1, "3"), (1, "5"), (2, ""), (3, "4"), (3, "4")]
