"""Mend conversations whose turns are damaged, at the least cost.

A well-formed conversation is one system turn or none, then questions and
answers in turn. The cheapest edits that make one are found by parsing spans
of turns with a weighted grammar. A span can become nothing, or a stretch of
alternating turns, known by its first and last role; one rule joins two
neighbouring stretches whose roles may follow each other. For each span and
stretch the parser keeps the smallest (cost, audit), after closing the span
under inserted turns, and it goes from short spans to long ones. A stretch is
known by its ends alone, so one way to halve a span finds all its parses, and
n turns need about n joins, not the n * n * n of a general grammar.

Only one letter per turn takes part in the parse; texts move once, when the
edits are applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servery.llm.sequences import in_order, text_digest, turn_order
from servery.llm.text import SPACE
from servery.sources.sinks import checkpoint_root

Cells = dict[str, tuple[int, str]]

# What may follow a turn, by first letters of roles, and what an edit costs.
FOLLOWS = {"s": "u", "u": "a", "a": "u"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# The empty stretch, and the stretches that are whole conversations.
NOTHING = ""
WHOLE = (NOTHING, "ua", "sa")

# Letters of a turn in the parse: s, u, a or o for another role, in capitals if its text
# is cut off; x for a turn that has to go.
GONE = "x"

# Turns of one span of the first level, and spans joined into one of the next.
SPAN, FAN = 256, 64
CELLS = T.ArrayType(T.StructType([T.StructField("stretch", T.StringType()), T.StructField("cost", T.LongType()),
                                  T.StructField("audit", T.StringType())]))


def least(cells: Cells, stretch: str, found: tuple[int, str]) -> bool:
    """Keep `found` if it is cheaper, or as cheap and first in ASCII order."""
    if stretch in cells and cells[stretch] <= found:
        return False
    cells[stretch] = found
    return True


def joined(left: Cells, right: Cells) -> Cells:
    """The stretches that two neighbouring spans make together."""
    out: Cells = {}
    for a, (cost, audit) in left.items():
        for b, (more, rest) in right.items():
            if not a or not b:
                least(out, a or b, (cost + more, audit + rest))
            elif FOLLOWS[a[-1]] == b[0]:
                least(out, a[0] + b[-1], (cost + more, audit + rest))
    return out


INSERTED: Cells = {"uu": (INSERT, "I"), "aa": (INSERT, "I")}


def closed(cells: Cells) -> Cells:
    """`cells` with all that inserted turns before and after the span add."""
    grown = True
    while grown:
        grown = False
        for more in (joined(INSERTED, cells), joined(cells, INSERTED)):
            for stretch, found in more.items():
                grown |= least(cells, stretch, found)
    return cells


def turn_cells(letter: str) -> Cells:
    cells: Cells = {NOTHING: (DELETE, "D")}
    if letter != GONE:
        extra = TRUNCATED if letter.isupper() else 0
        for role in "ua":
            least(cells, role * 2, (REROLE + extra, "R"))
        if letter.lower() in FOLLOWS:
            least(cells, letter.lower() * 2, (extra, "K"))
    return closed(cells)


def parsed(letters: str) -> Cells:
    """The cells of a span of turns. Short spans recur in many conversations and are remembered."""
    return remembered(letters) if len(letters) <= 16 else halves(letters)


def halves(letters: str) -> Cells:
    if len(letters) == 1:
        return turn_cells(letters)
    middle = 1 << (len(letters) - 1).bit_length() - 1
    return closed(joined(parsed(letters[:middle]), parsed(letters[middle:])))


remembered = lru_cache(maxsize=50_000)(halves)


@F.pandas_udf(CELLS)
def parsed_spans(spans: pd.Series) -> pd.Series:
    return pd.Series([[(k, *v) for k, v in parsed(letters).items()] for letters in spans])


@F.pandas_udf(CELLS)
def joined_spans(spans: pd.Series) -> pd.Series:
    out = []
    for parts in spans:
        level = [{c["stretch"]: (c["cost"], c["audit"]) for c in part["cells"]} for part in parts]
        while len(level) > 1:
            pairs = [closed(joined(a, b)) for a, b in zip(level[::2], level[1::2], strict=False)]
            level = pairs + level[len(pairs) * 2:]
        out.append([(k, *v) for k, v in level[0].items()])
    return pd.Series(out)


def named_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return (turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                         F.col(text_col).alias("text"))
            .withColumn("digest", text_digest("text")))


def repair_plan(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row per conversation.

    gaps counts the turn numbers missing between the smallest and the largest.
    A turn without any text is blank, one whose role and text came before is a
    duplicate, one that does not end in `.`, `!` or `?` is truncated; the first
    of these counts. illegal counts neighbours whose roles may not follow each
    other. Of all edits that leave a well-formed conversation or nothing, audit
    names the cheapest, in order: K keeps a turn, R gives it another role, D
    deletes it, I inserts an empty one. Blank and duplicate turns must go.

    Turns are ordered by number, null first; those that share a number by role
    and text. A null text is blank, a null role is none of the known ones, and
    turns with a null id are one conversation. An empty table gives no rows.
    Long texts count by their digest and last character. A very long
    conversation is parsed in pieces by many tasks, then joined.
    """
    checkpoint_root(turns.sparkSession)
    end = F.rtrim("text", F.lit(SPACE))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    light = (named_turns(turns, id_col, turn_col, role_col, text_col)
             .select("id", "turn", "role", "digest", initial.alias("initial"), F.coalesce(F.right(end, F.lit(1)), F.lit("")).alias("last")))
    order = Window.partitionBy("id").orderBy(*turn_order())
    placed = light.withColumns({"place": F.row_number().over(order) - 1, "before": F.lag("initial").over(order)})
    seen = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("last") == "", "blank").when(seen, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    known = F.when(F.col("initial").isin(*FOLLOWS), F.col("initial")).otherwise("o")
    judged = placed.withColumn("fault", fault).select(
        "id", "turn", "place", "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known).alias("letter"),
        (F.col("before").isNotNull() & ~F.concat("before", "initial").isin(*map("".join, FOLLOWS.items()))).alias("illegal"))

    # One row per span of turns, with its letters and what there is to count in it.
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "")
    spans = (judged.groupBy("id", F.expr(f"place div {SPAN}").alias("span"))
             .agg(letters.alias("letters"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers"),
                  *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
                  F.count_if("illegal").alias("illegal"))
             .withColumn("cells", parsed_spans("letters")).drop("letters").checkpoint())
    # Turns are sorted by number, so only the turns at the edges of two spans can share one.
    edges = Window.partitionBy("id").orderBy("span")
    spans = spans.withColumn("numbers", F.col("numbers") - F.coalesce((F.lag("high").over(edges) == F.col("low")).cast("int"), F.lit(0)))
    counts = spans.groupBy("id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")])

    cells = spans.select("id", "span", "cells")
    while not cells.where("span > 0").isEmpty():
        parts = F.array_sort(F.collect_list(F.struct("span", "cells")))
        cells = (cells.groupBy("id", F.expr(f"span div {FAN}").alias("span")).agg(parts.alias("parts"))
                 .select("id", "span", joined_spans("parts").alias("cells")).checkpoint())
    fits = F.filter("cells", lambda c: c["stretch"].isin(*WHOLE))
    best = cells.select("id", F.array_min(F.transform(fits, lambda c: F.struct(c["cost"].alias("cost"), c["audit"].alias("audit")))).alias("best"))
    return (counts.join(best.withColumnRenamed("id", "same"), F.col("id").eqNullSafe(F.col("same")))
            .select(F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit"))


def repaired_turns(turns: DataFrame, plan: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """(id, place, role, text, edit), the turns left after the edits of `repair_plan`, in order.

    edit is K, R or I. A conversation's audit reaches a task before its turns,
    which then pass in batches; deleted turns give no row. Turns of conversations
    that the plan does not name give no row either.
    """
    given = named_turns(turns, id_col, turn_col, role_col, text_col)
    audits = plan.select(F.col(id_col).alias("id"), F.lit(None).alias("turn"), F.lit(None).alias("role"), F.col("audit").alias("text"),
                         F.lit(None).alias("digest"), F.lit(False).alias("given"))
    rows = in_order(given.withColumn("given", F.lit(True)).unionByName(audits), "id", "given", *turn_order())
    id_type = rows.schema["id"].dataType.simpleString()
    names = {"s": "system", "u": "user", "a": "assistant"}

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, at, place, last = None, "", 0, 0, ""

        def put(role: str, text: str, edit: str) -> None:
            nonlocal place, last
            place, last = place + 1, role[0]
            out.append((current, place, role, text, edit))

        def insert() -> None:
            """The insertions that stand next in the audit."""
            nonlocal at
            while audit[at:at + 1] == "I":
                at += 1
                put(names[FOLLOWS.get(last, "u")], "", "I")

        for batch in batches:
            out: list[tuple] = []
            for one, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "given", "role", "text")), strict=True):
                if not is_turn:
                    current, audit, at, place, last = one, text, 0, 0, ""
                    insert()
                    continue
                if at >= len(audit) or one != current:
                    continue
                edit, at = audit[at], at + 1
                if edit != "D":
                    put(role if edit == "K" else names[FOLLOWS.get(last, "u")], text, edit)
                insert()
            columns = zip(*out, strict=True) if out else [()] * 5
            types = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["id", "place", "role", "text", "edit"])

    return (rows.select("id", "given", "role", "text")
            .mapInArrow(edited, f"id {id_type}, place long, role string, text string, edit string")
            .withColumnRenamed("id", id_col))
