"""Quality rules: fixed limits on text statistics, then robust outliers.

After the fixed limits, a document is judged against others of its language
and source. The centre and spread of their statistics come from the half of
them with the smallest covariance determinant, so junk cannot widen the limits
it is judged by; documents far from that centre are rejected.

Everything is an expression or an aggregate of Spark's own. The text is read
once; the estimation works on a small table of statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.llm.text import SPACE
from servery.sources.sinks import checkpoint_root
from servery.sources.tables import table_path

# Chi-square quantiles for five statistics: the median, and what one normal document in a million exceeds.
CHI2_MEDIAN, CHI2_FAR = 4.351, 35.888


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def hashed_pairs(left: Column, right: Column, apart: int) -> Column:
    """Hash of left[i] with right[i + apart], as far as right reaches."""
    count = F.greatest(F.size(right) - apart, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), count), F.slice(right, F.lit(apart + 1), count), lambda a, b: F.xxhash64(a, b))


def repeated_run_words(runs: Column, size: int) -> Column:
    """How many words lie in runs of `size` words that occur at least twice; `runs` has the hash of each run."""
    def twice(pairs):
        same = lambda x, k: F.coalesce(F.get(pairs, k)["hash"] == x["hash"], F.lit(False))
        return F.filter(pairs, lambda x, k: same(x, k + 1) | ((k > 0) & same(x, F.greatest(k - 1, F.lit(0)))))

    def covered(starts):
        steps = F.transform(starts, lambda p, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - p, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    starts = bound(pairs, lambda p: F.sort_array(F.transform(twice(p), lambda x: x["at"])))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(bound(starts, covered))


def with_statistics(docs: DataFrame, text: str) -> DataFrame:
    """`docs` with counts over the whole text instead of the text; all are 0 for a null or blank one.

    Runs of four words are hashed first. Few texts repeat one, and only those
    need runs of five, and their places if one of these is repeated too.
    """
    blank = F.btrim(text, F.lit(SPACE)) == ""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    words = F.when(blank, F.array().cast("array<string>")).otherwise(
        F.split(F.btrim(text, F.lit(SPACE)), r"[\x20\x09-\x0D]+"))
    split = (docs.withColumn(text, F.coalesce(text, F.lit("")))
             .withColumns({"_words": words, "_lines": lines, "n_symbols": without(r"[#*$%&|<>]+"),
                           "n_capitals": without(r"[A-Z]+")}))
    two = split.withColumn("_two", hashed_pairs(F.col("_words"), F.col("_words"), 1))
    four = two.withColumn("_four", hashed_pairs(F.col("_two"), F.col("_two"), 2))
    five = bound(hashed_pairs(F.col("_four"), F.col("_words"), 4), lambda runs: repeated_run_words(runs, 5))
    return four.withColumns({
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct("_four")) == F.size("_four"), F.lit(0)).otherwise(five),
    }).drop("_words", "_lines", "_two", "_four", text)


def features() -> dict[str, Column]:
    """Statistics as shares, on scales where ordinary texts spread evenly."""
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return {
        "x0": F.log1p(F.coalesce(F.col("word_chars") / F.nullif(F.col("n_words"), F.lit(0)), F.lit(0.0))),
        "x1": F.sqrt(share("n_symbols", "word_chars")),
        "x2": F.sqrt(share("n_capitals", "word_chars")),
        "x3": share("n_dup_lines", "n_lines"),
        "x4": share("n_repeat_words", "n_words"),
    }


def inverse(matrix: Column, size: int) -> Column:
    """Inverse of a positive definite matrix given as a flat array, by sweeping out each row."""
    def sweep(a, k):
        pivot = F.get(a, k * (size + 1))

        def cell(p):
            i, j = F.floor(p / size).cast("int"), p % size
            row, column = F.get(a, k * size + j), F.get(a, i * size + k)
            return (F.when((i == k) & (j == k), -1 / pivot).when(i == k, row / pivot).when(j == k, column / pivot)
                    .otherwise(F.get(a, p) - row * column / pivot))

        return F.transform(F.sequence(F.lit(0), F.lit(size * size - 1)), cell)

    swept = F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), matrix, sweep)
    return F.transform(swept, lambda x: -x)


def with_distance(rows: DataFrame, centres: DataFrame, names: Sequence[str]) -> DataFrame:
    """`rows` with d2, their squared Mahalanobis distance from the centre of their group."""
    apart = [F.col(x) - F.col("mean")[i] for i, x in enumerate(names)]
    terms = [F.col("precision")[i * len(names) + j] * a * b for i, a in enumerate(apart) for j, b in enumerate(apart)]
    return rows.join(centres, "group").withColumn("d2", sum(terms[1:], terms[0])).drop("mean", "precision")


def centre(rows: DataFrame, names: Sequence[str], floor: float) -> DataFrame:
    """(group, mean, precision): mean and inverse covariance; `floor` is the least spread of a statistic."""
    spread = [F.covar_pop(a, b) + F.lit(floor ** 2 if a == b else 0.0) for a in names for b in names]
    found = rows.groupBy("group").agg(F.array(*[F.avg(x) for x in names]).alias("mean"), F.array(*spread).alias("spread"))
    return found.select("group", "mean", inverse(F.col("spread"), len(names)).alias("precision"))


def robust_distances(stats: DataFrame, floor: float = 0.05, steps: int = 4) -> DataFrame:
    """`stats` (group, x0, x1, ...) with d2, the squared robust distance within the group.

    Starts from the medians and repeats: take the nearest half of each group,
    estimate from it, measure again. Each step can only shrink the determinant
    of the half's covariance. Distances are then scaled so that their median is
    that of normal data; `floor` keeps statistics that never vary from dividing by zero.
    """
    names = sorted(c for c in stats.columns if c[0] == "x" and c[1:].isdigit())
    start = stats.groupBy("group").agg(
        F.array(*[F.percentile_approx(x, 0.5, 1000) for x in names]).alias("mean"),
        F.array(*[F.lit(float(a == b)) for a in names for b in names]).alias("precision"))
    near = with_distance(stats, start, names)
    for _ in range(steps):
        half = near.groupBy("group").agg(F.percentile_approx("d2", 0.5, 1000).alias("cut"))
        inner = near.join(half, "group").where("d2 <= cut")
        near = with_distance(stats, centre(inner.drop("d2", "cut"), names, floor).checkpoint(), names)
    scale = near.groupBy("group").agg((F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    return near.join(scale, "group").withColumn("d2", F.col("d2") / F.greatest("scale", F.lit(1.0))).drop("scale")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  group_cols: Sequence[str] = ("lang", "source"), min_words: int = 10, max_repeat_percent: int = 20,
                  min_group: int = 100, far: float = CHI2_FAR) -> DataFrame:
    """(id, the statistics, base_failed, distance, kept) for every row of `docs`.

    base_failed: fewer than `min_words` words, or more than `max_repeat_percent`
    of them in repeated runs. kept: base_failed is false and the squared robust
    distance is at most `far`. Groups are `group_cols`, null being a value like
    any other; those of fewer than `min_group` documents are judged together, and
    by the centre of all documents if they stay fewer. Base failures take no part
    in the estimates. A table with fewer sound documents than two for each
    statistic and two more has no centre, and keeps them all.
    Null texts have no words. Repeated rows are judged alike.
    """
    checkpoint_root(docs.sparkSession)
    group = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in group_cols])
    named = docs.select(F.col(id_col).alias("id"), group.alias("group"), F.col(text_col).alias("text"))
    stats = (with_statistics(named, "text").withColumns(features())
             .withColumn("base_failed", (F.col("n_words") < min_words) |
                         (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))).checkpoint())
    sound = stats.where("not base_failed")
    large = sound.groupBy("group").count().where(F.col("count") >= min_group).select("group", F.lit(True).alias("large"))
    pooled = (sound.join(large, "group", "left").withColumn("few", F.col("large").isNull()).drop("large")
              .withColumn("group", F.when(F.col("few"), 0).otherwise(F.col("group"))))
    left_over = pooled.where("few").limit(min_group).count()
    if 0 < left_over < min_group:
        # Too few for a centre of their own: measured among all sound documents instead.
        everyone = robust_distances(pooled.withColumn("group", F.lit(0).cast("long"))).where("few")
        judged = robust_distances(pooled.where("not few")).unionByName(everyone)
    else:
        judged = robust_distances(pooled)
    enough = sound.limit(2 * (len(features()) + 1)).count() == 2 * (len(features()) + 1)
    judged = judged.drop("few") if enough else sound.withColumn("d2", F.lit(0.0))
    shown = [F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    unjudged = stats.where("base_failed").withColumn("d2", F.lit(None).cast("double"))
    return (judged.unionByName(unjudged, allowMissingColumns=True)
            .select(F.col("id").alias(id_col), *shown, "base_failed", F.sqrt("d2").alias("distance"),
                    (~F.col("base_failed") & (F.coalesce("d2", F.lit(0.0)) <= far)).alias("kept")))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every one of `documents`, and whether the quality rules keep it."""
    return quality_rules(spark.read.parquet(table_path(tables_dir, "documents")))
