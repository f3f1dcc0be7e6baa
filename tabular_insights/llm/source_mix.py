"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a budget of words. Whole passes over the source use up most of it; the
rest is filled with a subset of its documents. Documents are counted by exact length,
every length first gives its proportional share, and a bounded-knapsack dynamic program
chooses the last few documents so that their lengths add up to what is left. Which
documents of a length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabular_insights.llm.tables import WHITESPACE, saved, small_side
from tabular_insights.session import read_table

# Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
TOTAL = 1.5
MAX_PASSES = 2
# Words that are left to the dynamic program, about. A larger remainder is first reduced
# by taking one more document of the longest lengths.
KNAPSACK_BUDGET = 5_000
# Documents of one source and length that one task puts in order, about.
GROUP_ROWS = 20_000


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; zero for null."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return F.when(trimmed.isNull() | (trimmed == ""), 0).otherwise(F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).cast("long")


def targets(sizes: Sequence[float], weights: Sequence[float], total: float, max_passes: float = MAX_PASSES) -> list[float]:
    """Share ``total`` by weight, with at most ``max_passes`` times its size per source.

    What a full source cannot take is shared among the others by weight, until none is
    above its limit.
    """
    result = [0.0] * len(sizes)
    open_sources, left = list(range(len(sizes))), total
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * unit > max_passes * sizes[s]]
        if not full:
            for s in open_sources:
                result[s] = weights[s] * unit
            break
        for s in full:
            result[s] = float(max_passes * sizes[s])
            left -= result[s]
        open_sources = [s for s in open_sources if s not in full]
    return result


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that the sum comes nearest to
    ``budget`` from below.

    ``used[v]`` is the smallest number of documents of the current length with which the
    sum ``v`` can be reached; one array of that kind per length is kept to trace back.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    steps: list[tuple[int, np.ndarray]] = []
    for k in np.flatnonzero((lengths > 0) & (lengths <= budget) & (counts > 0)).tolist():
        length = int(lengths[k])
        limit = min(int(counts[k]), budget // length)
        rows = -(-(budget + 1) // length)
        grid = np.zeros(rows * length, dtype=bool)
        grid[: budget + 1] = reached
        grid = grid.reshape(rows, length)
        number = np.arange(rows)[:, None]
        last = np.maximum.accumulate(np.where(grid, number, -1 - limit), axis=0)
        used = (number - last).reshape(-1)[: budget + 1]
        steps.append((k, np.where(used <= limit, used, -1).astype(np.min_scalar_type(-1 - limit))))
        reached = used <= limit
        if reached[budget]:
            break
    value = int(np.flatnonzero(reached)[-1])
    for k, used in reversed(steps):
        taken[k] = used[value]
        value -= int(taken[k]) * int(lengths[k])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length so that their words fill ``budget``."""
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    for k in np.argsort(-lengths, kind="stable").tolist():
        if taken[k] < counts[k] and left - int(lengths[k]) >= KNAPSACK_BUDGET:
            taken[k] += 1
            left -= int(lengths[k])
    return taken + knapsack(lengths, counts - taken, max(0, left))


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    source_size = int((rows["size"] * rows["n"]).sum())
    passes = int(rows["target"].iloc[0] // source_size) if source_size else 0
    rest = round(rows["target"].iloc[0]) - passes * source_size
    extra = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), rest)
    return rows.assign(passes=passes, extra=extra)[["source", "size", "n", "source_size", "target", "passes", "extra"]]


def plan_mix(counts: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, max_passes: int = MAX_PASSES) -> DataFrame:
    """For each source and length: whole ``passes`` over its documents, and how many of
    them (``extra``) are taken once more.

    ``counts`` has source, size and n. Only one sum per source reaches the driver; a
    source's lengths, not its documents, are fitted in one task.
    """
    sums = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).collect()
    sums.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in sums]
    shares = targets(sizes, [weights[k % len(weights)] for k in range(len(sums))], total * sum(sizes), max_passes)
    goals = counts.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], t) for r, t in zip(sums, shares)], "goal_source string, source_size long, target double"
    )
    rows = counts.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).drop("goal_source")
    schema = "source string, size long, n long, source_size long, target double, passes long, extra long"
    return rows.groupBy("source").applyInPandas(_fit_source, schema)


def add_cuts(plan: DataFrame, rows: DataFrame) -> DataFrame:
    """``plan`` with ``cut``, the ``extra``-th smallest ``order`` of each source and length.

    ``rows`` has source, size and order, an evenly spread hash. The range of hashes is cut
    into buckets of about ``GROUP_ROWS`` rows. Their counts tell in which bucket the cut
    lies, and only the rows of that one are put in order, so the share of all documents
    that a source and length hold does not matter.
    """
    open_groups = plan.where((F.col("extra") > 0) & (F.col("extra") < F.col("n"))).select("source", "size", "n", "extra")
    n_buckets = F.ceil(F.col("n") / GROUP_ROWS)
    bucket = F.least(F.floor((F.col("order") / 2.0**64 + 0.5) * n_buckets), n_buckets - 1)
    placed = _with_group(rows, open_groups, "inner").withColumn("bucket", bucket)

    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("source", "size", "extra", "bucket").agg(F.count(F.lit(1)).alias("own"))
    counts = counts.withColumn("place", F.col("extra") - F.coalesce(F.sum("own").over(earlier), F.lit(0)))
    cut_buckets = saved(counts.where(F.col("place").between(1, F.col("own"))).select("source", "size", F.col("bucket").alias("cut_bucket"), "place"), "mix-buckets")

    within = _with_group(placed.select("source", "size", "order", "bucket"), cut_buckets, "inner").where("bucket = cut_bucket")
    rank = F.row_number().over(Window.partitionBy("source", "size").orderBy("order"))
    cuts = within.withColumn("rank", rank).where("rank = place").select("source", "size", F.col("order").alias("cut"))
    return _with_group(plan, cuts, "left", checked=False)


def _with_group(rows: DataFrame, groups: DataFrame, how: str, checked: bool = True) -> DataFrame:
    """``rows`` with the columns that ``groups`` has for their source and length."""
    own = groups.withColumnsRenamed({"source": "group_source", "size": "group_size"})
    same = F.col("source").eqNullSafe(F.col("group_source")) & (F.col("size") == F.col("group_size"))
    return rows.join(small_side(own) if checked else own, same, how).drop("group_source", "group_size")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, seed: int = 7, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """For every document its size in words, its source's size and target, and ``uses``.

    Sources are weighted in code-point order, the null source last. ``total`` is the size
    of the mix relative to all documents. No document is used more than twice.

    Null and empty texts have size zero; they follow their source's whole passes. Rows
    that share an id are counted and taken one by one, but rows that also share their text
    are used equally often. An empty table gives no rows.
    """
    columns = ("source", "size", "source_size", "target", "uses")
    rows = docs.select(F.col(id).alias("doc_id"), *_measured(id, source, text, seed))
    rows = saved(rows, "document-sizes")
    return _with_uses(rows, mix_plan(rows, weights, total)).select(F.col("doc_id").alias(id), *columns)


def _measured(id: str, source: str, text: str, seed: int) -> list[Column]:
    """Source, size and seeded order of a document."""
    return [F.col(source).cast("string").alias("source"), n_words(F.col(text)).alias("size"), F.xxhash64(F.col(id), F.col(text), F.lit(seed)).alias("order")]


def mix_plan(rows: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """The written plan of ``rows`` (source, size and order): one row per source and length
    with its whole ``passes`` and the ``cut`` up to which documents are taken once more."""
    counts = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    return saved(add_cuts(saved(plan_mix(counts, weights, total), "mix-counts"), rows), "mix-plan")


def _with_uses(rows: DataFrame, plan: DataFrame) -> DataFrame:
    once_more = (F.col("extra") == F.col("n")) | ((F.col("extra") > 0) & (F.col("order") <= F.col("cut")))
    return _with_group(rows, plan, "left").withColumn("uses", F.col("passes") + F.coalesce(once_more, F.lit(False)).cast("long"))


def apply_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, seed: int = 7, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` uses it.

    Columns are unchanged. A row's own source, length and hash tell its uses, so texts are
    not shuffled as long as the plan is small enough to send to every executor.
    """
    measured = _measured(id, source, text, seed)
    plan = mix_plan(saved(docs.select(*measured), "document-sizes"), weights, total)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    uses = _with_uses(docs.select(row, *measured), plan)
    repeated = uses.select("row", F.explode(F.array_repeat(F.lit(0), F.col("uses").cast("int"))))
    return repeated.select("row.*")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    used = mix(read_table(spark, tables_dir, "documents"))
    return used.select("doc_id", "size", "source_size", "target", (F.col("uses") * F.col("size")).alias("taken"))
