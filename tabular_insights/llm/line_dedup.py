"""Removal of lines that many documents repeat, with levelled sorted runs.

The store of known lines is a list of runs: tables of distinct line hashes, sorted
within hash ranges. Documents arrive in batches from the largest id down. Each batch is
merge-anti-joined with the runs: a hash that no run holds is new, so the largest id of
the batch that has it is the one that may keep the line; every other occurrence is a
repeat. The batch's new hashes become a run of their own, and when a level is full its
runs are merged into one run of the next level, so the number of runs a batch has to
look at grows with the logarithm of the number of batches. The number of batches follows
from the number of lines, so that a batch stays of bounded size.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.tables import WHITESPACE, lower_ascii, saved, small_side, unused_name
from tabular_insights.session import read_table

NO_ID = -(1 << 63)
# Spark's xxhash64 starts from this seed.
HASH_SEED = 42
HASH_MARK = "#"
# Runs of a level that are merged into one run of the next.
FAN_IN = 4
# Lines of a batch. Every batch reads all earlier hashes, so small batches cost more.
BATCH_LINES = 20_000_000


def line_key(line: Column) -> Column:
    """A line without surrounding ASCII white space, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(WHITESPACE)))


def hash_columns(key: Column) -> tuple[Column, Column]:
    """128 bits that stand for a line key: its hash, and that of the marked key."""
    return F.xxhash64(key).alias("hash1"), F.xxhash64(F.concat(F.lit(HASH_MARK), key)).alias("hash2")


class SortedRuns:
    """A set of line hashes in levelled sorted runs of Parquet files.

    ``fan_in`` runs of one level are merged into one run of the next.
    """

    def __init__(self, fan_in: int = FAN_IN):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash no run holds."""
        return reduce(lambda left, run: left.join(run, ["hash1", "hash2"], "left_anti"), self.runs(), lines)

    def add(self, hashes: DataFrame) -> None:
        """Add hashes that no run holds yet as a run, and merge full levels."""
        level, run = 0, self._sorted(hashes)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return
            run = self._sorted(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            level += 1

    @staticmethod
    def _sorted(hashes: DataFrame) -> DataFrame:
        keys = hashes.select("hash1", "hash2")
        return saved(keys.repartition("hash1", "hash2").sortWithinPartitions("hash1", "hash2"), "line-run")


def _descending_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split ``lines`` into ranges of ``doc`` of about equal size, largest first."""
    shares = [k / batches for k in range(1, batches)]
    cuts = sorted(set(lines.approxQuantile("doc", shares, min(0.01, 0.1 / batches)))) if shares else []
    bounds = [None, *(int(c) for c in cuts), None]
    parts = []
    for low, high in zip(bounds, bounds[1:]):
        part = lines if low is None else lines.where(F.col("doc") > low)
        parts.append(part if high is None else part.where(F.col("doc") <= high))
    return parts[::-1]


def batches_for(lines: int) -> int:
    """Batches of at most about ``BATCH_LINES`` lines, and enough to fill a level and read
    its merged run."""
    return max(FAN_IN + 1, -(-lines // BATCH_LINES))


def repeated_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 5, min_chars: int = 40, batches: int | None = None
) -> DataFrame:
    """Lines to drop: ``doc``, ``hash1``, ``hash2`` for every document that has to lose
    a line because at least ``min_docs`` documents hold it and another one keeps it.

    A line is identified by 128 bits of its key's hashes. ``doc`` is the id, with the
    smallest 64-bit integer for a null id. Without ``batches``, their number follows from
    the number of lines.
    """
    key = line_key(F.col("line"))
    lines = saved(
        docs.select(F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("doc"), F.explode(F.split(F.col(text), "\n")).alias("line"))
        .select("doc", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", *hash_columns(F.col("key")))
        .distinct(),
        "line-hashes",
    )
    store, repeats = SortedRuns(), []
    parts = _descending_batches(lines, batches or batches_for(lines.count()))
    for number, batch in enumerate(parts, 1):
        latest = batch.groupBy("hash1", "hash2").agg(F.max("doc").alias("keeper"))
        new = saved(store.unseen(latest), "line-keepers")
        repeats.append(batch.join(new, ["hash1", "hash2"], "left").where(F.col("keeper").isNull() | (F.col("doc") < F.col("keeper"))).drop("keeper"))
        if number < len(parts):
            store.add(new)
    again = saved(reduce(DataFrame.unionByName, repeats), "line-repeats")
    common = again.groupBy("hash1", "hash2").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs - 1).drop("n")
    # Few lines are common. Sent to every task, they spare a shuffle that would gather all
    # documents with the most common one in a single task.
    return again.join(small_side(saved(common, "common-lines")), ["hash1", "hash2"])


def drop_repeated_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 5, min_chars: int = 40, batches: int | None = None
) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents hold, except in the largest id.

    Lines are split at line feeds and compared without surrounding white space and
    without regard to the case of A-Z; only keys of at least ``min_chars`` code points
    count. All occurrences in a document go or stay together. Returns ``docs`` with the
    shortened ``text`` and the columns ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and becomes an empty text. Repeated rows and
    rows that share an id count as one document and are treated alike; rows without an
    id count as one document below all others. Texts of any length are handled whole, and
    an empty table gives no rows. ``min_docs`` below 2 acts as 2.
    """
    drops = repeated_lines(docs, id, text, max(2, min_docs), min_chars, batches)
    doc, gone = unused_name(docs, "dropped_doc"), unused_name(docs, "dropped_lines")
    # One entry per distinct long line of a document, so never longer than its text.
    per_doc = drops.groupBy(F.col("doc").alias(doc)).agg(F.collect_list(F.struct("hash1", "hash2")).alias(gone))
    joined = docs.join(per_doc, F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)) == F.col(doc), "left").drop(doc)
    content = F.coalesce(F.col(text), F.lit(""))
    cut = unused_name(joined, "cut")
    # Only texts that lose lines travel to Python.
    cut_lines = F.arrow_udf(_without_lines, "text string, n_dropped long")(F.when(F.col(gone).isNotNull(), content), F.col(gone))
    return joined.withColumn(cut, cut_lines).withColumns(
        {
            text: F.when(F.col(gone).isNull(), content).otherwise(F.col(f"{cut}.text")),
            "n_lines": (F.char_length(content) - F.char_length(F.replace(content, F.lit("\n"))) + 1).cast("long"),
            "n_dropped": F.coalesce(F.col(f"{cut}.n_dropped"), F.lit(0).cast("long")),
        }
    ).drop(cut, gone)


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    out: list[dict | None] = []
    for text, gone in zip(texts.to_pylist(), dropped.to_pylist()):
        if gone is None:
            out.append(None)
            continue
        hashes = {(g["hash1"], g["hash2"]) for g in gone}
        lines = text.split("\n")
        kept = [line for line in lines if line_hashes(line.encode()) not in hashes]
        out.append({"text": "\n".join(kept), "n_dropped": len(lines) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_dropped", pa.int64())]))


def line_hashes(line: bytes) -> tuple[int, int]:
    """The two signed hashes of a line's key, as ``hash_columns`` computes them."""
    key = line.strip().lower()
    pair = (xxhash.xxh64_intdigest(key, HASH_SEED), xxhash.xxh64_intdigest(HASH_MARK.encode() + key, HASH_SEED))
    return tuple(h - (1 << 64) if h >> 63 else h for h in pair)


def run_repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of every document after repeated lines are dropped."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
