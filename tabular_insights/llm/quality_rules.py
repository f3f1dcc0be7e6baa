"""Quality rules for documents, run as a short-circuit cascade.

Every rule is a Boolean column expression that is true for a bad document. A timed trial
on a bounded sample estimates what each rule costs and how many documents it rejects;
the rules then run in the order of rejections per second. The cascade is one ``CASE``
expression, so a document that a rule rejects is not shown to the later rules. The order
changes only the running time, never the verdict.

Everything here is a built-in Spark expression; no Python runs per row.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.tables import UPPER, WHITESPACE, unused_name
from tabular_insights.session import cached, read_table

SYMBOLS = "#*$%&|<>"
BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Fewest bits that hold a window's position beside its hash.
POSITION_BITS = 1
# Documents that the trial runs look at, and the longest text among them.
SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 10_000
# Documents that every rule is timed on, and how often it judges each, so that its own time
# stands out from that of the job around it.
TIMED_ROWS = 400
TIMED_RUNS = 100


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents the rule turns down."""

    name: str
    rejects: Column


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count_in(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    The low bits of each window's hash make room for its position, and the packed numbers
    are sorted, so equal windows become neighbours. In long texts the remaining bits are too
    few to tell all windows apart, so the neighbours are sorted once more by their whole
    hash. Each repeated window then adds the words up to the next one's start, three at most.
    """
    n = F.size(words)
    zero = F.lit(0).cast("long")
    bits = F.greatest(F.length(F.bin(n.cast("long"))), F.lit(POSITION_BITS)).cast("int")
    room = F.call_function("shiftleft", F.lit(1).cast("long"), bits)

    def hash_at(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def packed(room: Column) -> Column:
        windows = F.transform(F.slice(words, 1, n - 2), lambda w, i: hash_at(i).bitwiseAND(-room).bitwiseOR(i.cast("long")))
        return F.sort_array(windows)

    def next_to_equal(sorted_items: Column, same: Callable[[Column, Column], Column]) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            return F.coalesce(same(x, F.get(sorted_items, i - 1)), F.lit(False)) | F.coalesce(same(x, F.get(sorted_items, i + 1)), F.lit(False))

        return F.filter(sorted_items, repeated)

    def whole_hashes(room: Column, windows: Column) -> Column:
        # Bits above the position are zero in the difference of windows that may be equal.
        alike = next_to_equal(windows, lambda x, y: x.bitwiseXOR(y).bitwiseAND(-room) == 0)
        places = F.transform(alike, lambda x: x.bitwiseAND(room - 1).cast("int"))
        return F.sort_array(F.transform(places, lambda i: F.struct(hash_at(i).alias("hash"), i.alias("at"))))

    def starts(windows: Column) -> Column:
        return F.sort_array(F.transform(next_to_equal(windows, lambda x, y: x["hash"] == y["hash"]), lambda x: x["at"].cast("long")))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at,
            F.struct(zero.alias("sum"), F.lit(-3).cast("long").alias("last")),
            lambda s, x: F.struct((s["sum"] + F.least(x - s["last"], F.lit(3).cast("long"))).alias("sum"), x.alias("last")),
            lambda s: s["sum"],
        )

    total = _let(room, lambda r: _let(packed(r), lambda windows: _let(whole_hashes(r, windows), lambda hashes: covered(starts(hashes)))))
    return F.when(n >= 4, total).otherwise(zero)


def with_base_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the base rules judge.

    * ``n_words``: runs of characters other than ASCII white space
    * ``word_chars``: code points in words
    * ``n_symbols``: characters of ``SYMBOLS``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in three-word windows that occur twice or more

    A null text counts as empty, with zero everywhere. Existing columns of these names
    are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(content, F.lit(WHITESPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.translate(content, WHITESPACE, "")).cast("long").alias("word_chars"),
            _count_in(content, SYMBOLS).alias("n_symbols"),
            _duplicate_lines(content).alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    name = unused_name(docs, "base")
    # A one-row generator, so that the optimizer does not repeat the work per field.
    counted = docs.select("*", F.explode(F.array(counts)).alias(name))
    return counted.withColumns({c: F.col(f"{name}.{c}") for c in BASE_FEATURES}).drop(name)


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules(text: str = "text") -> list[Rule]:
    """Rules beside the base ones: shouting, symbol noise, repeated lines, odd words."""
    content = F.coalesce(F.col(text), F.lit(""))
    return [
        # One symbol for every five words or more: markup left-overs, tables, decorations.
        Rule("symbols", 5 * F.col("n_symbols") > F.col("n_words")),
        Rule("duplicate_lines", 2 * F.col("n_dup_lines") > F.size(F.split(content, "\n"))),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words"))),
        Rule("exclamations", 5 * _count_in(content, "!") > F.col("n_words")),
        Rule("capitals", 2 * _count_in(content, UPPER) > F.col("word_chars")),
    ]


def rule_seconds(sample: DataFrame, rules: list[Rule]) -> list[float]:
    """What it costs each rule to judge ``sample`` once, less the cost of an empty job.

    A rule judges every row ``TIMED_RUNS`` times in one job. The shortest of three jobs
    counts, so that compiling them does not.
    """

    def job(rejects: Column) -> float:
        runs = F.size(F.filter(F.sequence(F.lit(1), F.lit(TIMED_RUNS)), lambda _: F.coalesce(rejects, F.lit(False))))
        times = []
        for _ in range(3):
            start = time.perf_counter()
            sample.agg(F.sum(runs)).first()
            times.append(time.perf_counter() - start)
        return min(times)

    empty = job(F.lit(False))
    return [max(0.0, job(rule.rejects) - empty) / TIMED_RUNS for rule in rules]


def order_by_yield(docs: DataFrame, rules: list[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by documents rejected per second, measured on ``sample_rows`` rows.

    The sample is the first documents of at most ``SAMPLE_CHARS`` code points. ``take``
    stops reading once it has them, however many files the table has. The rejections of all
    rules are counted in one pass; the time is taken on the first ``TIMED_ROWS`` of the rows.
    """
    short = docs.where(F.coalesce(F.char_length(text), F.lit(0)) <= SAMPLE_CHARS).take(sample_rows)
    if not short or not rules:
        return rules
    spark = docs.sparkSession
    with cached(with_base_features(spark.createDataFrame(short, docs.schema), text)) as sample:
        rejected = sample.agg(*[F.count_if(rule.rejects) for rule in rules]).first()
    with cached(with_base_features(spark.createDataFrame(short[:TIMED_ROWS], docs.schema), text)) as timed:
        seconds = rule_seconds(timed, rules)
    # A microsecond at least, so that rules too quick to time are ordered by their rejections.
    worth = {rule.name: n / max(cost, 1e-6) for rule, n, cost in zip(rules, rejected, seconds)}
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the base counts, ``base_failed`` and ``kept``.

    A document is kept when it passes the base rules and every rule of the cascade. Null
    and empty texts fail the base rules. Each row is judged by itself and by its whole text,
    however long, so repeated rows get the same verdict; an empty table gives an empty result.
    """
    counted = with_base_features(docs, text)
    ordered = order_by_yield(docs, default_rules(text) if rules is None else rules, text, sample_rows)
    rejected = reduce(lambda chain, rule: chain.when(rule.rejects, True), ordered, F.when(base_failed(), True))
    return counted.withColumns({"base_failed": base_failed(), "kept": ~rejected.otherwise(False)})


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *BASE_FEATURES, "base_failed", "kept")
