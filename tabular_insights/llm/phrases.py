"""Phrase mining over a dictionary of repeated text chunks.

Texts are cut by their own content (prefix-free parsing; Boucher et al., 2019): a chunk
begins wherever the bytes before a word hash to a trigger value, so equal passages are cut
at equal places in every document, and each chunk runs on over the first words of the next
one. Copies and shared passages thus become one dictionary entry with a frequency, and
phrases are counted once per distinct chunk, weighted by that frequency. A phrase belongs
to the chunk in which it starts, so the overlap is never counted twice.

Phrases are counted by length. One that occurs often holds only shorter ones that occur as
often, so each pass counts just those phrases whose parts passed the one before. The
frequent parts are known to the tasks as a bit table of fixed size; a false hit costs a row
more in the shuffle and never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.llm.tables import UPPER, saved, utf8
from tabular_insights.session import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
# Share, in percent, of a phrase's occurrences from which a longer one replaces it.
COVERED = 100
NO_LANGUAGE = "und"

# Signs that end a piece of text. They all become the first one, which is no word.
ENDS = b".,;:!?\n\x0b\x0c\r"
BREAK = ENDS[:1]
TO_STREAM = bytes.maketrans(ENDS + b"\t" + UPPER.encode(), BREAK * len(ENDS) + b" " + UPPER.lower().encode())

# A chunk starts after one of this many words on average, and has between these sizes.
TRIGGER = 64
SHORTEST_CHUNK = 16
LONGEST_CHUNK = 4_096
# Bytes before a word that decide about a trigger.
CONTEXT = 8
MIXER = np.uint64(0x9E3779B97F4A7C15)

# Size of the table of frequent phrases: 8 MB.
TABLE_BITS = 26
# Text that is counted at a time.
SLICE_BYTES = 16 * 1024 * 1024


def stream_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a text, with ``BREAK`` wherever a piece ends."""
    return text.translate(TO_STREAM).replace(BREAK, b" . ").split(b" ")


def chunk_starts(stream: bytes, gaps: np.ndarray) -> list[int]:
    """Numbers of the words at which the chunks of a stream start.

    ``gaps`` has the positions of the spaces between its words.
    """
    padded = np.frombuffer(b" " * CONTEXT + stream, np.uint8)
    before = padded[gaps[:, None] + np.arange(CONTEXT)].view("<u8").ravel()
    triggers = np.flatnonzero((before * MIXER) >> np.uint64(32) & np.uint64(TRIGGER - 1) == 0) + 1
    starts = [0]
    for at in [*triggers.tolist(), len(gaps) + 1]:
        while at - starts[-1] > LONGEST_CHUNK:
            starts.append(starts[-1] + LONGEST_CHUNK)
        if at - starts[-1] >= SHORTEST_CHUNK and at <= len(gaps):
            starts.append(at)
    return starts


def chunks_of(text: bytes, longest: int = LONGEST) -> Iterator[tuple[int, bytes]]:
    """Chunks of a text, each with the number of words that are its own.

    The other words, ``longest - 1`` at most, are the first ones of the next chunk.
    """
    words = [word for word in stream_of(text) if word]
    if not words:
        return
    stream = b" ".join(words)
    starts = chunk_starts(stream, np.flatnonzero(np.frombuffer(stream, np.uint8) == 32))
    for start, end in zip(starts, [*starts[1:], len(words)]):
        yield end - start, b" ".join(words[start : end + longest - 1])


def chunk_dictionary(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST) -> DataFrame:
    """Distinct chunks of all texts of a language: ``lang``, ``own``, ``chunk``, ``times``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own, chunks = [*zip(*chunks_of(batch.column(1)[row].as_py(), longest))] or ((), ())
                language = pa.repeat(batch.column(0)[row], len(own))
                yield pa.RecordBatch.from_arrays([language, pa.array(own, pa.int32()), pa.array(chunks, pa.binary())], ["lang", "own", "chunk"])

    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), utf8(F.col(text)).alias("text"))
    parsed = rows.mapInArrow(parse, "lang string, own int, chunk binary")
    return saved(parsed.groupBy("lang", "own", "chunk").agg(F.count(F.lit(1)).alias("times")), "phrase-chunks")


class FrequentPhrases:
    """A bit table that holds all phrases of some length that occur often enough."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each phrase may be frequent; true for all without a table."""
        if self.bits is None:
            return np.ones(len(hashes), dtype=bool)
        at = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    @staticmethod
    def of(phrases: DataFrame) -> FrequentPhrases:
        """The table of all rows of ``lang`` and ``phrase``. Only its bits reach the driver."""

        def places(langs: pa.Array, phrases: pa.Array) -> pa.Array:
            hashes = [phrase_hash(lang, phrase.encode().split(b" ")) for lang, phrase in zip(langs.to_pylist(), phrases.to_pylist())]
            return pa.array((np.array(hashes, np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) + 1)

        place = F.arrow_udf(places, "long")("lang", "phrase").alias("place")
        # Built-in bit maps of 32,768 places each.
        maps = phrases.select(place).groupBy(F.bitmap_bucket_number("place").alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        bits = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
        for row in maps.collect():
            part = np.frombuffer(row["bits"], np.uint8)
            bits[(row["map"] - 1) * len(part) : row["map"] * len(part)] = part
        return FrequentPhrases(bits)


def extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word, from the hashes of both."""
    mixed = (hashes ^ words) * MIXER
    return mixed ^ mixed >> np.uint64(29)


def phrase_hash(lang: str, words: list[bytes]) -> int:
    """The hash of one phrase, as ``extend`` builds it from its language and words."""
    hashes = np.array([xxhash.xxh64_intdigest(lang)], np.uint64)
    for word in words:
        hashes = extend(hashes, np.array([xxhash.xxh64_intdigest(word)], np.uint64))
    return int(hashes[0])


def count_phrases(lang: str, own: np.ndarray, chunks: list[bytes], times: np.ndarray, length: int, parts: FrequentPhrases) -> tuple[list[bytes], np.ndarray]:
    """Phrases of ``length`` words that start in the own words of some chunks, and how often
    they occur. Phrases with an infrequent part are left out."""
    words = b" ".join(chunks).split(b" ")
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    sizes = np.array([chunk.count(b" ") + 1 for chunk in chunks])
    ends = np.cumsum(sizes)
    chunk = np.repeat(np.arange(len(chunks)), sizes)
    place = np.arange(len(words))
    # Words from each place up to the next break or the end of its chunk.
    stops = np.where(codes == next(iter(np.flatnonzero(distinct == BREAK)), -1), place, ends[chunk])
    room = np.minimum.accumulate(stops[::-1])[::-1] - place
    at = place[(room >= length) & (place - (ends - sizes)[chunk] < own[chunk])]
    if length > 1:
        hashed = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))[codes]
        for shift in (0, 1):
            part = np.full(len(at), xxhash.xxh64_intdigest(lang), np.uint64)
            for k in range(shift, shift + length - 1):
                part = extend(part, hashed[at + k])
            at = at[parts.has(part)]
    group = codes[at]
    for k in range(1, length):
        _, group = np.unique(group * len(distinct) + codes[at + k], return_inverse=True)
    _, first, group = np.unique(group, return_index=True, return_inverse=True)
    totals = np.zeros(len(first), np.int64)
    np.add.at(totals, group, times[chunk[at]])
    return [b" ".join(words[k : k + length]) for k in at[first].tolist()], totals


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of one language and about ``SLICE_BYTES`` of chunks at a time."""
    for lang in batch.column("lang").unique():
        own = batch.filter(pa.compute.equal(batch.column("lang"), lang))
        parts = -(-own.column("chunk").nbytes // SLICE_BYTES)
        rows = -(-len(own) // max(1, parts))
        yield from (own.slice(start, rows) for start in range(0, len(own), rows))


def phrase_counts(dictionary: DataFrame, length: int, parts: FrequentPhrases) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, its occurrences, for phrases of ``length`` words."""
    shared = dictionary.sparkSession.sparkContext.broadcast(parts.bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FrequentPhrases(shared.value)
        for batch in batches:
            for rows in _slices(batch):
                own, times = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("own", "times"))
                phrases, totals = count_phrases(rows.column("lang")[0].as_py(), own, rows.column("chunk").to_pylist(), times, length, known)
                lang = pa.repeat(rows.column("lang")[0], len(phrases))
                yield pa.RecordBatch.from_arrays([lang, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(totals)], ["lang", "phrase", "f"])

    return dictionary.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _whole(value: Column) -> Column:
    """A count as a decimal, so that products of counts stay exact."""
    return value.cast("decimal(17,0)")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP, longest: int = LONGEST, covered: int = COVERED
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Words are parted by blanks and tabs, A-Z is lower-cased, and phrases do not cross
    ``.,;:!?`` or line ends. A phrase of two to ``longest`` words counts when it occurs
    ``min_count`` times or more (``a``). Its score compares ``a`` with what its two parts,
    occurring ``l`` and ``r`` times, would give by chance among all ``n`` words of the
    language: ``1000 * a * n / (l * r)``, rounded down, for the cut with the lowest score,
    the first of equal ones. A phrase is left out when a longer one holds it in at least
    ``covered`` percent of its occurrences. Returns ``lang``, ``rank`` (from 1, at most
    ``top``), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Null texts are empty, and a null language is ``und``. Repeated rows count each time;
    texts of any length count as a whole; other columns are ignored. Without frequent
    phrases, as in an empty table, there are no rows. ``min_count`` below 1 acts as 1.
    """
    least = max(1, min_count)
    dictionary = chunk_dictionary(docs, text, lang, longest)
    vocabulary = saved(phrase_counts(dictionary, 1, FrequentPhrases()), "phrase-words")
    levels = [vocabulary.where(F.col("f") >= least)]
    for length in range(2, longest + 1):
        counts = phrase_counts(dictionary, length, FrequentPhrases.of(levels[-1])).where(F.col("f") >= least)
        levels.append(saved(counts, f"phrases-of-{length}"))
    counts = reduce(DataFrame.unionByName, levels)
    phrases = reduce(DataFrame.unionByName, levels[1:]).withColumn("words", F.split("phrase", " "))
    totals = vocabulary.groupBy("lang").agg(F.sum("f").alias("n"))

    size = F.size("words")
    cuts = phrases.join(F.broadcast(totals), "lang").select(
        "lang", "phrase", F.col("f").alias("a"), "n", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    )
    cuts = cuts.withColumns({"left": F.array_join(F.slice("words", 1, F.col("k")), " "), "right": F.array_join(F.slice("words", F.col("k") + 1, size), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    product = F.lit(1000).cast("decimal(4,0)") * (_whole(F.col("a")) * _whole(F.col("n")))
    score = F.call_function("div", product, _whole(F.col("l")) * _whole(F.col("r")))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase inside a longer one also lies inside one that is a single word longer.
    longer = phrases.where(size > 2).select(
        "lang", "f", F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("inner")
    )
    around = longer.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("f").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))
    found = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc())
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
