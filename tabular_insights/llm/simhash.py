"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint is 64 bits, cut into segments of 23, 23 and 18 bits. When two
fingerprints differ in at most two bits, some segment is equal in both while the next
one (in cyclic order) differs in at most one bit. The binary Golay code tolerates that
bit: its 4,096 codewords cover the 23-bit space so that any two words one bit apart
share a codeword within distance four. Each fingerprint therefore gets, for each of the
three segments, the exact segment together with the indices of the codewords near the
next one (one or six of them). Fingerprints that share a key are joined and their bit
distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.llm.components import connected_components
from tabular_insights.llm.tables import saved, unused_name, utf8
from tabular_insights.session import read_table

BITS = 64
MAX_DISTANCE = 2
# Members of a key's bucket that are compared pair by pair; larger buckets are linked
# through shared one-bit neighbours, which takes linear time and finds the same links.
PAIRWISE_BUCKET = 64
SHINGLE_BLOCK = 1 << 16

# Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY_POLYNOMIAL = 0b110001110101
GOLAY_BITS = 23
CHECK_BITS = 11


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Words are separated by ASCII white space and lower-cased in A-Z. A text shorter
    than one shingle counts as a single shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, SHINGLE_BLOCK):
        block = words[start : min(start + SHINGLE_BLOCK, n) + shingle - 1]
        shingles = map(b" ".join, zip(*(block[k:] for k in range(shingle)))) if len(block) >= shingle else [b" ".join(block)]
        hashes = np.fromiter((digest(s, seed) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with the SimHash of each whole text in column ``name``."""

    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle, seed) for t in texts.to_pylist()], pa.int64())

    return docs.withColumn(name, F.arrow_udf(of_texts, "long")(utf8(F.col(text))))


def _remainder(words: np.ndarray) -> np.ndarray:
    """The syndrome of 23-bit words: the remainder modulo the code's polynomial."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_POLYNOMIAL << (bit - CHECK_BITS)), rest)
    return rest


def _corrections() -> np.ndarray:
    """For each syndrome, the error patterns that lead to its nearby codewords.

    One pattern of at most three bits exists for every syndrome. Where it has three,
    five more of four bits do; elsewhere the first pattern fills the row.
    """
    patterns = np.array([sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(GOLAY_BITS), weight)])
    table: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for syndrome, pattern in zip(_remainder(patterns).tolist(), patterns.tolist()):
        table[syndrome].append(pattern)
    return np.array([row + row[:1] * (6 - len(row)) for row in table])


CORRECTIONS = _corrections()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords near each 23-bit word, six per row."""
    return (words[:, None] ^ CORRECTIONS[_remainder(words)]) >> CHECK_BITS


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct bucket keys of fingerprints, as (row, key) arrays."""
    bits = fingerprints.view(np.uint64)
    segments = [(bits >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64) for shift, width in ((0, 23), (23, 23), (46, 18))]
    keys = []
    for part, exact in enumerate(segments):
        near = codeword_indices(segments[(part + 1) % 3])
        keys.append(part << 35 | exact[:, None] << 12 | near)
    table = np.sort(np.hstack(keys), axis=1)
    first = np.ones(table.shape, dtype=bool)
    first[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(first)[0], table[first]


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        if len(prints):
            rows, keys = bucket_keys(prints)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "fp"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``u``, ``v``) that connect all fingerprints at most two bits apart.

    ``prints`` has one column ``fp`` of distinct fingerprints. Buckets of up to
    ``PAIRWISE_BUCKET`` members are joined with themselves and verified. In larger ones,
    which hold many near copies of one text, every member names its 65 neighbours at
    distance zero or one: two fingerprints share such a neighbour exactly when they are
    at most two bits apart, and at most 65 of them can share one.
    """
    keys = saved(prints.mapInArrow(_keys_of, "key long, fp long"), "simhash-keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(keys.join(shared, "key"), "simhash-members")

    small = members.where(F.col("n") <= PAIRWISE_BUCKET)
    pairs = (
        small.select("key", F.col("fp").alias("u"))
        .join(small.select("key", F.col("fp").alias("v")), "key")
        .where(F.col("u") < F.col("v"))
        .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_DISTANCE)
        .select("u", "v")
    )
    large = members.where(F.col("n") > PAIRWISE_BUCKET).select("fp").distinct()
    flips = F.explode(F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(BITS))))
    around = (
        large.select("fp", flips.alias("flip"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
        .agg(F.collect_set("fp").alias("fps"))
        .where(F.size("fps") > 1)
    )
    stars = around.select(F.array_min("fps").alias("u"), F.explode("fps").alias("v")).where("u <> v")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at two or fewer bits.

    Returns one row per document: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of its group. Documents with equal fingerprints
    are one node of the search, however many there are, so copies cost nothing beyond
    their own row.

    Null texts count as empty; texts without words have fingerprint zero and link like
    any other. Repeated rows stay and share their group. A null id keeps its row and
    never names a group unless every member lacks an id. An empty table gives no rows.
    """
    prints = saved(
        with_fingerprint(docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")), name="fp", shingle=shingle, seed=seed).drop("text"),
        "simhash-fingerprints",
    )
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    components = saved(connected_components(fingerprint_links(classes.select("fp"))), "simhash-components")
    linked = classes.join(components.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(least, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col("doc_id").alias(id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Of repeated rows with that id one stays. Rows without an id cannot be told apart
    from their group's survivor and stay. Columns are unchanged.
    """
    groups = near_duplicates(docs, id, text)
    mark = unused_name(docs, "survivor")
    survivors = groups.where(F.col("component_id").isNotNull()).select(F.col("component_id").alias(mark)).distinct()
    kept = docs.where(F.col(id).isNotNull()).join(survivors, docs[id] == survivors[mark], "left_semi")
    first = kept.withColumn(mark, F.row_number().over(Window.partitionBy(id).orderBy(id))).where(F.col(mark) == 1).drop(mark)
    return first.unionByName(docs.where(F.col(id).isNull()))


def run_simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
