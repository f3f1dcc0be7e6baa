"""Token-id files with Elias-Fano document boundaries.

A token table is a folder of Parquet files whose rows are segments. A segment holds the
ids of many whole documents, concatenated as one little-endian array (16 bits an id where
the vocabulary allows, else 32), and the positions at which its documents end, Elias-Fano
encoded. Any document's ids are found with two ``select`` calls, without a table of
64-bit offsets. Segments are numbered in ascending order of their documents' ids.

Parquet is the container because Spark's writers commit it safely to any shared store,
even when executors are lost; the ids are read back as plain arrays.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabular_insights.llm.elias_fano import EliasFano
from tabular_insights.session import read_table, scratch_path

END_ID = 0
# Ids after which a segment is closed. A longer document has a segment of its own.
SEGMENT_IDS = 1_000_000
# Documents, about, whose words are counted to find the frequent ones, and how many of these
# are encoded once for all tasks. This saves time and never changes an id.
SAMPLE_ROWS = 20_000
SHARED_WORDS = 300_000
# Further words whose ids a task remembers before it forgets them again.
REMEMBERED_WORDS = 100_000

# How byte-level BPE cuts a text before it merges bytes: contractions, letters, digits and
# other signs with at most one leading space, and white space.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_MARKS = (".", ",")
# Byte-level vocabularies spell bytes as visible signs: printable Latin-1 bytes stand for
# themselves, the others for the characters from 256 on, in order.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
SPACE_SIGN = chr(BYTE_SIGNS[32])
SPACES_AFTER_SPACE = re.compile(r" \s")


class WordEncoder:
    """Encodes texts with a byte-level BPE definition, word by word.

    Byte-level BPE never merges across the words of its split pattern, so the ids of a
    text are those of its words in turn. Natural text repeats most of its words: ``shared``
    has the ids of frequent ones, and others are remembered for a while. A definition that
    splits or changes texts in another way is applied to whole texts.
    """

    def __init__(self, definition: str, shared: dict[str, bytes] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = splits_by_pattern(json.loads(definition))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.merge = self.tokenizer.model.tokenize
        self.stored = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.shared = shared or {}
        self.known = dict(self.shared)

    def _word(self, word: str) -> bytes:
        """The ids of one word, straight from the library's merges."""
        if word.isascii():
            spelled = SPACE_SIGN + word[1:] if word[0] == " " else word
            if not spelled.isalnum():
                spelled = word.translate(BYTE_SIGNS)
        else:
            spelled = word.encode().decode("latin-1").translate(BYTE_SIGNS)
        tokens = self.merge(spelled)
        return self.stored[tokens[0].id] if len(tokens) == 1 else b"".join([self.stored[token.id] for token in tokens])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def learn(self, piece: str) -> bytes:
        """The ids of a piece with at most one space, its first character."""
        known = self.known
        for word in (words := words_of(piece)):
            if word not in known:
                known[word] = self._word(word)
        if len(words) != 1:
            known[piece] = b"".join([known[word] for word in words])
        return known[piece]

    def encode(self, text: str) -> bytes:
        """The ids of a text as a little-endian array."""
        if not self.by_word or irregular(text):
            return self._whole(text)
        if len(self.known) > len(self.shared) + REMEMBERED_WORDS:
            self.known = dict(self.shared)
        pieces = pieces_of(text)
        found = [*map(self.known.get, pieces)]
        if None in found:
            found = [self.learn(piece) if ids is None else ids for piece, ids in zip(pieces, found)]
        return b"".join(found)


def splits_by_pattern(definition: dict) -> bool:
    """Whether a tokenizer definition cuts texts by ``WORD_PATTERN``, changes nothing in them
    before that, and has only special tokens that ``irregular`` notices."""
    first, model = definition.get("pre_tokenizer") or {}, definition["model"]
    return (
        first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
        and not definition.get("normalizer") and model.get("type", "BPE") == "BPE" and not model.get("dropout")
        and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
        and all("<|" in token["content"] for token in definition.get("added_tokens", []))
    )


def pieces_of(text: str) -> list[str]:
    """A text cut before every space."""
    return text.replace(" ", "\x00 ").split("\x00")


def frequent_words(texts: DataFrame, encoder: WordEncoder) -> dict[str, bytes]:
    """The ids of the most frequent pieces in a sample of the column ``text``."""
    if not encoder.by_word:
        return {}

    sample = texts.sample(min(1.0, SAMPLE_ROWS / max(1, texts.count())), seed=1)
    # Cut before every space, as pieces_of does.
    counts = sample.select(F.explode(F.split("text", "(?= )")).alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    pieces = counts.where("n > 1").orderBy(F.col("n").desc(), "piece").limit(SHARED_WORDS).select("piece").toArrow()
    return {piece: encoder.learn(piece) for piece in pieces.column(0).to_pylist()}


def irregular(text: str) -> bool:
    """Whether some space does not begin a word of its own, or a special token may occur.

    Such a text is encoded as a whole.
    """
    if "\x00" in text or "<|" in text or "  " in text or " \n" in text:
        return True
    if text.isascii() and not any(sign in text for sign in "\t\r\x0b\x0c\x1c\x1d\x1e\x1f"):
        return False
    return SPACES_AFTER_SPACE.search(text) is not None


def words_of(piece: str) -> list[str]:
    """The words into which the split pattern cuts a piece with at most one space, its
    first character."""
    body = piece[1:] if piece[:1] == " " else piece
    if body.isalpha():
        return [piece]
    if body[-1:] in END_MARKS and body[:-1].isalpha():
        return [piece[:-1], piece[-1]]
    return WORD_PATTERN.findall(piece)


SEGMENTS = "part int, segment int, first_id long, n_ids long, n_docs long, id_bytes int, ids binary, low_bits int, ends_low binary, ends_high binary, doc_ids binary, null_ids binary"


class _Segment:
    def __init__(self) -> None:
        self.doc_ids: list[int | None] = []
        self.ids: list[bytes] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.ids.append(ids)
        self.size += len(ids)

    def row(self, part: int, number: int, first_id: int, width: int) -> dict:
        ends = EliasFano.encode(np.cumsum([len(i) // width for i in self.ids]))
        return {
            "part": part,
            "segment": number,
            "first_id": first_id,
            "n_ids": self.size // width,
            "n_docs": len(self.ids),
            "id_bytes": width,
            "ids": b"".join(self.ids),
            "low_bits": ends.low_bits,
            "ends_low": ends.low,
            "ends_high": ends.high,
            "doc_ids": np.array([i or 0 for i in self.doc_ids], dtype="<i8").tobytes(),
            "null_ids": np.packbits([i is None for i in self.doc_ids]).tobytes(),
        }


SEGMENT_SCHEMA = pa.schema(
    [
        (name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (c.split() for c in SEGMENTS.split(", "))
    ]
)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them to the token table ``path`` in ascending id order.

    ``END_ID`` follows every document. Documents are dealt to parts by ranges of their
    id, and every part streams through its documents.

    Null and empty texts give a document of just the end id. Rows without an id come
    first; rows that share an id all stay, next to each other. Texts of any length are
    encoded whole. An empty table gives a table without segments. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shared = spark.sparkContext.broadcast((definition, frequent_words(rows.select("text"), WordEncoder(definition))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(*shared.value)
        width, end = encoder.dtype.itemsize, np.array([END_ID], dtype=encoder.dtype).tobytes()
        segment, number, first_id, part = _Segment(), 0, 0, 0
        for batch in batches:
            for part, doc_id, content in zip(*batch.columns):
                part = part.as_py()
                segment.add(doc_id.as_py(), encoder.encode(content.as_py()) + end)
                if segment.size >= SEGMENT_IDS * width:
                    yield pa.RecordBatch.from_pylist([segment.row(part, number, first_id, width)], SEGMENT_SCHEMA)
                    segment, number, first_id = _Segment(), number + 1, first_id + segment.size // width
        if segment.ids:
            yield pa.RecordBatch.from_pylist([segment.row(part, number, first_id, width)], SEGMENT_SCHEMA)

    # Ranges of ids become partitions in ascending order; short neighbours may be merged.
    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ranged.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(pack, SEGMENTS).write.parquet(path)
    shared.unpersist()


def _documents(segment: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Id, first position within the part, and token ids of each document of a segment."""
    ids = np.frombuffer(segment["ids"], dtype=f"<u{segment['id_bytes']}")
    ends = EliasFano(segment["n_docs"], segment["low_bits"], segment["ends_low"], segment["ends_high"]).decode().tolist()
    doc_ids = np.frombuffer(segment["doc_ids"], "<i8").tolist()
    missing = np.unpackbits(np.frombuffer(segment["null_ids"], np.uint8)).tolist()
    for doc_id, null, start, end in zip(doc_ids, missing, [0, *ends], ends):
        yield None if null else doc_id, segment["first_id"] + start, ids[start:end]


def document_at(segment: dict, number: int) -> np.ndarray:
    """Token ids of one document of a segment, found by select alone."""
    ends = EliasFano(segment["n_docs"], segment["low_bits"], segment["ends_low"], segment["ends_high"])
    directory = ends.directory()
    start = ends.select(number - 1, directory) if number else 0
    return np.frombuffer(segment["ids"], dtype=f"<u{segment['id_bytes']}")[start : ends.select(number, directory)]


def _with_starts(spark: SparkSession, path: str, read: Callable[[np.ndarray], object], column: str, kind: pa.DataType, sql_type: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ``read`` of its token ids."""
    table = spark.read.parquet(path)
    names = ["part", "doc_id", "place", "n_tokens", column]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), kind]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(len(batch)):
                segment = batch.slice(number, 1).to_pylist()[0]
                rows = [(segment["part"], i, start, len(ids), read(ids)) for i, start, ids in _documents(segment)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # One sum per part, of which there are as many as there were write tasks.
    sums = table.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = [0, *accumulate(row["n"] for row in sums)]
    bases = spark.createDataFrame([(row["part"], b) for row, b in zip(sums, before)], "part int, base long")
    documents = table.mapInArrow(unpack, f"part int, doc_id long, place long, n_tokens long, {column} {sql_type}")
    return documents.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", column)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start, n_tokens and the array ``ids``.

    ``start`` is the number of ids of all documents before it.
    """
    return _with_starts(spark, path, lambda ids: ids.tolist(), "ids", pa.list_(pa.int32()), "array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with the CRC-32 of the ids (as 32-bit integers) in their place."""
    return _with_starts(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32", pa.int64(), "long")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as a token table in the shared folder and read its digests back."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or default_tokenizer())
    return token_digests(docs.sparkSession, path)


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids."""
    return tokenize(read_table(spark, tables_dir, "documents"))
