"""Benchmark decontamination: find training documents that contain test items.

The test items form a BM25 inverted index. Every document is cut into overlapping
passages, and each passage is a query of its distinct words. An item is retrieved when
the passage reaches a set share of the score that the item gives to itself. Scores are
divided by that bar, so the bar is one for every item.

Retrieval follows block-max WAND: the index keeps, per word and block of items, the
largest contribution the word can make. The sum of these maxima bounds every score in
the block, and only blocks whose bound reaches the bar have their postings read. Some
hundred passages are looked up together with array operations instead of moving one cursor
at a time; what is skipped and what is found are the same.

A retrieved item counts as leaked when the passage holds enough of the five-word
shingles of its question and of its answer. Parts with few or no such shingles are also
looked for word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.session import read_table

K1, B = 1.2, 0.75
# Share of an item's own score that a passage must reach to be examined. It is well below
# the shingle overlap asked for, so that no item with that overlap is missed.
RETRIEVE = 0.5
OVERLAP = 0.8
SHINGLE = 5
BLOCK_ITEMS = 2
# Score, relative to the bar, that the weakest words may add together.
LIGHT = 0.25
# Items indexed at a time; larger benchmarks take one pass over the documents per part.
PART_ITEMS = 20_000
PART_BYTES = 32 * 1024 * 1024
# Words that are split together, and block maxima that are added up together. Both bound the
# memory of a task.
CHUNK_WORDS = 200_000
CHUNK_MAXIMA = 1_000_000

PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
TO_SPACE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def match_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation, the form in which texts are compared."""
    return text.lower().encode().translate(TO_SPACE).split()


def split_item(text: str) -> tuple[list[bytes], list[bytes]]:
    """Question and answer of a test item: its last sentence is the answer.

    An item of one sentence is all question.
    """
    sentences = [s for s in re.split(r"(?<=[.!?])\s+", text.strip()) if match_words(s)]
    if len(sentences) < 2:
        return match_words(text), []
    return match_words(" ".join(sentences[:-1])), match_words(sentences[-1])


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Distinct runs of five words; fewer words give none."""
    return {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}


def changed_words(part: list[bytes], passage: list[bytes]) -> int:
    """Fewest words to replace, insert or remove so that ``part`` is a run of ``passage``."""
    above = [0] * (len(passage) + 1)
    for row, word in enumerate(part, 1):
        line = [row]
        for k, other in enumerate(passage):
            line.append(min(above[k] + (word != other), above[k + 1] + 1, line[k] + 1))
        above = line
    return min(above)


def held_share(part: tuple[list[bytes], set], passage: list[bytes], held: set) -> float:
    """Share of a part, given as words and shingles, that a passage holds; 1 for no words.

    One changed word breaks up to five shingles, which can be all that a short part has.
    A part that stands in the passage with at most one word changed therefore counts by
    its words. Under five words, that reaches ``OVERLAP`` for exact copies alone.
    """
    words, own = part
    if not words:
        return 1.0
    share = len(own & held) / len(own) if own else 0.0
    if share < OVERLAP and len(own - held) <= SHINGLE and len(set(words).difference(passage)) <= 1:
        changed = changed_words(words, passage)
        if changed <= 1:
            return max(share, 1 - changed / len(words))
    return share


class ItemIndex:
    """BM25 index of test items with per-block maxima of the postings."""

    def __init__(self, items: list[tuple[int, str]]):
        parsed = [(item_id, *split_item(text)) for item_id, text in items]
        parsed = sorted((p for p in parsed if p[1] or p[2]), key=lambda p: len(p[1]) + len(p[2]))
        self.ids = [p[0] for p in parsed]
        self.parts = [tuple((words, shingles(words)) for words in (q, a, q + a)) for _, q, a in parsed]
        words = [q + a for _, q, a in parsed]
        self.longest = max(map(len, words), default=0)
        self.terms = {w: t for t, w in enumerate(sorted({w for ws in words for w in ws}))}
        n, average = len(words), sum(map(len, words)) / max(1, len(words))
        held = [dict(zip(*np.unique([self.terms[w] for w in ws], return_counts=True))) for ws in words]
        df = np.bincount([t for h in held for t in h], minlength=len(self.terms))
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        rows = []
        for item, counts in enumerate(held):
            norm = K1 * (1 - B + B * len(words[item]) / average)
            impact = {t: idf[t] * c * (K1 + 1) / (c + norm) for t, c in counts.items()}
            bar = RETRIEVE * sum(impact.values())
            rows += [(t, item, v / bar) for t, v in impact.items()]
        rows.sort()
        term, item, impact = (np.array(c) for c in zip(*rows)) if rows else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        self.post_item, self.post_impact = item, impact
        # Runs of postings with the same word and block, and the largest impact of each.
        self.blocks = -(-n // BLOCK_ITEMS)
        block = item // BLOCK_ITEMS
        starts = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])]) if len(term) else np.zeros(0, int)
        self.max_block = block[starts]
        self.max_impact = np.maximum.reduceat(impact, starts) if len(term) else impact
        self.max_start = np.searchsorted(term[starts], np.arange(len(self.terms) + 1))
        self.run_start = np.r_[starts, len(term)]
        # The weakest words (the most common ones) cannot add more than LIGHT together,
        # so bounds leave them out and compare with a bar that much lower.
        strongest = np.zeros(len(self.terms))
        np.maximum.at(strongest, term, impact)
        order = np.argsort(strongest, kind="stable")
        self.heavy = np.ones(len(self.terms), dtype=bool)
        self.heavy[order[np.cumsum(strongest[order]) <= LIGHT]] = False

    def candidates(self, halves: np.ndarray, terms: np.ndarray, n_halves: int) -> Iterator[tuple[int, int, float]]:
        """Items that reach the bar, as (first half, item, score relative to the bar).

        ``halves`` (ascending) and ``terms`` are the known words of each half passage; a
        passage is a half and the one after it.
        """
        edges = np.searchsorted(halves, np.arange(n_halves + 2))
        sizes = np.r_[0, np.cumsum(self.max_start[terms + 1] - self.max_start[terms])][edges]
        first = 0
        while first < n_halves:
            last = int(np.searchsorted(sizes, sizes[first] + CHUNK_MAXIMA, "right")) - 1
            last = min(max(last, first + 1), n_halves)
            yield from self._search(np.arange(first, last), edges, terms)
            first = last

    def _search(self, passages: np.ndarray, edges: np.ndarray, terms: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``candidates`` of some passages."""
        pair, source = _expand(edges, passages, span=2)
        query = _distinct(source * len(self.terms) + terms[pair])
        owner, term = query // len(self.terms), query % len(self.terms)

        heavy = self.heavy[term]
        run, source = _expand(self.max_start, term[heavy])
        bounds, bound = _sums(owner[heavy][source] * self.blocks + self.max_block[run], self.max_impact[run])
        open_blocks = bounds[bound >= 1 - LIGHT]

        some = np.isin(owner, open_blocks // self.blocks)
        owner, term = owner[some], term[some]
        run, source = _expand(self.max_start, term)
        owner = owner[source]
        read = np.isin(owner * self.blocks + self.max_block[run], open_blocks)
        posting, source = _expand(self.run_start, run[read])
        keys, scores = _sums(owner[read][source] * len(self.ids) + self.post_item[posting], self.post_impact[posting])
        for key, score in zip(keys[scores >= 1 - 1e-9].tolist(), scores[scores >= 1 - 1e-9].tolist()):
            yield int(passages[key // len(self.ids)]), key % len(self.ids), score


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(values[order], starts) if len(starts) else np.zeros(0)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for long arrays of integers faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _expand(starts: np.ndarray, keys: np.ndarray, span: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all entries of ``keys`` (and of the ``span - 1`` keys after each),
    and for each position the index of its key."""
    counts = starts[keys + span] - starts[keys]
    source = np.repeat(np.arange(len(keys)), counts)
    within = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[keys][source] + within, source


def leaks_in(texts: list[str], index: ItemIndex) -> list[tuple[int, int, int, float, float, float]]:
    """Leaked items: (text, item, first word, score, question and answer overlap).

    Texts are searched together. A half passage is as long as the longest item, so every
    run of words of that length lies within some passage.
    """
    size = max(32, index.longest)
    words, halves, terms, base, owners = [], [], [], 0, []
    lookup = index.terms.get
    for number, text in enumerate(texts):
        own = match_words(text)
        known = np.fromiter(map(lookup, own, repeat(-1)), np.int64, len(own))
        at = np.flatnonzero(known >= 0)
        words.append(own)
        halves.append(base + at // size)
        terms.append(known[at])
        count = len(own) // size + 1
        owners.append((base, count))
        base += count + 1  # an empty half keeps neighbouring texts apart
    if not base or not index.ids:
        return []
    firsts = np.array([first for first, _ in owners])
    found: dict[tuple[int, int], tuple] = {}
    for half, item, score in index.candidates(np.concatenate(halves), np.concatenate(terms), base):
        number = int(np.searchsorted(firsts, half, "right")) - 1
        start = (half - int(firsts[number])) * size
        passage = words[number][start : start + 2 * size]
        held = shingles(passage)
        *shares, whole = (held_share(part, passage, held) for part in index.parts[item])
        if min(*shares, whole) >= OVERLAP:
            best = found.get((number, item))
            if best is None or score > best[3]:
                found[number, item] = (number, item, start, score * RETRIEVE, *shares)
    return list(found.values())


def _parts(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in parts of bounded size, each held on the driver alone."""
    part: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.where(F.col(text).isNotNull()).select(item_id, text).distinct().toLocalIterator():
        if part and (len(part) >= PART_ITEMS or size + len(row[1]) > PART_BYTES):
            yield part
            part, size = [], 0
        part.append((row[0], row[1]))
        size += len(row[1])
    if part:
        yield part


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every (document, test item) pair where the document contains the item.

    Returns ``doc_id``, ``item_id``, ``first_word`` (start of the passage, in words),
    ``score`` (share of the item's own BM25 score), ``question_overlap`` and
    ``answer_overlap``.

    Documents and items without words match nothing; very long texts are searched as a
    whole, passage by passage. Repeated rows of a table give one row per copy of the
    document; an item listed twice under one id counts once. A null id is passed through.
    Without items or documents the result is empty. Other columns are ignored.
    """
    schema = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"
    source = docs.where(F.col(text).isNotNull()).select(F.col(id).cast("long"), F.col(text))
    result = docs.sparkSession.createDataFrame([], schema)
    for part in _parts(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(part))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                ids = batch.column(0)
                found = [(ids[row].as_py(), index.ids[item], *rest) for row, item, *rest in _leaks(batch.column(1), index)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), ARROW_TYPES)], NAMES)

        result = result.unionByName(source.mapInArrow(search, schema))
    return result


NAMES = ["doc_id", "item_id", "first_word", "score", "question_overlap", "answer_overlap"]
ARROW_TYPES = [pa.int64()] * 3 + [pa.float64()] * 3


def _chunks(texts: pa.Array) -> Iterator[list[int]]:
    """Row numbers in groups of about ``CHUNK_WORDS`` words; a longer text stands alone."""
    rows, size = [], 0
    for row, text in enumerate(texts):
        length = text.as_buffer().size // 6
        if rows and size + length > CHUNK_WORDS:
            yield rows
            rows, size = [], 0
        rows.append(row)
        size += length
    if rows:
        yield rows


def _leaks(texts: pa.Array, index: ItemIndex) -> Iterator[tuple[int, int, int, float, float, float]]:
    """``leaks_in`` some rows, with the number of the row in place of that of the text."""
    for rows in _chunks(texts):
        for text, *rest in leaks_in(texts.take(pa.array(rows)).to_pylist(), index):
            yield rows[text], *rest


def _holds_none(index: Broadcast[ItemIndex]) -> Callable[[Column], Column]:
    """Whether a text contains none of the items."""

    def judge(texts: pa.Array) -> pa.Array:
        clean = np.ones(len(texts), dtype=bool)
        clean[[row for row, *_ in _leaks(texts, index.value)]] = False
        return pa.array(clean)

    return F.arrow_udf(judge, "boolean")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no test item, with unchanged columns.

    Every row is judged by its own text, so no row is moved or compared with others.
    """
    content, share = F.coalesce(F.col(text), F.lit("")), docs.sparkSession.sparkContext.broadcast
    tests = [_holds_none(share(ItemIndex(part)))(content) for part in _parts(benchmark, item_id, item_text)]
    return docs.where(reduce(and_, tests, F.lit(True)))


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` that contains an item of ``benchmark``."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
