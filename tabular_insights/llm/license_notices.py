"""License notices in texts, found in spite of small edits.

A notice that stands in a text with at most ``k`` edits (characters replaced, inserted or
left out) still holds one of any ``k + 1`` pieces of it unchanged. Every notice is split
into that many pieces, and one automaton finds all pieces of all notices in a single pass
over the text. Each piece found marks the place where its notice may stand; a bounded-error
match of the ``regex`` library then verifies the edits there and gives the span.

Texts are compared as lower-case words of letters and digits with single spaces between
them, so case, punctuation and line breaks do not count as edits.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.tables import unused_name, utf8
from tabular_insights.session import read_table

# Names of licenses, with the label of each.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Short notices by which licenses are granted, and further names.
LICENSE_NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "free and unencumbered software released into the public domain": "unlicense",
}
# Characters of a notice for which one edit is allowed.
CHARS_PER_EDIT = 12

# ASCII letters in lower case and digits stay; every other ASCII character parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

MATCHES = pa.list_(
    pa.struct(
        [("notice", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32()), ("found", pa.string())]
    )
)
MATCHES_SQL = "array<struct<notice string, label string, first_word long, n_words long, edits int, found string>>"


@dataclass(frozen=True)
class Match:
    """A notice found at characters ``start`` to ``end`` of the joined words."""

    notice: str
    start: int
    end: int
    edits: int


def pieces(notice: str, edits: int) -> Iterator[tuple[int, str]]:
    """``edits + 1`` pieces of about equal length, each with its offset."""
    cuts = [k * len(notice) // (edits + 1) for k in range(edits + 2)]
    return ((a, notice[a:b]) for a, b in zip(cuts, cuts[1:]))


class NoticeSearch:
    """Finds all given notices (normalised words with single spaces) in a text."""

    def __init__(self, notices: tuple[str, ...], chars_per_edit: int = CHARS_PER_EDIT):
        self.edits = {notice: len(notice) // chars_per_edit for notice in notices}
        self.patterns = {n: regex.compile(f" (?:{regex.escape(n)}){{e<={k}}} ", regex.BESTMATCH) for n, k in self.edits.items() if k}
        owners: dict[str, list[tuple[str, int]]] = {}
        for notice, edits in self.edits.items():
            for offset, piece in pieces(notice, edits):
                owners.setdefault(piece, []).append((notice, offset))
        self.seeds = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def find(self, line: str) -> list[Match]:
        """Matches in words joined by single spaces, with a space at both ends.

        Exact copies are all reported, overlapping ones included. An edited copy is
        reported where no other match of the same notice covers it.
        """
        exact: dict[str, set[int]] = {}
        near: set[tuple[int, str]] = set()
        for last, (length, places) in self.seeds.iter(line):
            for notice, offset in places:
                start = last + 1 - length - offset
                if start > 0 and line.startswith(f" {notice} ", start - 1):
                    exact.setdefault(notice, set()).add(start)
                elif self.edits[notice]:
                    near.add((start, notice))
        copies = {notice: sorted(starts) for notice, starts in exact.items()}
        found = [Match(notice, start, start + len(notice), 0) for notice, starts in copies.items() for start in starts]
        ends: dict[str, int] = {}
        for start, notice in sorted(near):
            own, size, edits = copies.get(notice, []), len(notice), self.edits[notice]
            following = bisect_right(own, start - size)
            if start < ends.get(notice, 0) or (following < len(own) and own[following] < start + size):
                continue
            begin = max(0, start - edits - 1)
            if match := self.patterns[notice].search(line[begin : start + size + edits + 1]):
                ends[notice] = begin + match.end() - 1
                found.append(Match(notice, begin + match.start() + 1, ends[notice], sum(match.fuzzy_counts)))
        return found


@lru_cache(maxsize=2)
def _search(notices: tuple[str, ...], chars_per_edit: int) -> NoticeSearch:
    """One automaton per Python worker."""
    return NoticeSearch(notices, chars_per_edit)


def find_notices(
    docs: DataFrame, notices: Mapping[str, str] | None = None, text: str = "text", chars_per_edit: int = CHARS_PER_EDIT
) -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``, the license notices in each whole text.

    ``notices`` maps a notice, spelled as lower-case words, to its label. A match tells the
    notice and its label, its first word (from 0) and number of words in the text, the
    number of edits, and the words found. One edit is allowed for every ``chars_per_edit``
    characters of a notice; shorter ones must stand exactly.

    Null and empty texts have no words and no matches. Each row is searched by itself, so
    repeated rows get equal results and an empty table gives no rows; a text of any length
    is searched as a whole, in one pass. Existing columns of these two names are replaced.
    """
    labels = LICENSE_NAMES | LICENSE_NOTICES if notices is None else dict(notices)
    wanted = tuple(labels)

    def search(texts: pa.Array) -> pa.Array:
        finder = _search(wanted, chars_per_edit)
        counts, rows = [], []
        for content in texts.to_pylist():
            words = content.translate(WORD_BYTES).split()
            line = f" {b' '.join(words).decode()} "
            counts.append(len(words))
            rows.append(list(_rows(line, finder.find(line), labels)))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(rows, MATCHES)], ["n_words", "notices"])

    found = unused_name(docs, "found")
    searched = docs.withColumn(found, F.arrow_udf(search, f"n_words long, notices {MATCHES_SQL}")(utf8(F.col(text))))
    return searched.withColumns({"n_words": F.col(f"{found}.n_words"), "notices": F.col(f"{found}.notices")}).drop(found)


def _rows(line: str, matches: list[Match], labels: Mapping[str, str]) -> Iterator[dict]:
    """Matches in text order with their places in words, counted in one pass over the line."""
    at, spaces = 0, 0
    for match in sorted(matches, key=lambda m: (m.start, m.notice)):
        spaces += line.count(" ", at, match.start)
        at = match.start
        words = line[match.start : match.end]
        yield {
            "notice": match.notice,
            "label": labels[match.notice],
            "first_word": spaces - 1,
            "n_words": words.count(" ") + 1,
            "edits": match.edits,
            "found": words,
        }


def license_labels(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licenses that each text names: one row per document.

    ``n_base`` counts the places of the exact ``LICENSE_NAMES``, ``first_word`` and
    ``last_word`` are the smallest and largest start of these, and ``base_labels`` lists
    their labels. ``labels`` adds those of all other notices, and ``score`` is the share of
    unchanged characters in the best match, 0 without any.
    """
    found = find_notices(docs.select(id, text), text=text)
    named = F.filter("notices", lambda m: (m["edits"] == 0) & m["notice"].isin(*LICENSE_NAMES))
    starts = F.transform(named, lambda m: m["first_word"])

    def listed(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    unchanged = F.transform("notices", lambda m: 1 - m["edits"] / F.char_length(m["notice"]))
    return found.select(
        id,
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(unchanged), F.lit(0.0)).alias("score"),
    )


def run_license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document of ``documents``."""
    return license_labels(read_table(spark, tables_dir, "documents"))
