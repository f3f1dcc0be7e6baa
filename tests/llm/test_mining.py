"""License notices, phrases and vector clusters against brute force, with odd rows.

All texts and vectors are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from math import floor

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabular_insights.llm import centroids, license_notices, phrases

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def notice_texts():
    rng = random.Random(3)
    filler = "the license mit gnu general public apache cc by é İ x2 software".split()
    texts = [None, "", "...", "MIT License", "Cc-By cc by, CC\nBY", "exit license; an IT license", "The GNU General\n  Public-License (v3) and GNU general public license"]
    texts += [" ".join(rng.choices(filler, k=60)) for _ in range(40)]
    return texts + ["mit license " * 30_000 + "apache license"]


def test_license_names_equal_brute_force(spark):
    texts = notice_texts()
    frame = spark.createDataFrame([(k, t, 7, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_words int, notices string")
    got = {r.doc_id: r for r in license_notices.license_labels(frame).collect()}
    for number, text in enumerate(texts):
        words = WORD.findall(ascii_lower(text))
        places = [(k, label) for name, label in license_notices.LICENSE_NAMES.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()]
        row = got[number]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score == 1 or not places)
    assert license_notices.license_labels(frame.limit(0)).count() == 0


def edit_distance(a, b):
    above = list(range(len(b) + 1))
    for row, x in enumerate(a, 1):
        line = [row]
        for k, y in enumerate(b):
            line.append(min(above[k] + (x != y), above[k + 1] + 1, line[k] + 1))
        above = line
    return above[-1]


@given(st.integers(0, 10_000))
@settings(max_examples=200, deadline=None)
def test_edited_notices_are_found_within_the_bound(seed):
    rng = random.Random(seed)
    notice = rng.choice([n for n in license_notices.LICENSE_NOTICES if len(n) > 30])
    letters, allowed = list(notice), len(notice) // license_notices.CHARS_PER_EDIT
    for _ in range(rng.randrange(allowed + 1)):
        at = rng.randrange(1, len(letters) - 1)
        letters[at : at + rng.randrange(2)] = rng.choice(["", "q", "z"])
    edited = "".join(letters)
    search = license_notices.NoticeSearch((notice,))
    (match,) = search.find(f" before that {edited} and after ")
    assert match.edits <= allowed and edit_distance(edited, notice) >= match.edits
    assert search.find(" " + " ".join(reversed(notice.split())) + " ") == []


def brute_phrases(rows, least, top, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", ascii_lower(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        kept = []
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}:
                inside[part] = max(inside[part], a)
        for p, a in frequent.items():
            score, _, l, r = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            if inside[p] < a:
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return out


@pytest.mark.parametrize("trigger, longest_chunk", [(64, 4_096), (2, 20)])
def test_collocations_equal_brute_force(spark, monkeypatch, trigger, longest_chunk):
    monkeypatch.setattr(phrases, "TRIGGER", trigger)
    monkeypatch.setattr(phrases, "SHORTEST_CHUNK", min(16, trigger))
    monkeypatch.setattr(phrases, "LONGEST_CHUNK", longest_chunk)
    rng = random.Random(8)
    words = ["Ab", "ab", "C", "dé", "É", "x\x00y", "f g", "h", "ij", "(k)"]
    passage = "new york city hall opens at noon, they say. New York City is big"
    rows = []
    for _ in range(120):
        text = " ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", ".\n", "\t", "  ", "\r"]) for _ in range(rng.randrange(150)))
        rows.append((text + (passage if rng.random() < 0.3 else ""), rng.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", None), (" . ", "fr"), *rows[:20], ("ab ab " * 5_000, "de")]
    frame = spark.createDataFrame([(*r, 1, "z") for r in rows], "text string, lang string, f int, phrase string")
    got = [tuple(r) for r in phrases.collocations(frame, min_count=10, top=50).collect()]
    assert sorted(got) == sorted(brute_phrases(rows, 10, 50)) and len(got) > 60
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    from pyspark.sql import functions as F

    a, n, least = 9_000_000_000_000_007, 90_000_000_000_000_011, 8_999_999_999_999_999
    row = spark.createDataFrame([(a, n, least)], "a long, n long, l long")
    product = F.lit(1000).cast("decimal(4,0)") * (phrases._whole(F.col("a")) * phrases._whole(F.col("n")))
    assert row.select(F.call_function("div", product, phrases._whole(F.col("l")) * phrases._whole(F.col("l")))).first()[0] == 1000 * a * n // (least * least)


def brute_clusters(vectors, k, rounds):
    points = {i: [floor(1024 * x) for x in v] for i, v in enumerate(v for _, v in vectors)}
    ids = [i for i, _ in vectors]
    order = sorted((hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), p) for i, p in points.items() if ids[i] is not None)
    centres = [p for _, p in order[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres)) for i, p in points.items()}

    for _ in range(rounds):
        owner = assign()
        for n in range(len(centres)):
            own = [points[i] for i, (_, c) in owner.items() if c == n]
            if own:
                centres[n] = [sum(c) // len(own) for c in zip(*own)]
    total = sum(d for d, _ in assign().values())
    return [(ids[i], c, d, sum(e for e, o in assign().values() if o == c), total, hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, (d, c) in assign().items()]


@pytest.mark.parametrize("rounds", [10, 2])
def test_clusters_equal_brute_force(spark, rounds):
    rng = np.random.default_rng(4)
    good = [(int(i), [float(x) for x in rng.normal(rng.integers(3), 0.4, 4).astype(np.float32)]) for i in range(90)]
    good += [(200 + i, [0.5, -0.5, 0.25, 0.0]) for i in range(30)] + [good[0], (None, [1.0, 1.0, 1.0, 1.0])]
    bad = [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0, None, 1.0, 1.0]), (304, [float("nan")] * 4), (305, [1.0, float("-inf"), 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in good + bad], "vec_id long, embedding array<float>, cluster int, point string")
    got = [tuple(r) for r in centroids.cluster_vectors(frame, rounds=rounds, dimensions=4, clusters=5).collect()]
    assert sorted(got, key=str) == sorted(brute_clusters(good, 5, rounds), key=str)
    assert centroids.cluster_vectors(frame.limit(0), dimensions=4).count() == 0
    assert centroids.cluster_vectors(frame.where("vec_id < 3"), dimensions=4).agg({"distance": "sum"}).first()[0] == 0


def test_pivots_spare_distances():
    rng = np.random.default_rng(1)
    centres = rng.integers(-5000, 5000, (8, 16))
    points = centres[rng.integers(0, 8, 4000)] + rng.integers(-50, 50, (4000, 16))
    to_pivots = np.sqrt([centroids.squared_distances(points, c) for c in centres]).T
    cluster, best, measured = centroids.nearest(points, to_pivots, centres, centres)
    every = np.array([centroids.squared_distances(points, c) for c in centres])
    assert (best == every.min(axis=0)).all() and (cluster == every.argmin(axis=0)).all()
    assert measured < 2 * len(points)
