"""Quality classifier learned from trusted positives and unlabelled text.

Good documents that somebody vouched for are the positives; all other text is a mixture
of good and bad in unknown proportion. The classifier minimises the non-negative
unbiased risk of positive-unlabelled learning (Kiryo et al., 2017): the loss of calling
unlabelled text bad, less the part of it that is due to the good texts among it, is not
allowed to fall below zero. The share of good text, the class prior, is estimated from
the same samples.

A document is described by ten measures of its whole text, each cut into bins at outer and
middle quantiles of the positives, and by its words, hashed into groups. The model is linear
in the bins and in the share of words in each group.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.tables import unused_name, utf8
from tabular_insights.session import read_table

# Largest numbers of positive and of unlabelled documents that the model is fitted on.
POSITIVES = 10_000
UNLABELLED = 10_000
# Groups into which words are hashed, and the weight of their shares against the bins.
WORD_GROUPS = 256
WORD_WEIGHT = 2.0
# Where the positives' measures are cut into bins: two on either side hold the extremes.
EDGES = (0.003, 0.03, 0.5, 0.97, 0.997)
STEPS = 400
LEARNING_RATE = 0.05
DECAY = 1e-4
# Smallest share of the positives that may estimate the class prior.
PRIOR_MASS = 0.2

UPPER_CASE = np.array([65 <= b <= 90 for b in range(256)])
LOWER_CASE = np.array([97 <= b <= 122 for b in range(256)])
DIGITS = np.array([48 <= b <= 57 for b in range(256)])
STOPS = np.array([chr(b) in ".,;:?" for b in range(256)])
SYMBOLS = np.array([b > 32 and b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:?!'\"()-" for b in range(256)])


def measures(text: bytes) -> list[float]:
    """Style measures of a whole text: size, casing, signs, word length, repetition."""
    bytes_seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = text.split(b"\n")
    n = max(1, len(words))
    upper, lower = int(bytes_seen[UPPER_CASE].sum()), int(bytes_seen[LOWER_CASE].sum())
    return [
        float(np.log1p(len(words))),
        upper / max(1, upper + lower),
        int(bytes_seen[DIGITS].sum()) / max(1, len(text)),
        int(bytes_seen[STOPS].sum()) / n,
        int(bytes_seen[33]) / n,
        int(bytes_seen[SYMBOLS].sum()) / n,
        (len(text) - int(bytes_seen[[9, 10, 11, 12, 13, 32]].sum())) / n,
        sum(map(eq, words, words[1:])) / n,
        float(np.log1p(len(set(words))) / np.log1p(n)),
        1 - len(set(lines)) / len(lines),
    ]


MEASURES = len(measures(b""))


def description(text: bytes) -> np.ndarray:
    """The measures of a text, then for each group of words the root of its share."""
    groups = np.fromiter((crc32(word) % WORD_GROUPS for word in text.lower().split()), np.int64)
    shares = np.bincount(groups, minlength=WORD_GROUPS) / max(1, len(groups))
    return np.r_[measures(text), np.sqrt(shares)]


def descriptions(texts: pa.Array) -> np.ndarray:
    """One row per text."""
    rows = np.empty((len(texts), MEASURES + WORD_GROUPS), np.float32)
    for row, text in enumerate(texts):
        rows[row] = description(text.as_py())
    return rows


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``edges`` has the inner bin edges of each measure."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each described document is good."""
        return 1 / (1 + np.exp(-(features(rows, self.edges) @ self.weights + self.bias)))


def features(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """What the model is linear in: the bins of the measures, then the weighted word shares."""
    return np.hstack([one_hot(rows[:, : len(edges)], edges), WORD_WEIGHT * rows[:, len(edges) :]])


def one_hot(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A column of zeros and ones for every bin of every measure."""
    bins = np.stack([np.searchsorted(e, column, "right") for e, column in zip(edges, rows.T)], axis=1)
    return np.eye(edges.shape[1] + 1, dtype=np.float64)[bins].reshape(len(rows), -1)


def descend(good: np.ndarray, mixed: np.ndarray, share: float, steps: int = STEPS) -> np.ndarray:
    """Weights, and last the bias, with the least non-negative unbiased risk for a class
    prior of ``share``."""
    good, mixed = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (good, mixed))
    parameters = np.zeros(good.shape[1])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        at_good, at_mixed = (x @ parameters.astype(np.float32) for x in (good, mixed))
        # Sigmoid loss: calling a row bad costs s, calling it good 1 - s. It is bounded, so
        # a prior that is slightly off does not outweigh everything else.
        s_good, s_mixed = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_mixed))
        pull_good, pull_mixed = ((s * (1 - s)) @ x / len(x) for x, s in ((good, s_good), (mixed, s_mixed)))
        bad_slope = pull_mixed - share * pull_good
        slope = bad_slope - share * pull_good if s_mixed.mean() >= share * s_good.mean() else -bad_slope
        slope = slope + DECAY * parameters
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        parameters -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return parameters


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good text among the unlabelled rows.

    A first model, for which the prior does not matter, ranks documents by how much they
    look like the positives. Above a score that only good text reaches, the unlabelled rows'
    frequency is the prior times that of the positives; bad text can only add to it. The
    ratio at the score where it is surely smallest, sampling errors allowed for, is therefore
    the estimate (best bin estimation; Garg et al., 2021). It is taken on rows that the first
    model has not seen.
    """
    weights = descend(good[::2], mixed[::2], 0.5)
    p, u = (np.sort(x[1::2] @ weights[:-1]) for x in (good, mixed))
    if not len(p) or not len(u):
        return 0.5
    cuts = p[: max(1, int((1 - PRIOR_MASS) * len(p)))]
    above_p, above_u = (1 - np.searchsorted(x, cuts) / len(x) for x in (p, u))
    error = 1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u))
    best = np.argmin((above_u + error) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.99))


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, measured: int = MEASURES) -> QualityModel:
    """Fit the model on descriptions of positive and of unlabelled documents.

    The first ``measured`` columns are measures. Without any positive or unlabelled rows the
    model scores every document 0.5.
    """
    if not len(positives) or not len(unlabelled):
        width = measured * (len(EDGES) + 1) + positives.shape[1] - measured
        return QualityModel(np.zeros((measured, len(EDGES))), np.zeros(width), 0.0, 0.5)
    edges = np.quantile(positives[:, :measured], EDGES, axis=0).T
    good, mixed = features(positives, edges), features(unlabelled, edges)
    share = estimate_prior(good, mixed) if prior is None else prior
    parameters = descend(good, mixed, share)
    return QualityModel(edges, parameters[:-1], float(parameters[-1]), share)


def held_out(id: Column) -> Column:
    """Whether a document's label is kept for evaluation: a third, by CRC-32 of the id."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", positives: int = POSITIVES, unlabelled: int = UNLABELLED
) -> QualityModel:
    """Fit on documents outside the held-out third.

    ``labels`` has doc_id and quality. Positives are documents whose every label is 1;
    documents without any label are the unlabelled text. At most ``positives`` and
    ``unlabelled`` of them, the first in hash order, are read; their descriptions reach the
    driver.
    """
    rated = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("rated_id")).agg(F.min("quality").alias("rating"))
    ids = docs.select(F.col(id).alias("own_id")).where(F.col("own_id").isNotNull() & ~held_out(F.col("own_id"))).distinct()
    known = ids.join(rated, ids.own_id == rated.rated_id, "left")
    order = F.xxhash64("own_id"), F.col("own_id")
    good = known.where("rating = 1").orderBy(*order).limit(positives).select("own_id", F.lit(True).alias("good"))
    mixed = known.where("rated_id is null").orderBy(*order).limit(unlabelled).select("own_id", F.lit(False).alias("good"))

    def describe(texts: pa.Array) -> pa.Array:
        return pa.array(list(descriptions(texts)), pa.list_(pa.float32()))

    chosen = F.broadcast(good.unionByName(mixed))
    sample = docs.select(F.col(id).alias("doc"), utf8(F.col(text)).alias("bytes")).join(chosen, F.col("doc") == F.col("own_id"))
    rows = sample.select("doc", "good", F.arrow_udf(describe, "array<float>")("bytes").alias("x")).toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, MEASURES + WORD_GROUPS), np.float32)
    # Sums of floating-point numbers depend on their order, so it is fixed.
    order = np.lexsort((*x[:, :MEASURES].T, rows["doc"].to_numpy()))
    x, side = x[order], rows["good"].to_numpy()[order].astype(bool)
    return fit(x[side], x[~side])


def with_score(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability, in column ``name``, that each text is good.

    Only the text is looked at, all of it, however long. Null counts as empty, and empty texts
    are scored like any other. An empty table gives no rows; a column ``name`` is replaced.
    """

    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(descriptions(texts)).astype(np.float64))

    return docs.withColumn(name, F.arrow_udf(of_texts, "double")(utf8(F.col(text))))


def keep_good(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the classifier takes for good, with unchanged columns."""
    score = unused_name(docs, "quality_score")
    return with_score(docs, train(docs, labels, id, text), text, score).where(F.col(score) >= 0.5).drop(score)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with a third of the labels held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_score(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
