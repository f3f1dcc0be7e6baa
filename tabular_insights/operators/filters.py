"""Row filters and projections. A row whose predicate is NULL is dropped
unless a function says otherwise."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legal bases of a transfer: 2 media cooperation, 4 subsidy, 31 licence fee.
TRANSFER_TYPES = {"cooperation": 2, "subsidy": 4, "fee": 31}

# Name fragments of the ministry cohort (federal ministries and the chancellery).
MINISTRY_KEYWORDS = ("ministerium", "kanzleramt")

# Weather-type flags that mark adverse weather; WT10 is not one of them.
ADVERSE_FLAGS = ("WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT07", "WT08", "WT11")


def filter_transfer_types(
    df: DataFrame,
    cooperation: bool = True,
    subsidy: bool = True,
    fee: bool = False,
    col: str = "transferType",
) -> DataFrame:
    """Keep the chosen legal bases by excluding the others.

    Exclusion keeps unknown codes and NULL, so the default (no licence fees)
    is ``transferType <> 31`` with NULL kept.
    """
    chosen = {"cooperation": cooperation, "subsidy": subsidy, "fee": fee}
    excluded = [TRANSFER_TYPES[k] for k, keep in chosen.items() if not keep]
    if not excluded:
        return df
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(*excluded))


def filter_region(df: DataFrame, col: str, code: str) -> DataFrame:
    """Exact match of a region code (``AT-6``, ``CA``); no trimming or case folding."""
    return df.filter(F.col(col) == F.lit(code))


def _contains_any(col: str, keywords: Iterable[str]):
    cond = None
    for k in keywords:
        c = F.col(col).contains(F.lit(k))
        cond = c if cond is None else (cond | c)
    return cond


def filter_keywords(df: DataFrame, col: str = "organisation", keywords: Sequence[str] = MINISTRY_KEYWORDS) -> DataFrame:
    """Keep rows whose ``col`` contains any keyword, case-sensitively."""
    return df.filter(_contains_any(col, keywords))


def exclude_keywords(
    df: DataFrame,
    col: str = "organisation",
    keywords: Sequence[str] = MINISTRY_KEYWORDS,
    match: str = "all",
) -> DataFrame:
    """The comparison cohort.

    ``match='all'`` removes only names containing every keyword, so a name with
    just one of them stays; ``match='any'`` removes names containing any keyword,
    the exact complement of :func:`filter_keywords`.
    """
    if match == "all":
        cond = None
        for k in keywords:
            c = F.col(col).contains(F.lit(k))
            cond = c if cond is None else (cond & c)
        return df.filter(~cond)
    if match == "any":
        return df.filter(~_contains_any(col, keywords))
    raise ValueError(f"match must be 'all' or 'any', not {match!r}")


def filter_periods(df: DataFrame, start: int = 20141, exclude: Sequence[int] = (20162,), col: str = "period") -> DataFrame:
    """Quarters from ``start`` on, skipping the ``exclude`` quarters (a handover)."""
    cond = F.col(col) >= F.lit(start)
    if exclude:
        cond = cond & ~F.col(col).isin(*exclude)
    return df.filter(cond)


def drop_cancelled(df: DataFrame, col: str = "CANCELLED") -> DataFrame:
    """Flown departures only: ``CANCELLED = 0``."""
    return df.filter(F.col(col) == F.lit(0.0))


def filter_airport_stations(df: DataFrame, col: str = "NAME", text: str = "AIR") -> DataFrame:
    """Stations whose name contains ``AIR``, case-sensitively (so ``FAIRVIEW`` too)."""
    return df.filter(F.col(col).contains(F.lit(text)))


def adverse_condition(prcp: str = "PRCP", flags: Sequence[str] = ADVERSE_FLAGS):
    """Precipitation above 0 or any adverse flag equal to 1; NULL counts as not adverse."""
    cond = F.coalesce(F.col(prcp) > 0, F.lit(False))
    for f in flags:
        cond = cond | F.coalesce(F.col(f) == 1, F.lit(False))
    return cond


def filter_adverse_weather(df: DataFrame) -> DataFrame:
    """Station-days with precipitation or an adverse weather-type flag."""
    return df.filter(adverse_condition())


def find_players(df: DataFrame, last_name=None, team=None) -> DataFrame:
    """Players whose surname or team equals the given value exactly.

    Either value may be absent; each may be a string or a Column (for example
    a scalar subquery).
    """
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    cond = F.lit(False)
    if last_name is not None:
        cond = cond | F.coalesce(F.col("lastName") == lit(last_name), F.lit(False))
    if team is not None:
        cond = cond | F.coalesce(F.col("team") == lit(team), F.lit(False))
    return df.filter(cond)


def filter_outcomes(scored: DataFrame, kind: str, label: str = "label", prediction: str = "prediction", cutoff: float = 0.5) -> DataFrame:
    """Correct rows, positive rows, or hits (positives scored at least ``cutoff``)."""
    if kind == "correct":
        return scored.filter(F.col(label) == F.col(prediction))
    if kind == "positive":
        return scored.filter(F.col(label) == 1)
    if kind == "hit":
        return scored.filter((F.col(label) == 1) & (F.col(prediction) >= cutoff))
    raise ValueError(f"unknown outcome kind {kind!r}")


def fill_missing(df: DataFrame, value: float = 0, cols: Sequence[str] | None = None) -> DataFrame:
    """Numeric NULL and NaN become ``value``; strings are untouched."""
    return df.na.fill(value, subset=list(cols)) if cols else df.na.fill(value)


def tag_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Add or replace ``col`` with one constant value."""
    return df.withColumn(col, F.lit(value))


def model_frame(df: DataFrame, label: str, features: Sequence[str], keys: Sequence[str] = (), label_name: str = "label") -> DataFrame:
    """The label (as a double named ``label_name``), the features in order, and
    the row keys that a split needs."""
    return df.select(*keys, F.col(label).cast("double").alias(label_name), *features)
