"""Ordered reports, top-k lists and plot series.

A limit always follows its ``orderBy`` directly, so Spark plans a distributed
top-k (``TakeOrderedAndProject``) instead of a full sort; rank numbers are then
assigned over at most ``n`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import format_money, format_share


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a given order, for display."""
    return df.orderBy(*order_by).limit(n)


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1 in that order.

    ``order`` must be total (end with a unique key) for the result to be
    deterministic.
    """
    top = preview(df, order, n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_report(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """A fully ordered report."""
    return df.orderBy(*keys)


def top_shares(shares: DataFrame, min_pct: float = 5.0, min_total: float = 50000.0, n: int = 100) -> DataFrame:
    """Payers with at least ``min_pct`` of an outlet's income, for outlets of at
    least ``min_total``, tested on unrounded numbers; the first ``n`` by outlet
    income, organisation, share, outlet and state."""
    kept = shares.filter((F.col("pct") >= F.lit(min_pct)) & (F.col("sumMediaTotal") >= F.lit(min_total)))
    order = [
        F.col("sumMediaTotal").desc(),
        F.col("organisation").asc(),
        F.col("pct").desc(),
        F.col("media").asc_nulls_first(),
        F.col("federalState").asc_nulls_first(),
    ]
    return ranked_top(kept, order, n).select(
        "rank", "media", "organisation", "federalState", "sumMediaByOrg", "sumMediaTotal", "pct"
    )


def format_report(df: DataFrame, money: Sequence[str] = ("sumMediaByOrg", "sumMediaTotal"), share: str = "pct", digits: int = 1) -> DataFrame:
    """Printable strings: money with separators and no decimals, the share with
    ``digits`` decimals. Applied last, after every filter on the raw numbers."""
    return df.withColumns({m: format_money(m) for m in money} | {share: format_share(share, digits)})


def prediction_series(scored: DataFrame, order_by: str = "prediction", n: int = 200, extra: Sequence[str] = ("label", "prediction"), tiebreak: Sequence[str] = ()) -> DataFrame:
    """``(x, label, prediction)`` for the first ``n`` rows by ``order_by``, x from 0."""
    order = [F.col(order_by).asc(), *[F.col(t).asc() for t in tiebreak]]
    top = preview(scored, order, n)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("x"), *extra
    )


def comparison_series(df: DataFrame, x: str, cols: Sequence[str]) -> DataFrame:
    """Named series over a shared index, as rows ``(x, series, y)``."""
    return df.unpivot([x], list(cols), "series", "y").select(x, "series", F.col("y").cast("double").alias("y"))
