"""Grouped aggregates and column summaries.

Sums of money stay decimal, so they are exact and independent of the order in
which partial sums are combined; the output type is ``decimal(28,2)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import MONEY_SUM


def money_sum(col: str = "amount") -> Column:
    """Exact decimal sum; NULL values are ignored and an all-NULL group gives NULL."""
    return F.sum(F.col(col)).cast(MONEY_SUM)


def spend_by(df: DataFrame, keys: Sequence[str], name: str, value: str = "amount") -> DataFrame:
    """Sum of ``value`` per ``keys``, named ``name``."""
    return df.groupBy(*keys).agg(money_sum(value).alias(name))


def spend_by_org_state_media(df: DataFrame) -> DataFrame:
    """``sumMediaByOrg`` per organisation, federal state and outlet."""
    return spend_by(df, ["organisation", "federalState", "media"], "sumMediaByOrg")


def spend_by_media(df: DataFrame) -> DataFrame:
    """``sumMediaTotal`` per outlet."""
    return spend_by(df, ["media"], "sumMediaTotal")


def spend_by_media_org(df: DataFrame) -> DataFrame:
    """``sumAmountByOrg`` per outlet and organisation."""
    return spend_by(df, ["organisation", "media"], "sumAmountByOrg")


def spend_by_org(df: DataFrame) -> DataFrame:
    """``sumOrgTotal`` per organisation."""
    return spend_by(df, ["organisation"], "sumOrgTotal")


def spend_by_quarter(df: DataFrame) -> DataFrame:
    """Total per ``period``; NULL period is one group."""
    return spend_by(df, ["period"], "total")


def transfer_type_totals(df: DataFrame) -> DataFrame:
    """Number of payments and their amount per legal basis, NULL and unknown codes kept."""
    return df.groupBy("transferType").agg(
        F.count(F.lit(1)).alias("transfers"), money_sum().alias("amount")
    )


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col``."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One typed row per column: count, mean, sample stddev, min and max.

    All statistics come from a single aggregation pass. ``stddev`` is NULL when
    fewer than two values are present; NULL values are not counted.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    return df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def cluster_composition(df: DataFrame, tags: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Rows per cluster and tag values, by cluster then count descending."""
    return (
        df.groupBy(cluster, *tags)
        .count()
        .orderBy(F.col(cluster).asc(), F.col("count").desc(), *[F.col(t).asc() for t in tags])
    )


def position_averages(players: DataFrame, codes: int = 6) -> DataFrame:
    """Player-season rows and mean points, assists and rebounds per position
    code; every code from 0 to ``codes - 1`` gets a row (0 players and NULL
    means when none has that position)."""
    per_code = players.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("pointsPG").alias("avg_points"),
        F.avg("assistsPG").alias("avg_assists"),
        F.avg("reboundsPG").alias("avg_rebounds"),
    )
    all_codes = players.sparkSession.range(codes).select(F.col("id").cast("int").alias("position"))
    return all_codes.join(per_code, "position", "left").select(
        "position", F.coalesce("players", F.lit(0)).cast("long").alias("players"), "avg_points", "avg_assists", "avg_rebounds"
    )


def outcome_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Total, positive and correct row counts in one pass."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    )


def pivot_shares(df: DataFrame, row: str = "organisation", col: str = "media", value: str = "pct", values=None) -> DataFrame:
    """A wide report: one row per ``row``, one column per value of ``col``
    holding the summed ``value``, empty cells 0, ordered by ``row``.

    Pass ``values`` to skip the extra job that discovers them; for thousands
    of columns prefer the array form of the share matrix.
    """
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, list(values)) if values is not None else grouped.pivot(col)
    return pivoted.agg(F.sum(value)).na.fill(0).orderBy(row)
