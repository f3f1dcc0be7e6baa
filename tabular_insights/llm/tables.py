"""Shared helpers: intermediate tables and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.session import scratch_path

WHITESPACE = " \t\n\x0b\f\r"
# Rows, and bytes of their values written as JSON, that are small enough to send to every
# executor.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 1024 * 1024
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation of what came before.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows and ``max_bytes`` bytes,
    else unchanged.

    Meant for written tables, which are cheap to count. Larger ones are left to a shuffled
    join, whose skewed partitions Spark splits.
    """
    if df.count() > max_rows:
        return df
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def utf8(text: Column) -> Column:
    """The UTF-8 bytes of a text column; null becomes empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
