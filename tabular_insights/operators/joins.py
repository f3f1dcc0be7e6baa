"""Join helpers."""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest side that is shipped whole to every executor: rows, and bytes of
# its values (string lengths plus eight bytes per other value and row).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _size(df: DataFrame) -> tuple[int, int]:
    """Rows and bytes: string lengths plus eight bytes per other value and per row."""
    strings = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    fixed = 8 * (1 + len(df.schema.fields) - len(strings))
    total = sum(strings[1:], strings[0]) if strings else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("s")).first()
    n = int(row["n"])
    return n, n * fixed + int(row["s"] or 0)


def value_bytes(df: DataFrame) -> int:
    """Exact bytes of the string values plus eight per other value and row."""
    return _size(df)[1]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast after checking its size.

    One job counts rows and bytes where they lie. Inputs over either limit are left to
    Spark's own choice (a shuffled join, re-planned at run time by adaptive execution, which
    also splits skewed partitions).
    """
    rows, size = _size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def spread(df: DataFrame, min_partitions: int | None = None, part_rows: int | None = None) -> DataFrame:
    """Give every core work when an input arrives in fewer partitions than
    twice the number of tasks the cluster runs at once (a few small files).
    An input that already has that many partitions passes unchanged, so large
    scans add no shuffle. Used on the narrow side of a fan-out join, before
    the rows multiply.

    With ``part_rows``, there are also enough partitions for each to hold about
    that many rows at most. Rows that are kept in memory need this: a file's
    partitions are cut by compressed size and may hold many millions."""
    try:
        target = min_partitions or 2 * df.sparkSession.sparkContext.defaultParallelism
        if part_rows:
            target = max(target, -(-df.count() // part_rows))
        current = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without RDD access (Spark Connect) leave partitioning to Spark.
        return df
    if current >= target:
        return df
    return df.repartition(target)
