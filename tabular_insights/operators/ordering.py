"""Order-dependent computations without a single-partition window.

Rows are range-partitioned and sorted across the cluster; a value that depends
on every earlier row (a position, a running total) is its running value inside
its partition plus the totals of all earlier partitions. Only one row per
partition ever meets in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def prefix_sums(df: DataFrame, order: Sequence[Column], values: Sequence[str], suffix: str = "_before") -> DataFrame:
    """Add, for each of ``values``, the sum over all rows strictly earlier in
    ``order`` (which must be total for the result to be deterministic)."""
    tagged = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    totals = tagged.groupBy("_part").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values])
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{v}{suffix}") for v in values],
    )
