"""Clustering helpers around MLlib k-means.

Distances to a small set of centres are computed with higher-order array
functions inside the JVM; the centres reach every task as one scalar
subquery (k rows folded into one value), never through a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isclose

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cached, materialize


def squared_distance(x: Column, c: Column) -> Column:
    """Squared Euclidean distance between two equally long double arrays."""
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def centres_literal(centres: Sequence[Sequence[float]]) -> Column:
    """Given centres as an array of ``(cluster, centre)`` structs, cluster = list index."""
    return F.array(
        *[
            F.struct(F.lit(i).alias("cluster"), F.array(*[F.lit(float(v)) for v in c]).alias("centre"))
            for i, c in enumerate(centres)
        ]
    )


def centres_of(points: DataFrame, x: str = "x", cluster: str = "cluster") -> DataFrame:
    """Mean of each cluster's points: ``(cluster, centre array, size)``."""
    vec = F.col("_v")
    return (
        points.select(cluster, F.col(x), _to_vector(x).alias("_v"))
        .groupBy(cluster)
        .agg(Summarizer.mean(vec).alias("_m"), F.count(F.lit(1)).alias("size"))
        .select(F.col(cluster).cast("int").alias("cluster"), vector_to_array("_m").alias("centre"), "size")
    )


def _to_vector(x: str) -> Column:
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.col(x))


def centres_value(centres: DataFrame) -> Column:
    """All centres as one scalar value: an array of ``(cluster, centre)`` structs."""
    return centres.select(F.collect_list(F.struct("cluster", "centre"))).scalar()


def nearest(x: Column, centres: Column) -> Column:
    """Struct ``(cost, cluster)`` of the nearest centre; the lowest cluster wins ties."""
    scored = F.transform(
        centres, lambda s: F.struct(squared_distance(x, s["centre"]).alias("cost"), s["cluster"].alias("cluster"))
    )
    return F.array_min(scored)


def assign(points: DataFrame, centres: Column, x: str = "x") -> DataFrame:
    """Add ``cluster`` and ``cost`` (squared distance) of the nearest centre."""
    # The centres are bound to a column first: a subquery may not appear
    # inside a higher-order function.
    n = nearest(F.col(x), F.col("_centres"))
    return points.withColumn("_centres", centres).withColumn("_n", n).withColumns(
        {"cluster": F.col("_n.cluster").cast("int"), "cost": F.col("_n.cost")}
    ).drop("_n", "_centres")


def settle(points: DataFrame, x: str = "x") -> DataFrame:
    """Lloyd steps from a fitted assignment until the clusters no longer change.

    MLlib stops once its centres move less than the tolerance, which can leave a
    point nearer another cluster's mean. Each step here assigns every point to the
    nearest mean and computes the new means in one aggregation; only these few
    vectors reach the driver. The total cost falls with every change, so the steps
    end by themselves, and then every point is nearest the mean of its own cluster.
    """
    spark = points.sparkSession

    def means(df: DataFrame) -> list[tuple]:
        return sorted((r["cluster"], r["centre"], r["size"]) for r in centres_of(df, x).collect())

    def same(a: list[tuple], b: list[tuple]) -> bool:
        # Means of equal clusters differ at most in the order their sums were added.
        return [(c, n) for c, _, n in a] == [(c, n) for c, _, n in b] and all(
            isclose(p, q, rel_tol=1e-11, abs_tol=1e-12) for (_, u, _), (_, v, _) in zip(a, b) for p, q in zip(u, v)
        )

    with cached(points) as kept:
        now, assigned = means(kept), kept
        while now:
            centres = centres_value(spark.createDataFrame([(c, v) for c, v, _ in now], "cluster int, centre array<double>"))
            assigned = assign(kept.drop("cluster"), centres, x).drop("cost")
            after = means(assigned)
            if same(now, after):
                break
            now = after
        return materialize(assigned)


def with_own_cost(points: DataFrame, x: str = "x") -> DataFrame:
    """Add ``cost``, the squared distance to the mean of the point's own cluster."""
    centres = centres_of(points, x).select("cluster", F.col("centre").alias("_c"))
    return points.join(F.broadcast(centres), "cluster").withColumn("cost", squared_distance(F.col(x), F.col("_c"))).drop("_c")


def clustering_cost(points: DataFrame, centres: Sequence[Sequence[float]], x: str = "x") -> tuple[DataFrame, Column]:
    """Per-row squared distance to the nearest of the given centres, and the
    total cost as an aggregate expression over the result."""
    return assign(points, centres_literal(centres), x), F.sum("cost")


def cluster_summary(points: DataFrame, x: str = "x") -> DataFrame:
    """Centres (the mean of each cluster's points) and cluster sizes."""
    return centres_of(points, x).orderBy("cluster")
