"""Exact k-means clustering of integer vectors with a table of pivot distances.

The distances of every vector to a few fixed pivots are computed once and stored beside
the vector (LAESA; Micó, Oncina and Vidal, 1994). By the triangle inequality, a vector and
a centroid are at least as far apart as their distances to any one pivot differ. In every
round these differences bound all centroids from below, and only centroids that could still
be the nearest get an exact distance.

Components are integers, so distances, sums and centroids are exact and do not depend on
how the vectors are dealt to tasks. A round sends one sum per cluster and component of
every task through the shuffle, and never a vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.tables import saved
from tabular_insights.session import read_table

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Largest size of a component, which keeps squared distances within 64 bits.
LARGEST = (1 << 27) - 1
# Allowance for rounding in the stored distances, relative to their size.
ROUNDING = 1e-12


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distance of every row to one centre."""
    apart = points.astype(np.int64) - centre
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centre of each row, its squared distance, and how many distances it took.

    ``to_pivots`` has each row's distances to ``pivots``. Of equally near centres the one
    with the smallest number wins.
    """
    gaps = np.sqrt([squared_distances(pivots, centre) for centre in centres])
    bounds = np.max([abs(to_pivots[:, [p]] - gaps[:, p]) for p in range(len(pivots))], axis=0)
    bounds -= ROUNDING * (to_pivots.max(initial=0) + gaps.max(initial=0))
    cluster = bounds.argmin(axis=1)
    first = cluster.copy()
    best = np.zeros(len(points), dtype=np.int64)
    for number, centre in enumerate(centres):
        rows = np.flatnonzero(first == number)
        best[rows] = squared_distances(points[rows], centre)
    measured = len(points)
    for number, centre in enumerate(centres):
        rows = np.flatnonzero((first != number) & (bounds[:, number] <= np.sqrt(best) * (1 + ROUNDING)))
        distance = squared_distances(points[rows], centre)
        nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
        best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], number
        measured += len(rows)
    return cluster, best, measured


def integer_vectors(vectors: DataFrame, id: str, vector: str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``point``: the whole numbers below ``scale`` times each component.

    Only vectors with exactly ``dimensions`` components, all of them finite, are kept.
    Numbers beyond ``LARGEST`` are set to it.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.where((F.size(vector) == dimensions) & finite).select(F.col(id).cast("long").alias("vec_id"), whole.alias("point"))


def starting_centres(points: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The points whose ids have the smallest hashes with ``seed``, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = points.where("vec_id is not null").orderBy(order, "point").limit(clusters).collect()
    return np.array([row["point"] for row in rows], dtype=np.int64)


def _matrix(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(rows, -1)


def pivot_table(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``points`` with ``to_pivots``, each one's distances to the pivots, as a written table."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("point"), np.int64, len(batch))
            table = np.sqrt([squared_distances(own, pivot) for pivot in pivots]).T
            distances = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, distances], [*batch.schema.names, "to_pivots"])

    return saved(points.mapInArrow(measure, "vec_id long, point array<int>, to_pivots array<double>"), "pivot-distances")


def _sums(table: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of each component for every cluster with vectors."""
    width = centres.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64)
        for batch in batches:
            points = _matrix(batch.column("point"), np.int64, len(batch))
            cluster, _, _ = nearest(points, _matrix(batch.column("to_pivots"), np.float64, len(batch)), centres, pivots)
            counts += np.bincount(cluster, minlength=len(centres))
            np.add.at(sums, cluster, points)
        some = np.flatnonzero(counts)
        places = np.tile(np.arange(width), len(some))
        columns = [np.repeat(some, width), places, np.repeat(counts[some], width), sums[some].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "place", "n", "total"])

    parts = table.mapInArrow(add_up, "cluster long, place long, n long, total long")
    rows = parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    found: dict[int, tuple[int, list[int]]] = {}
    for row in sorted(rows, key=lambda r: r["place"]):
        found.setdefault(row["cluster"], (row["n"], []))[1].append(int(row["total"]))
    return found


def cluster_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
    dimensions: int = DIMENSIONS, scale: int = SCALE,
) -> DataFrame:
    """Cluster vectors by a fixed number of exact k-means rounds.

    Each round assigns every vector to its nearest centroid and replaces each centroid by
    the whole numbers below the mean of its vectors; a centroid without vectors stays. The
    rounds end early once no centroid changes. Returns one row per kept vector: the id,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over its cluster and over all) and ``centroid_sha256``, the hash of its
    centroid's components.

    Vectors of another length, null ones and ones with a null, infinite or NaN component
    are left out (see ``integer_vectors``). Repeated rows each count and each get a row; a
    vector without an id is clustered but never a start. With fewer vectors than
    ``clusters``, each starts a cluster; a table without any that can start one, such as an
    empty table, gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    points = integer_vectors(vectors, id, vector, dimensions, scale)
    pivots = starting_centres(points, clusters, seed)
    if not len(pivots):
        return spark.createDataFrame([], schema).withColumnRenamed("vec_id", id)
    table, centres = pivot_table(points, pivots), pivots
    for _ in range(rounds):
        moved = centres.copy()
        for number, (n, totals) in _sums(table, centres, pivots).items():
            moved[number] = [total // n for total in totals]
        if (moved == centres).all():
            break
        centres = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, distances = _matrix(batch.column("point"), np.int64, len(batch)), _matrix(batch.column("to_pivots"), np.float64, len(batch))
            cluster, best, _ = nearest(points, distances, centres, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(best)], ["vec_id", "cluster", "distance"])

    assigned = saved(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "nearest-centroids")
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    facts = spark.createDataFrame([(c, total, sum(sums.values()), hashes[c]) for c, total in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(F.col("vec_id").alias(id), *[c.split()[0] for c in schema.split(", ")[1:]])


def run_vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all vectors of ``embeddings``."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
