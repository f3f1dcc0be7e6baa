"""Session helpers: the shared scratch folder and lineage cuts.

Written tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh temporary folder of its own, as in tests on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tabular-insights-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the scratch folder for one run's output."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where two branches of a plan must see exactly the same rows (for
    example ids assigned from partition positions), and survives the loss of
    an executor, unlike a local checkpoint.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class cached:
    """Keep a table that several actions reuse, and release it afterwards.

    ``with cached(df) as d: ...`` persists ``df`` (memory, spilling to disk)
    for the block and unpersists it on exit.
    """

    def __init__(self, df: DataFrame):
        from pyspark import StorageLevel

        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table at ``path`` (optionally partitioned) and
    return the path. The default mode refuses to replace an existing table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
