"""Running spending totals per quarter and transfer type over the transfer feed.

A streaming aggregation without a watermark keeps every (period,
transferType) group in the state store, so rows that arrive late for an early
quarter still count. In update mode each micro-batch carries only the groups
it changed, with their new running totals; ``foreachBatch`` merges them into
the result table, written as one version per batch id. A batch that runs
again after a restart rewrites its own version, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import money_sum
from ..schemas import TRANSFERS
from ..session import scratch_path

KEYS = ["period", "transferType"]
COLUMNS = KEYS + ["transfers", "amount"]


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


SCHEMA = "period int, transferType int, transfers bigint, amount decimal(28,2)"


def read_spend_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete version of the running-totals table (empty before
    the first batch)."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.parquet(f"{table.rstrip('/')}/version={versions[-1]}").select(*COLUMNS)


def _merge(table: str):
    def each(updates: DataFrame, batch_id: int):
        spark = updates.sparkSession
        previous = [v for v in _versions(spark, table) if v < batch_id]
        merged = updates.select(*COLUMNS)
        if previous:
            old = spark.read.parquet(f"{table.rstrip('/')}/version={previous[-1]}").select(*COLUMNS)
            cond = [old[k].eqNullSafe(merged[k]) for k in KEYS]
            merged = old.join(merged, cond, "left_anti").unionByName(merged)
        merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/version={batch_id}")

    return each


def start_spend_by_quarter(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True, timeout=None,
                           pattern: str | None = None):
    """Run the running-totals stream from the transfer files landed in the
    folder ``source`` (those matching ``pattern``, if given) into ``table``."""
    reader = spark.readStream.schema(TRANSFERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    rows = reader.parquet(source)
    totals = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("transfers"), money_sum().alias("amount"))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_merge(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def run_stream_spend_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the transfers table into a fresh running-totals table and returns it."""
    root = scratch_path(spark, "spend-by-quarter")
    # The braces make the table a glob pattern, which holds for one file and for a folder of parts.
    source = f"{tables_dir.rstrip('/')}/{{transfers.parquet}}"
    start_spend_by_quarter(spark, source, f"{root}/table", f"{root}/checkpoint")
    return read_spend_table(spark, f"{root}/table")
