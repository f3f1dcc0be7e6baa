"""Per-run accuracies of repeated tree and forest fits, as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import describe_columns
from ..schemas import STABILITY_SAMPLES


def read_stability_samples(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV of ``treeSamples, forestSamples``, one run per line."""
    return spark.read.schema(STABILITY_SAMPLES).option("header", True).option("mode", "PERMISSIVE").csv(path)


def write_stability_samples(runs: DataFrame, path: str) -> None:
    """Write runs (``tree_accuracy``, ``forest_accuracy``) as the CSV that
    ``read_stability_samples`` reads."""
    columns = [F.col("tree_accuracy").alias("treeSamples"), F.col("forest_accuracy").alias("forestSamples")]
    runs.select(*columns).write.option("header", True).csv(path)


def stability_spread(samples: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each model's accuracy."""
    return describe_columns(samples, ["treeSamples", "forestSamples"])
