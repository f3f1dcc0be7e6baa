"""Public media-spending transfer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TRANSFERS


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV report files with the fixed six-column schema.

    Columns bind by position; the header line is skipped, a field that does not
    parse becomes NULL and its row is kept. Nothing is trimmed, folded,
    normalised, filtered or de-duplicated.
    """
    return (
        spark.read.schema(TRANSFERS)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def load_transfers(df: DataFrame) -> DataFrame:
    """The typed transfers table from rows as landed, every row kept."""
    return conform(df, TRANSFERS)
