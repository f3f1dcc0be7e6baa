"""Scheduled departures and daily station weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hhmm_to_hour
from ..schemas import FLIGHTS, WEATHER
from .transfers import conform


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL when NULL, empty, in another layout
    or impossible (such as 2017-02-30)."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def _read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    # Lines may end with a comma; PERMISSIVE mode drops the extra empty token
    # instead of discarding the line.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Headed flight CSV files: 17 fields by position, quoted ``HHMM`` times."""
    return _read_csv(spark, path, FLIGHTS)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Headed daily station weather CSV files: 21 fields by position."""
    return _read_csv(spark, path, WEATHER)


FLIGHT_OUTPUT = [
    "YEAR", "QUARTER", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE", "flight_date",
    "AIRLINE_ID", "ORIGIN_AIRPORT_ID", "ORIGIN_STATE_ABR", "DEST_AIRPORT_ID", "CRS_DEP_TIME",
    "DEP_DELAY", "DEP_DELAY_NEW", "CRS_ARR_TIME", "CANCELLED", "DISTANCE", "DISTANCE_GROUP",
]


def select_renamed(df: DataFrame, names, renames: dict[str, str]) -> DataFrame:
    # Spark resolves names case-insensitively, so a derived column whose name
    # differs from an input column only by case is built under an internal
    # name and renamed in the last projection.
    inverse = {v: k for k, v in renames.items()}
    return df.select(*[F.col(inverse[n]).alias(n) if n in inverse else F.col(n) for n in names])


def flown_flights(df: DataFrame) -> DataFrame:
    """Flown departures with hours and the parsed date under ``_fl_date``."""
    typed = conform(df, FLIGHTS)
    flown = typed.filter(F.col("CANCELLED") == 0.0)
    return flown.withColumns(
        {
            "CRS_DEP_TIME": hhmm_to_hour("CRS_DEP_TIME"),
            "CRS_ARR_TIME": hhmm_to_hour("CRS_ARR_TIME"),
            "_fl_date": parse_iso_date("FL_DATE"),
        }
    )


def load_flights(df: DataFrame) -> DataFrame:
    """Flown departures with scheduled hours and a parsed ``flight_date``.

    ``CRS_DEP_TIME`` and ``CRS_ARR_TIME`` become hours (``HHMM div 100``);
    ``FL_DATE`` stays as delivered next to the parsed date. Repeats are kept.
    """
    return select_renamed(flown_flights(df), FLIGHT_OUTPUT, {"_fl_date": "flight_date"})


WEATHER_OUTPUT = [
    "STATION", "NAME", "DATE", "weather_date", "AWND", "PRCP", "SNOW", "SNWD", "TAVG", "TMAX", "TMIN", "WESF",
    "WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT07", "WT08", "WT11", "WT10",
]


def load_weather(df: DataFrame) -> DataFrame:
    """Every weather row, typed, plus ``weather_date`` parsed from ``DATE``."""
    typed = conform(df, WEATHER).withColumn("_date", parse_iso_date("DATE"))
    return select_renamed(typed, WEATHER_OUTPUT, {"_date": "weather_date"})


def dated_weather(df: DataFrame) -> DataFrame:
    """Typed weather rows with the parsed date under ``_date``."""
    return conform(df, WEATHER).withColumn("_date", parse_iso_date("DATE"))
