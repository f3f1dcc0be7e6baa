"""Declared schemas of the landed inputs. Nothing is inferred from data."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _fields(*pairs):
    return StructType([StructField(n, t, True) for n, t in pairs])


TRANSFERS = _fields(
    ("organisation", StringType()),
    ("federalState", StringType()),
    ("media", StringType()),
    ("transferType", IntegerType()),
    ("period", IntegerType()),
    ("amount", MONEY),
)

FLIGHTS = _fields(
    ("YEAR", IntegerType()),
    ("QUARTER", IntegerType()),
    ("MONTH", IntegerType()),
    ("DAY_OF_MONTH", IntegerType()),
    ("DAY_OF_WEEK", IntegerType()),
    ("FL_DATE", StringType()),
    ("AIRLINE_ID", IntegerType()),
    ("ORIGIN_AIRPORT_ID", IntegerType()),
    ("ORIGIN_STATE_ABR", StringType()),
    ("DEST_AIRPORT_ID", IntegerType()),
    ("CRS_DEP_TIME", IntegerType()),
    ("DEP_DELAY", DoubleType()),
    ("DEP_DELAY_NEW", DoubleType()),
    ("CRS_ARR_TIME", IntegerType()),
    ("CANCELLED", DoubleType()),
    ("DISTANCE", DoubleType()),
    ("DISTANCE_GROUP", IntegerType()),
)

WEATHER_MEASURES = ["AWND", "PRCP", "SNOW", "SNWD", "TAVG", "TMAX", "TMIN", "WESF"]
WEATHER_FLAGS = ["WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT07", "WT08", "WT10", "WT11"]

WEATHER = _fields(
    ("STATION", StringType()),
    ("NAME", StringType()),
    ("DATE", StringType()),
    *[(m, DoubleType()) for m in WEATHER_MEASURES],
    *[(f, IntegerType()) for f in WEATHER_FLAGS],
)

STABILITY_SAMPLES = _fields(
    ("treeSamples", DoubleType()),
    ("forestSamples", DoubleType()),
)

FEED_LINES = _fields(
    ("file", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)
