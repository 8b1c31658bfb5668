"""Cleaned copy of the warehouse's weather readings, for analyses that do no validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from hailstone.functions.numbers import is_finite, round_hundredths
from hailstone.functions.text import normalize_label
from hailstone.schemas import WEATHER_RECORD_SCHEMA, WEATHER_TABLE_SCHEMA
from hailstone.sources.inputs import read_input
from hailstone.sources.ndjson import with_checked_sun_times
from hailstone.sources.tables import store
from hailstone.sources.workspace import resolve_output_folder

# Real air temperatures are always below this value in Celsius and above it in kelvin.
KELVIN_THRESHOLD = 150
ZERO_CELSIUS = 273.15
_TEMPERATURE_COLUMNS = ("temperature", "temperature_ressentie_c")


def to_celsius(temperature: Column) -> Column:
    """Convert values above `KELVIN_THRESHOLD` from kelvin to Celsius; leave others unchanged."""
    converted = round_hundredths(temperature - ZERO_CELSIUS)
    return when(temperature > KELVIN_THRESHOLD, converted).otherwise(temperature)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Convert temperatures to Celsius, normalize descriptions and deduplicate the readings.

    Invalid values become null, and rows whose weather fields are all null are dropped. Rows are
    deduplicated on date and the 14 cleaned fields, keeping the lowest id. `copies` is the number
    of rows in each group.
    """
    fields = WEATHER_RECORD_SCHEMA.names
    double_cols = [name for name, dtype in readings.dtypes if dtype == "double"]
    cleaned = (
        with_checked_sun_times(readings)
        .withColumns(
            {name: when(is_finite(col(name)), col(name)) for name in double_cols}
        )
        .withColumns({name: to_celsius(col(name)) for name in _TEMPERATURE_COLUMNS})
        .withColumn("description_temps", normalize_label(col("description_temps")))
        .replace("", None, subset="description_temps")
    )
    deduped = cleaned.groupBy(
        col("date_insertion").cast("date").alias("date"), *fields
    ).agg(
        F.min("id").alias("id"),
        min_by("date_insertion", "id").alias("date_insertion"),
        count("*").alias("copies"),
    )
    return deduped.dropna("all", subset=fields).select(
        *WEATHER_TABLE_SCHEMA.names, "copies"
    )


def weather_history_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the polled weather readings, and write them to `clean_weather`.

    Returns the stored readings, each with its source row count in `copies`. Empty rows are dropped
    and units and descriptions are normalized, so the table is safe to aggregate directly.
    """
    cleaned = clean_readings(read_input(spark, data_dir, "weather_history"))
    return store(cleaned, f"{resolve_output_folder(spark, output_dir)}/clean_weather")
