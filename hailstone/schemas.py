"""Schemas for streaming sources and for tables shared by multiple jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pickup_location_id", "dropoff_location_id")
SUNRISE = "heure_lever_soleil"
SUNSET = "heure_coucher_soleil"
PRECIPITATION = "precipitations_1h_mm_per_h"


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_METER_FIELDS = _fields(
    vendor_code=IntegerType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=IntegerType(),
    trip_distance=DoubleType(),
    rate_code=IntegerType(),
    store_and_fwd_flag=StringType(),
    pickup_location_id=LongType(),
    dropoff_location_id=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    total_amount=DoubleType(),
)

# Trip columns that a correction overwrites.
METER_COLUMNS = tuple(field.name for field in _METER_FIELDS)

TRIPS_SCHEMA = StructType(
    _fields(trip_id=LongType())
    + _METER_FIELDS
    + _fields(received_at=TimestampNTZType(), source_file=StringType())
)

CORRECTIONS_SCHEMA = StructType(
    _fields(
        correction_id=LongType(),
        trip_id=LongType(),
        issued_at=TimestampNTZType(),
        change_kind=StringType(),
    )
    + _METER_FIELDS
    + _fields(remark=StringType())
)

BILLS_SCHEMA = StructType(
    _fields(
        trip_id=LongType(),
        customer_id=LongType(),
        passenger_count=IntegerType(),
        total_spent=DoubleType(),
        billed_at=TimestampNTZType(),
    )
)

FACT_TRIPS_SCHEMA = StructType(
    _fields(
        trip_id=LongType(),
        trip_duration=LongType(),
        distance_category=StringType(),
        payment_type=StringType(),
        tip_percentage=DoubleType(),
        pickup_hour=IntegerType(),
        pickup_dayofweek=IntegerType(),
        pickup_location_id=LongType(),
        zone_name=StringType(),
    )
)

WEATHER_RESPONSES_SCHEMA = StructType(
    _fields(
        fetch_id=LongType(),
        fetched_at=TimestampNTZType(),
        status_code=IntegerType(),
        body=StringType(),
    )
)

WEATHER_FILES_SCHEMA = StructType(
    _fields(file_path=StringType(), landed_at=TimestampNTZType(), content=StringType())
)

# The 14 fields of a weather reading. Names match the landed files and the warehouse.
WEATHER_RECORD_SCHEMA = StructType(
    _fields(
        description_temps=StringType(),
        temperature=DoubleType(),
        temperature_ressentie_c=DoubleType(),
        humidite_wm=DoubleType(),
        pression_atmospherique_hpa=DoubleType(),
        niveau_mer_hpa=DoubleType(),
        pression_sol_hpa=DoubleType(),
        vitesse_vent_m_per_sec=DoubleType(),
        direction_vent_deg=DoubleType(),
        rafales_vent_m_per_sec=DoubleType(),
        precipitations_1h_mm_per_h=DoubleType(),
        couverture_nuageuse_perc=DoubleType(),
        heure_lever_soleil=StringType(),
        heure_coucher_soleil=StringType(),
    )
)

WEATHER_TABLE_SCHEMA = StructType(
    _fields(id=LongType())
    + WEATHER_RECORD_SCHEMA.fields
    + _fields(date_insertion=TimestampNTZType())
)

# Categorical string columns that reports group by.
LABEL_COLUMNS = {
    "distance_category",
    "payment_type",
    "zone_name",
    "borough",
    "description_temps",
}


def narrowed(schema: StructType, *field_names: str) -> StructType:
    """Return a schema containing only `field_names`, in the given order."""
    return StructType([schema[name] for name in field_names])


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(
    df: DataFrame, columns: Iterable[str], expected_type: type[DataType] = DataType
) -> None:
    """Raise `SchemaError` if any of `columns` is missing or is not of `expected_type`."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{name} is {actual_types[name].simpleString()}, expected {expected_type.__name__}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name in columns
        if not isinstance(actual_types.get(name), expected_type)
    ]
    if errors:
        raise SchemaError("; ".join(errors))
