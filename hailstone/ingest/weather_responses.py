"""Flatten nested weather API responses into readings, or quarantine them with a reason."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    try_variant_get,
    when,
    xxhash64,
)

from hailstone.functions.clock import utc_time_of_day
from hailstone.functions.numbers import round_hundredths
from hailstone.functions.strict_json import variant_text, with_parsed_object
from hailstone.operators.partitions import spread_over_cores
from hailstone.schemas import WEATHER_RECORD_SCHEMA, WEATHER_RESPONSES_SCHEMA
from hailstone.sources.inputs import read_input
from hailstone.sources.ndjson import append_ndjson
from hailstone.sources.tables import ParquetTable
from hailstone.sources.whole_files import read_whole_files
from hailstone.sources.workspace import resolve_output_folder, materialize

log = logging.getLogger(__name__)

HTTP_OK = 200

# Only the response fields that are used. `weather` is a variant because a string field would also
# accept a description that is a number or an object.
RESPONSE_BODY_SCHEMA = """struct<
    weather: variant,
    main: struct<temp: double, feels_like: double, humidity: double, pressure: double,
                 sea_level: double, grnd_level: double>,
    wind: struct<speed: double, deg: double, gust: double>,
    rain: struct<`1h`: double>,
    clouds: struct<all: double>,
    sys: struct<sunrise: bigint, sunset: bigint>,
    dt: bigint
>"""

# A valid response needs these fields and the description. The first missing field is reported.
REQUIRED_NUMERIC_FIELDS = (
    "main.temp",
    "main.feels_like",
    "main.humidity",
    "main.pressure",
    "wind.speed",
    "wind.deg",
    "clouds.all",
    "sys.sunrise",
    "sys.sunset",
)

QUARANTINE_SCHEMA = (
    "fetch_id bigint, reason string, missing_field string, status_code int, body string"
)


def quarantine_table(spark: SparkSession, warehouse_dir: str) -> ParquetTable:
    return ParquetTable(
        spark,
        f"{warehouse_dir}/weather_quarantine",
        QUARANTINE_SCHEMA,
        key=["fetch_id"],
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one collected response body per file, using the file's write time as `fetched_at`.

    `fetch_id` is a hash of the file path, so it is stable across reads.
    """
    return read_whole_files(spark, path).select(
        xxhash64("file_path").alias("fetch_id"),
        col("landed_at").alias("fetched_at"),
        lit(HTTP_OK).alias("status_code"),
        col("content").alias("body"),
    )


def is_accepted() -> Column:
    """Return whether a row from `flatten_responses` passed validation."""
    return col("reason").isNull()


def flatten_responses(
    responses: DataFrame, needs_observed_time: bool = False
) -> DataFrame:
    """Validate and flatten every response, parsing its body once.

    Adds `reason` and `missing_field` (both null for accepted responses), `observed_epoch` and the
    14 weather fields. Only rejected responses keep their `body`.
    """
    is_http_ok = col("status_code").eqNullSafe(HTTP_OK)
    body = col("body")
    responses = spread_over_cores(responses, "fetch_id")
    parsed = with_parsed_object(
        responses, "doc", when(is_http_ok, body), RESPONSE_BODY_SCHEMA
    )
    description = variant_text(
        try_variant_get("doc.weather", "$[0].description", "variant")
    )

    required = {"weather[0].description": col("description")}
    required |= {path: col(f"doc.{path}") for path in REQUIRED_NUMERIC_FIELDS}
    if needs_observed_time:
        required["dt"] = col("doc.dt")
    first_missing = coalesce(
        *(when(value.isNull(), path) for path, value in required.items())
    )
    reason = (
        when(~is_http_ok, "http_error")
        .when(body.isNull() | ~body.rlike(r"[^ \t\r\n]"), "empty")
        .when(col("doc").isNull(), "not_object")
        .when(col("missing_field").isNotNull(), "missing_field")
    )
    validated = (
        parsed.withColumn("description", description)
        .withColumn("missing_field", when(col("doc").isNotNull(), first_missing))
        .withColumn("reason", reason)
        .withColumn("body", when(~is_accepted(), body))
    )
    return validated.select(
        *WEATHER_RESPONSES_SCHEMA.names,
        "reason",
        "missing_field",
        col("doc.dt").alias("observed_epoch"),
        *(value.alias(name) for name, value in _weather_fields().items()),
    )


def first_reading_per_day(flattened: DataFrame) -> DataFrame:
    """Return the earliest accepted reading per `fetch_date`, breaking ties by lowest `fetch_id`."""
    earliest = F.min(struct("fetched_at", "fetch_id", *WEATHER_RECORD_SCHEMA.names))
    return (
        flattened.filter(is_accepted())
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"))
        .agg(earliest.alias("earliest"))
        .select(
            "fetch_date", *(f"earliest.{name}" for name in WEATHER_RECORD_SCHEMA.names)
        )
    )


def quarantine_rejected(
    flattened: DataFrame, quarantine: ParquetTable
) -> dict[str, int]:
    """Append the rejected responses that are not yet quarantined; log and return counts by reason.

    `flattened` is evaluated more than once, so call `materialize` on it first.
    """
    rejected = flattened.filter(~is_accepted())
    quarantine.append_missing(rejected)
    counts = dict(rejected.groupBy("reason").count().collect())
    log.info("rejected %d weather responses: %s", sum(counts.values()), counts)
    return counts


def land_responses(
    responses: DataFrame, landing_dir: str, quarantine: ParquetTable
) -> dict[str, int]:
    """Append accepted responses to an NDJSON folder; quarantine and count the rest."""
    flattened = materialize(flatten_responses(responses))
    rejection_counts = quarantine_rejected(flattened, quarantine)
    append_ndjson(
        flattened.filter(is_accepted()).select(*WEATHER_RECORD_SCHEMA.names),
        landing_dir,
    )
    return rejection_counts


def weather_land_ndjson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid weather responses to the landing folder and return the folder's contents.

    Each becomes one NDJSON line with the 14 weather fields, the weather stream's input format.
    Invalid responses are quarantined, so they never fail a run. This job is not idempotent: a rerun
    appends the same readings again, whereas `catch_up` loads only new ones.
    """
    root = resolve_output_folder(spark, output_dir)
    landing_dir = f"{root}/raw/weather"
    responses = read_input(spark, data_dir, "weather_responses")
    land_responses(responses, landing_dir, quarantine_table(spark, root))
    return spark.read.json(landing_dir, WEATHER_RECORD_SCHEMA)


def weather_response_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the weather responses that cannot be flattened, and list them with reasons.

    Returns one row per rejected response, with its body and first missing field, so that it can
    be repaired or fetched again. The count per reason is logged.
    """
    quarantine = quarantine_table(spark, resolve_output_folder(spark, output_dir))
    flattened = flatten_responses(read_input(spark, data_dir, "weather_responses"))
    rejected = flattened.filter(~is_accepted()).select(*quarantine.schema.names)
    quarantine_rejected(materialize(rejected), quarantine)
    return quarantine.read()


def _weather_fields() -> dict[str, Column]:
    main = col("doc.main")
    wind = col("doc.wind")
    sun_times = col("doc.sys")
    return {
        "description_temps": col("description"),
        "temperature": round_hundredths(main["temp"]),
        "temperature_ressentie_c": round_hundredths(main["feels_like"]),
        "humidite_wm": main["humidity"],
        "pression_atmospherique_hpa": main["pressure"],
        "niveau_mer_hpa": main["sea_level"],
        "pression_sol_hpa": main["grnd_level"],
        "vitesse_vent_m_per_sec": wind["speed"],
        "direction_vent_deg": wind["deg"],
        "rafales_vent_m_per_sec": coalesce(wind["gust"], lit(0.0)),
        "precipitations_1h_mm_per_h": coalesce(col("doc.rain")["1h"], lit(0.0)),
        "couverture_nuageuse_perc": col("doc.clouds")["all"],
        "heure_lever_soleil": utc_time_of_day(sun_times["sunrise"]),
        "heure_coucher_soleil": utc_time_of_day(sun_times["sunset"]),
    }
