"""Import of legacy weather files, each a multi-line JSON object with inconsistent key names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    from_json,
    get,
    inline,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    struct,
    to_json,
    transform,
    when,
)

from hailstone.functions.strict_json import STANDARD_JSON, with_parsed_object
from hailstone.operators.joins import find_missing_rows
from hailstone.operators.partitions import spread_over_cores
from hailstone.schemas import WEATHER_RECORD_SCHEMA
from hailstone.sources.folders import Folder
from hailstone.sources.inputs import read_input
from hailstone.sources.ndjson import append_ndjson, with_checked_sun_times
from hailstone.sources.tables import ParquetTable
from hailstone.sources.workspace import resolve_output_folder, materialize

_SUBFOLDER = "legacy"
_FILE_TIMESTAMP_PATTERN = r"(\d{8}_\d{6})\.json\z"


def legacy_quarantine_table(spark: SparkSession, warehouse_dir: str) -> ParquetTable:
    schema = "file_path string, content string"
    return ParquetTable(
        spark, f"{warehouse_dir}/legacy_quarantine", schema, key=["file_path"]
    )


def parse_legacy_files(files: DataFrame) -> DataFrame:
    """Parse each file into `file_path`, `file_time`, the 14 weather fields and `is_readable`.

    Only unreadable files keep their `content`. Keys are matched to fields after lowercasing and
    removing `)`; if several match the same field, the last is used. Matching is done per file
    because key spelling differs between files.
    """
    parsed = with_parsed_object(
        files, "entries", col("content"), "map<string, variant>"
    )
    field_names = transform(map_keys("entries"), lambda k: replace(lower(k), lit(")")))
    reversed_entries = parsed.withColumns(
        {"names": reverse(field_names), "values": reverse(map_values("entries"))}
    )
    normalized_json = to_json(struct(*map(_last_value, WEATHER_RECORD_SCHEMA.names)))
    record = from_json(normalized_json, WEATHER_RECORD_SCHEMA, STANDARD_JSON)
    records = reversed_entries.select(
        "file_path",
        _parse_file_timestamp(col("file_path")).alias("file_time"),
        inline(array(record)),
        col("entries").isNotNull().alias("is_readable"),
        when(col("entries").isNull(), col("content")).alias("content"),
    )
    return with_checked_sun_times(records)


def import_legacy_files(
    files: DataFrame, landing_dir: str, quarantine: ParquetTable
) -> DataFrame:
    """Land readable files as NDJSON for the weather stream and return them; quarantine the rest.

    Each line includes its source `file_path`, so a rerun appends only files not yet imported.
    """
    spark = files.sparkSession
    folder = f"{landing_dir}/{_SUBFOLDER}"
    parsed = materialize(parse_legacy_files(spread_over_cores(files, "file_path")))
    quarantine.append_missing(parsed.filter(~col("is_readable")))
    records = parsed.filter("is_readable").drop("is_readable", "content")
    lines = records.drop("file_time")
    if Folder(spark, landing_dir).has(_SUBFOLDER):
        lines = find_missing_rows(
            lines, spark.read.json(folder, "file_path string"), ["file_path"]
        )
    append_ndjson(lines, folder)
    return records


def weather_legacy_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the legacy weather files into the current 14-field schema.

    Returns one row per readable file, with the timestamp from its file name. The readings are
    landed for the weather stream, which cannot read the legacy format. Unreadable files are
    quarantined.
    """
    root = resolve_output_folder(spark, output_dir)
    files = read_input(spark, data_dir, "weather_legacy_files")
    return import_legacy_files(
        files, f"{root}/raw/weather", legacy_quarantine_table(spark, root)
    )


def _last_value(name: str) -> Column:
    return get("values", (array_position("names", name) - 1).cast("int")).alias(name)


def _parse_file_timestamp(path: Column) -> Column:
    raw_ts = regexp_extract(path, _FILE_TIMESTAMP_PATTERN, 1)
    iso_ts = regexp_replace(raw_ts, r"(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6")
    return iso_ts.try_cast("timestamp_ntz")
