"""Load archived trip files, whose legacy schema has different column names and no trip id."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    expr,
    least,
    lit,
    row_number,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from hailstone.functions.trips import CARD_PAYMENT
from hailstone.ingest.enrich import enrich_trips, with_zone_name
from hailstone.ingest.fact import FACT_INPUT_COLUMNS, fact_table
from hailstone.operators.joins import broadcast_if_small
from hailstone.operators.running import with_sequential_ids
from hailstone.quality.constraints import require_unique
from hailstone.schemas import PICKUP, require_columns
from hailstone.sources.inputs import read_inputs
from hailstone.sources.tables import ParquetTable, publish_view, store
from hailstone.sources.workspace import resolve_output_folder, materialize

# Maps legacy column names to their current names.
ARCHIVE_RENAMES = {
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

COMMON_SCHEMA = """
    trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, pickup_location_id bigint,
    dropoff_location_id bigint, payment_type bigint, fare_amount double, tip_amount double,
    total_amount double
"""


def id_blocks_table(spark: SparkSession, warehouse: str) -> ParquetTable:
    """Return the table that records the block of trip ids reserved for each archive file."""
    schema = "archive_file string, first_id bigint"
    return ParquetTable(
        spark, f"{warehouse}/archive_id_blocks", schema, key=["archive_file"]
    )


def load_archive(
    archive: DataFrame,
    current_trips: DataFrame,
    zones: DataFrame,
    fact: ParquetTable,
    id_blocks: ParquetTable,
    renames: Mapping[str, str] = ARCHIVE_RENAMES,
) -> None:
    """Append a fact row for every row of `archive`, which must be read directly from Parquet.

    Each trip id is the first id of the file's block plus the row index within the file. Blocks are
    persisted before any trips, so a rerun, even after a failure, assigns the same ids and appends
    only missing rows. Files are identified by name and content, so they can be moved safely.
    """
    archived_trips = archive.select(
        "*",
        col("_metadata.file_path").alias("path"),
        col("_metadata.row_index").alias("position"),
    ).withColumnsRenamed(dict(renames))
    require_columns(archived_trips, FACT_INPUT_COLUMNS)
    require_unique(zones, "zone_id")

    existing_ids = current_trips.select("trip_id").union(fact.read().select("trip_id"))
    files = materialize(_fingerprint_files(archived_trips))
    _reserve_id_blocks(files, existing_ids, id_blocks)
    id_offsets = broadcast_if_small(files.join(id_blocks.read(), "archive_file"))
    trips_with_ids = archived_trips.join(id_offsets, "path").withColumn(
        "trip_id", expr("first_id + position")
    )
    fact.append_missing(with_zone_name(enrich_trips(trips_with_ids), zones))


def archive_trips_assign_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    renames: Mapping[str, str] = ARCHIVE_RENAMES,
) -> DataFrame:
    """Load archived trips into the fact table with stable surrogate ids and return its rows.

    Produces one row per archived row. The archive has no ids, so identical rows count as separate
    trips. `renames` maps legacy column names to current ones. Reruns preserve the assigned ids.
    """
    archive, trips, zones = read_inputs(
        spark, data_dir, "trip_archive", "taxi_trips", "zones"
    )
    warehouse = resolve_output_folder(spark, output_dir)
    fact = fact_table(spark, warehouse)
    load_archive(
        archive, trips, zones, fact, id_blocks_table(spark, warehouse), renames
    )
    return fact.read()


def union_trip_sources(
    sources: Mapping[str, DataFrame], renames: Mapping[str, str] = ARCHIVE_RENAMES
) -> DataFrame:
    """Union sources in a common schema with the source name as `origin`, dropping null pickups."""

    def conform_schema(origin: str, df: DataFrame) -> DataFrame:
        df = df.withColumnsRenamed(dict(renames))
        if "trip_id" not in df.columns:
            df = df.withColumn("trip_id", lit(None))
        schema = StructType.fromDDL(COMMON_SCHEMA)
        cast_columns = (col(field.name).cast(field.dataType) for field in schema)
        return df.select(lit(origin).alias("origin"), *cast_columns)

    all_trips = reduce(
        DataFrame.unionByName, (conform_schema(*source) for source in sources.items())
    )
    return all_trips.filter(col(PICKUP).isNotNull())


def trip_sources_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store current and archived trips as one table, and publish the view `card_paid_trips`.

    Allows a single query to span both schemas. Every row with a pickup time is stored with its
    `origin`, including duplicates. Returns the view; only card-paid trips have recorded tips.
    """
    current_trips, archive = read_inputs(spark, data_dir, "taxi_trips", "trip_archive")
    all_trips = union_trip_sources({"current": current_trips, "archive": archive})
    stored_trips = store(
        all_trips, f"{resolve_output_folder(spark, output_dir)}/all_trips"
    )
    return publish_view(
        stored_trips.filter(col("payment_type") == CARD_PAYMENT), "card_paid_trips"
    )


def _fingerprint_files(df: DataFrame) -> DataFrame:
    """Return each file's `path`, row `count` and an `archive_file` key from its name and content.

    A sequence number distinguishes otherwise identical files, as identical rows are separate trips.
    """
    digest = bit_xor(xxhash64("position", *FACT_INPUT_COLUMNS)).alias("digest")
    files = df.groupBy("path").agg(count("*").alias("count"), digest)
    fingerprint = concat_ws(
        "/", substring_index("path", "/", -1), "count", F.hex("digest")
    )
    seq_num = row_number().over(Window.partitionBy(fingerprint).orderBy("path"))
    return files.select(
        "path", "count", concat_ws("/", fingerprint, seq_num).alias("archive_file")
    )


def _reserve_id_blocks(
    file_row_counts: DataFrame, existing_ids: DataFrame, id_blocks: ParquetTable
) -> None:
    """Reserve a negative id block per new file, below all existing ids, as meter ids increase."""
    reserved_blocks = id_blocks.read()
    new_files = with_sequential_ids(
        file_row_counts.join(reserved_blocks, "archive_file", "anti"), "block", 1
    )
    block_size = new_files.agg(F.max("count")).first()[0]
    if block_size is None:
        return
    allocated_ids = existing_ids.union(reserved_blocks.select("first_id"))
    min_id = allocated_ids.agg(least(F.min("trip_id"), lit(0))).first()[0]
    id_blocks.append(
        new_files.withColumn("first_id", min_id - col("block") * block_size)
    )
