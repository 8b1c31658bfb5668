"""Incremental ingestion of new and modified files from a growing Parquet table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnull, lit, xxhash64

from hailstone.functions.clock import timestamp_ntz_literal
from hailstone.sources.folders import Folder, escape_glob
from hailstone.sources.tables import ParquetTable

_FILE_VERSION_COLUMNS = ["file_path", "file_size", "file_modification_time"]
_LEDGER_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp, is_whole boolean"


def files_fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the table's file metadata to detect added, removed or rewritten files. Opens no files."""
    digest = F.hex(bit_xor(xxhash64(*_FILE_VERSION_COLUMNS)))
    return _list_files(spark, location).agg(digest).first()[0] or "none"


class IncrementalFileSource:
    """Incremental reader for the table at `location`, with a ledger of the files each run ingested.

    Files are identified by path, size and modification time rather than by content, so late files
    are always picked up and modified files are reprocessed. The downstream writer is responsible
    for skipping existing IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        arrival_time_col: str,
        ledger_path: str,
    ):
        self.location = location
        self._spark = spark
        self._arrival_time = arrival_time_col
        self._ledger = ParquetTable(spark, ledger_path, _LEDGER_SCHEMA)

    def claim(self, run_id: str, cutoff: date | None = None) -> None:
        """Assign all files not yet fully ingested to `run_id`. Only those files are opened.

        Files with rows that arrived on or after `cutoff` remain pending. Idempotent per `run_id`.
        """
        files_df = _list_files(self._spark, self.location)
        ingested_df = self._ledger.read().filter("is_whole")
        pending_df = files_df.join(
            ingested_df, _FILE_VERSION_COLUMNS, "anti"
        ).withColumn("is_whole", lit(True))
        if cutoff and (df := self._rows_in(pending_df)):
            deferred_df = df.filter(
                col(self._arrival_time) >= timestamp_ntz_literal(cutoff)
            )
            partial_files_df = deferred_df.groupBy(col("_metadata.file_path")).count()
            pending_df = pending_df.join(partial_files_df, "file_path", "left")
            pending_df = pending_df.withColumn("is_whole", isnull("count"))
        self._ledger.append(pending_df, run_id)

    def claimed_rows(self, run_id: str, cutoff: date | None = None) -> DataFrame | None:
        """Return rows before `cutoff` from the files `run_id` claimed, or None if it claimed none."""
        files_df = _list_files(self._spark, self.location)
        claimed_df = self._ledger.read_label(run_id)
        df = self._rows_in(files_df.join(claimed_df, "file_path", "semi"))
        if df and cutoff:
            return df.filter(col(self._arrival_time) < timestamp_ntz_literal(cutoff))
        return df

    def _rows_in(self, files_df: DataFrame) -> DataFrame | None:
        """Read the listed files. Collecting is safe, as Spark keeps the paths on the driver anyway."""
        paths = [escape_glob(file.path) for file in files_df.select("path").collect()]
        reader = self._spark.read.option("mergeSchema", True)
        if Folder(self._spark, self.location).is_folder():
            # Preserve the partition columns encoded in subdirectory names.
            reader = reader.option("basePath", self.location)
        return reader.parquet(*paths) if paths else None


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(location).select(
        "path", *(f"_metadata.{name}" for name in _FILE_VERSION_COLUMNS)
    )
