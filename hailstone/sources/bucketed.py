"""A Parquet table bucketed by a unique key, which any session can open by path."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hailstone.sources.folders import Folder


class BucketedTable:
    """A bucketed table stored in a single `<num_buckets>-buckets` subdirectory of `path`."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = key

    def read(self) -> DataFrame:
        """Read the table as a DataFrame that can be grouped or joined by key without a shuffle."""
        if not (num_buckets := self._buckets()):
            raise FileNotFoundError(f"no bucketed table at {self._folder.path}")
        schema = self._spark.read.parquet(self._location(num_buckets)).schema
        return self._spark.table(self._declared(schema, num_buckets))

    def append_missing(self, df: DataFrame, num_buckets: int | None = None) -> None:
        """Insert one row for each key not already in the table. Retrying completes a failed write.

        `num_buckets` applies only to a new table and defaults to `spark.sql.shuffle.partitions`.
        Each bucket is read by a single task, so choose enough buckets for adequate parallelism.
        """
        default_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = self._buckets() or num_buckets or default_buckets
        table_name = self._declared(df.schema, num_buckets)
        existing = self._spark.table(table_name)
        new_rows = df.dropDuplicates([self._key]).join(existing, self._key, "anti")
        new_rows.select(*existing.columns).repartition(
            num_buckets, self._key
        ).write.insertInto(table_name)

    def _buckets(self) -> int | None:
        return next(
            (int(name.split("-")[0]) for name in self._folder.find("*-buckets")), None
        )

    def _location(self, num_buckets: int) -> str:
        return f"{self._folder.path}/{num_buckets}-buckets"

    def _declared(self, schema: StructType, num_buckets: int) -> str:
        """Register the table in the catalog and return its name, which is derived from its path.

        Registration is required because Spark reads bucketing metadata only from the catalog.
        """
        location = self._location(num_buckets)
        table_name = f"bucketed_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        Folder(self._spark, location).create()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {num_buckets} BUCKETS "
            "LOCATION {location}",
            location=location,
        )
        self._spark.catalog.refreshTable(table_name)
        return table_name
