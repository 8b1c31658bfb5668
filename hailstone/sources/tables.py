"""Parquet tables with atomic append, merge and overwrite.

Plain Parquet cannot be safely updated in place, so each write goes to a new numbered subdirectory
and is committed only once Spark writes its `_SUCCESS` marker:

    fact_taxi_trips/write=000001-append/
    fact_taxi_trips/write=000002-merge-batch_7/

A failed write leaves the table unchanged, and write cost scales with the rows written rather than
the table size. Files are never deleted; `superseded_folders` lists what a retention job may remove.
Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from hailstone.operators.joins import KeyRangeFilter, join_null_safe
from hailstone.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    Folder,
    escape_glob,
)
from hailstone.sources.workspace import materialize

_APPEND = "append"
_MERGE = "merge"
_REPLACE = "replace"
_FOLDER_NAME = re.compile(r"write=(\d+)-([a-z]+)(?:-(\w+))?")
_DELETED = "_deleted"


class _Write(NamedTuple):
    number: int
    kind: str
    label: str | None

    @classmethod
    def parse(cls, path: str) -> "_Write":
        number, kind, label = _FOLDER_NAME.match(path).groups()
        return cls(int(number), kind, label)

    @property
    def folder(self) -> str:
        return f"write={self.number:06d}-{self.kind}" + (
            f"-{self.label}" if self.label else ""
        )


class ParquetTable:
    """A versioned Parquet table at `path`, created on first write.

    `key` lists the columns used for lookups and merges. A write may have a `label` (letters, digits
    and underscores) and is skipped if that label is already committed, which makes retries and
    replayed micro-batches idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._complete: list[_Write] = []

    def create_if_absent(self) -> None:
        self._folder.create()

    def read(self, without_label: str | None = None) -> DataFrame:
        """Read the current snapshot, optionally excluding the write labelled `without_label`.

        Later writes do not affect the returned DataFrame.
        """
        writes = [
            w for w in self._current_writes() if not w.label or w.label != without_label
        ]
        return self._resolved(writes, self._scan)

    def read_near(self, batch_df: DataFrame, key_col: str) -> DataFrame:
        """Read rows passing the batch's `KeyRangeFilter` on `key_col`, applied before resolving merges."""
        range_filter = KeyRangeFilter(batch_df, key_col)
        return self._resolved(
            self._current_writes(),
            lambda writes: range_filter.narrowed(self._scan(writes)),
        )

    def plain_files(self) -> str:
        """Return a glob of the current snapshot for any Parquet reader, compacting merges first."""
        if self.is_unwritten() or any(
            write.kind == _MERGE for write in self._current_writes()
        ):
            self.compact(more_than=-1)
        folders = ",".join(write.folder for write in self._current_writes())
        return f"{escape_glob(self.path)}/{{{folders}}}"

    def read_label(self, label: str) -> DataFrame:
        """Read the rows added by the append with this label."""
        writes = [write for write in self._complete_writes() if write.label == label]
        return self._scan(writes).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching `keys_df` on all of its columns. Call `materialize` on it first."""
        if self.is_unwritten():
            return self.read()
        candidates_df = self.read_near(keys_df, keys_df.columns[0])
        return join_null_safe(
            candidates_df, keys_df.distinct(), keys_df.columns, "semi"
        )

    def version(self) -> int:
        """Return the table version, which increases with each commit and is 0 before the first."""
        return max((write.number for write in self._complete_writes()), default=0)

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after `version`, or None if any later write is not an append."""
        later_writes = [
            write for write in self._complete_writes() if write.number > version
        ]
        if any(write.kind != _APPEND for write in later_writes):
            return None
        return self._scan(later_writes).select(*self.schema.names)

    def labels(self) -> set[str]:
        return {write.label for write in self._complete_writes() if write.label}

    def is_unwritten(self) -> bool:
        return not self._complete_writes()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._write(_APPEND, df.select(*self._columns()), label)

    def append_missing(
        self, df: DataFrame, label: str | None = None, source: DataFrame | None = None
    ) -> None:
        """Append rows whose key is not in the table. See `find_missing_rows` for `source`.

        Each file is sorted by key to enable data skipping in later lookups.
        """
        if not self.is_unwritten():
            existing_df = self.read_near(df if source is None else source, self.key[0])
            df = join_null_safe(df, existing_df.select(*self.key), self.key, "anti")
        self.append(self._in_key_order(df), label)

    def merge(
        self,
        changes_df: DataFrame,
        delete_when: Column | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert `changes_df`, replacing all rows per key. Rows matching `delete_when` are tombstones."""
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        changes_df = self._in_key_order(changes_df)
        if self.is_unwritten():
            self._write(
                _REPLACE, changes_df.filter(~is_deleted).select(*self._columns()), label
            )
        else:
            self._write(
                _MERGE,
                changes_df.select(*self._columns(), is_deleted.alias(_DELETED)),
                label,
            )

    def accumulate(
        self,
        updates_df: DataFrame,
        agg_func: Callable[[str], Column] = F.sum,
        label: str | None = None,
    ) -> None:
        """Merge `updates_df` (one row per key) into the table by aggregating each non-key column."""
        if not self.is_unwritten():
            updates_df = materialize(updates_df.select(*self._columns()))
            combined_df = updates_df.union(self.lookup(updates_df.select(*self.key)))
            value_cols = (name for name in self.schema.names if name not in self.key)
            updates_df = combined_df.groupBy(*self.key).agg(
                *(agg_func(name).alias(name) for name in value_cols)
            )
        self.merge(updates_df, label=label)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, label: str | None = None
    ) -> None:
        """Upsert `df` and delete any key in `keys_df` that has no row in `df`."""
        changes_df = df.unionByName(
            keys_df.withColumn(_DELETED, lit(True)), allowMissingColumns=True
        )
        self.merge(changes_df, col(_DELETED), label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._write(_REPLACE, df.select(*self._columns()), label)

    def compact(self, more_than: int = 1) -> None:
        """Compact the snapshot into one directory if its directory count exceeds `more_than`."""
        if len(self._current_writes()) > more_than:
            self.replace(self._in_key_order(self.read()))

    def compact_if_doubled(self, look_every: int) -> None:
        """Compact once the deltas reach the base write's size, for a constant amortized cost per row."""
        writes = self._current_writes()
        if writes and len(writes) % look_every == 0:
            base_size, *delta_sizes = (
                self._folder.size_of(write.folder) for write in writes
            )
            if sum(delta_sizes) >= base_size:
                self.compact()

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer need.

        The latest labelled write is always excluded, since a retry may still check for it.
        """
        labelled_writes = [write for write in self._complete_writes() if write.label]
        base_version = min(
            (write.number for write in self._current_writes()), default=0
        )
        return [
            f"{self.path}/{write.folder}"
            for write in self._started_writes()
            if write.number < base_version and write not in labelled_writes[-1:]
        ]

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.key[0]) if self.key else df

    def _resolved(
        self, writes: list[_Write], scan: Callable[[list[_Write]], DataFrame]
    ) -> DataFrame:
        merge_writes = [write for write in writes if write.kind == _MERGE]
        df = scan(writes)
        if merge_writes:
            version = substring_index("write", "-", 1).cast("long")
            latest_merge_df = (
                scan(merge_writes)
                .groupBy(*self.key)
                .agg(F.max(version).alias("_merged_in"))
            )
            is_current = col("_merged_in").isNull() | (version >= col("_merged_in"))
            df = df.filter(~col(_DELETED).eqNullSafe(True))
            df = join_null_safe(df, latest_merge_df, self.key, "left").filter(
                is_current
            )
        return df.select(*self.schema.names)

    def _columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _started_writes(self) -> list[_Write]:
        return sorted(map(_Write.parse, self._folder.find("write=*")))

    def _complete_writes(self) -> list[_Write]:
        """Return the committed writes, checking only those newer than the last cached commit."""
        cached_version = self._complete[-1].number if self._complete else 0
        self._complete = self._complete + [
            write
            for write in self._started_writes()
            if write.number > cached_version
            and self._folder.has(f"{write.folder}/{SUCCESS_MARKER}")
        ]
        return self._complete

    def _current_writes(self) -> list[_Write]:
        writes = self._complete_writes()
        base_version = max(
            (write.number for write in writes if write.kind == _REPLACE), default=0
        )
        return [write for write in writes if write.number >= base_version]

    def _scan(self, writes: list[_Write]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add(_DELETED, "boolean")
            .add("write", "string")
        )
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        if not writes:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in storage_schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return reader.parquet(*(f"{self.path}/{write.folder}" for write in writes))

    def _write(self, kind: str, df: DataFrame, label: str | None) -> None:
        if label is not None and not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a label may hold only letters, digits and underscores: {label!r}"
            )
        if label is not None and label in self.labels():
            return
        next_version = (
            max((write.number for write in self._started_writes()), default=0) + 1
        )
        folder = _Write(next_version, kind, label).folder
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{self.path}/{folder}")


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = ParquetTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name`, replacing any existing view of that name."""
    df.createOrReplaceTempView(name)
    return df


def open_table(spark: SparkSession, path: str, key: Sequence[str] = ()) -> ParquetTable:
    """Open an existing table, inferring its schema. `key` is required if it contains merges."""
    writes = sorted(
        map(_Write.parse, Folder(spark, path).find(f"write=*/{SUCCESS_MARKER}"))
    )
    if not writes:
        raise FileNotFoundError(f"no table at {path}")
    if not key and any(write.kind == _MERGE for write in writes):
        raise ValueError(
            f"the table at {path} holds merges, so its key is needed to read it"
        )
    schema = spark.read.parquet(f"{path}/{writes[-1].folder}").drop(_DELETED).schema
    return ParquetTable(spark, path, schema, key)
