"""Shared streaming utilities: triggers, checkpointing and exactly-once batch writes."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hailstone.session import default_settings
from hailstone.sources.folders import Folder
from hailstone.sources.tables import ParquetTable
from hailstone.sources.workspace import scratch_scope

log = logging.getLogger(__name__)

# State that grows with the number of trips must be stored on disk and checkpointed incrementally.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LABEL_PREFIX = "batch_"
_FOLDERS_BETWEEN_CHECKS = 32


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and compaction settings for a streaming query.

    `checkpoint` is the durable checkpoint directory. If `every` is set, the query polls for new
    files at that interval until stopped; otherwise it processes the available files and terminates.
    A table is compacted whenever it has doubled or, if `compact_after` is set, whenever it has more
    than that many folders.
    """

    checkpoint: str
    every: timedelta | None = None
    compact_after: int | None = None


@dataclass(frozen=True)
class Pace:
    """The trigger and compaction settings of a `StreamConfig`, supplied by the job's caller."""

    every: timedelta | None = None
    compact_after: int | None = None

    def run_for(self, root: str, table_name: str) -> StreamConfig:
        return StreamConfig(
            get_checkpoint_path(root, table_name), self.every, self.compact_after
        )


AVAILABLE_NOW = Pace()


class CheckpointMismatchError(RuntimeError):
    """Raised when a table contains streamed batches that are not recorded in the checkpoint."""


def get_checkpoint_path(root: str, table_name: str) -> str:
    """Return the default checkpoint path for the stream that writes to a table under `root`."""
    return f"{root}/progress/{table_name}"


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    tables: Sequence[ParquetTable],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `df` to `write_batch`, which writes to `tables`.

    `write_batch` also receives a label to tag its writes, making them idempotent when a batch is
    replayed after a failure. If it raises, the query stops and the batch is retried on restart.
    """
    for table in tables:
        _validate_checkpoint(table, config.checkpoint)
        table.create_if_absent()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"{_LABEL_PREFIX}{batch_id}"
        if tables and all(label in table.labels() for table in tables):
            # Already written before the restart. Spark must still evaluate it to update the state store.
            batch.write.format("noop").mode("append").save()
            log.info(
                "%s: batch %d had been written before", config.checkpoint, batch_id
            )
        else:
            with scratch_scope(batch.sparkSession):
                write_batch(batch, label)
            log.info("%s: batch %d written", config.checkpoint, batch_id)
        for table in tables:
            if config.compact_after:
                table.compact(more_than=config.compact_after)
            else:
                table.compact_if_doubled(look_every=_FOLDERS_BETWEEN_CHECKS)

    writer = df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if config.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{config.every.total_seconds()} seconds"
        )
    with default_settings(df.sparkSession, STATE_SETTINGS):
        return writer.option("checkpointLocation", config.checkpoint).start()


def start_upserts(
    aggregated: DataFrame, table: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregation by upserting each batch's changed rows."""
    return start_stream(
        aggregated,
        lambda updates, label: table.merge(updates, label=label),
        [table],
        config,
        "update",
    )


def _validate_checkpoint(table: ParquetTable, checkpoint: str) -> None:
    """Raise if the table is ahead of the checkpoint.

    Restarting batch IDs from 0 would skip new files or reprocess old ones.
    """
    batch_labels = [
        label for label in table.labels() if label.startswith(_LABEL_PREFIX)
    ]
    last_batch_id = max(
        (int(label.removeprefix(_LABEL_PREFIX)) for label in batch_labels), default=None
    )
    offset_files = Folder(table.spark, f"{checkpoint}/offsets").find("[0-9]*")
    if last_batch_id is not None and last_batch_id > max(
        map(int, offset_files), default=-1
    ):
        raise CheckpointMismatchError(
            f"{table.path} holds streamed batch {last_batch_id}, but {checkpoint} has no record of it"
        )
