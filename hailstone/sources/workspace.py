"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are kept there and not on executors, so losing an executor loses nothing.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hailstone.session import default_settings
from hailstone.sources.folders import ScratchFolder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the next operation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_BUCKET_SETTINGS = {
    # Skip the sort by bucket, which is unnecessary when a task writes a single bucket.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Avoid reshuffling inputs co-partitioned on the bucket key when a join has additional keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
_active_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hailstone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/hailstone/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a unique output path for this run."""
    return str(output_dir).rstrip("/") if output_dir else new_folder(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit. Those DataFrames must not be used afterwards.

    Without this, a streaming query would accumulate intermediate files from every micro-batch.
    """
    scratch_dir = ScratchFolder(spark, f"{get_shared_folder(spark)}/hailstone")
    token = _active_scope.set(scratch_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        scratch_dir.remove()


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Prefer to `checkpoint_rows` for large data and loops.

    Parquet uses far less storage and allows column pruning in later steps. It also gives the
    optimizer accurate size statistics, whereas a checkpoint keeps an estimate that each join in a
    loop multiplies until query planning stalls.
    """
    return _materialize_to(_step_folder(df.sparkSession), df)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` bucketed by `key`, so later steps can group by it without a shuffle.

    Input already partitioned by `key` into `num_buckets` partitions yields one file per bucket.
    Spark reads bucketing metadata only from the catalog, so a table is registered until the
    DataFrame has been resolved.
    """
    spark = df.sparkSession
    table_name = f"hailstone_step_{uuid.uuid4().hex}"
    with default_settings(spark, _BUCKET_SETTINGS):
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=_step_folder(spark)
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialised(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly and persist only its result.

    Its first argument must be a DataFrame. Materialized intermediates and each step's shuffle files
    are cleaned up, so a chain of such operators needs only as much disk as the largest one.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_dir = _step_folder(spark)
        with scratch_scope(spark), default_settings(spark, _STEP_SETTINGS):
            return _materialize_to(output_dir, operator(df, *args, **kwargs))

    return wrapper


def _step_folder(spark: SparkSession) -> str:
    scope = _active_scope.get()
    return (
        f"{scope.path}/step-{uuid.uuid4().hex}" if scope else new_folder(spark, "step")
    )


def _materialize_to(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
