"""SparkSession setup for the CLI. Library functions work with any caller-provided session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Jobs run unattended, so the Spark UI is not needed.
    "spark.ui.enabled": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries run the same plans in every micro-batch, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Prefer a shuffled hash join, avoiding two sorts, when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible object store, used for `s3a://` paths.

    Omit the keys to use the cluster's credentials. The keys are excluded from the `repr`.
    """

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def spark_settings(self) -> dict[str, str]:
        settings = {
            "spark.hadoop.fs.s3a.endpoint": self.endpoint,
            "spark.hadoop.fs.s3a.access.key": self.access_key,
            "spark.hadoop.fs.s3a.secret.key": self.secret_key,
            "spark.hadoop.fs.s3a.path.style.access": str(self.path_style).lower(),
        }
        return {name: value for name, value in settings.items() if value is not None}


def build_session(
    settings: Mapping[str, str] | None = None, object_store: ObjectStore | None = None
) -> SparkSession:
    """Create a session with SESSION_DEFAULTS, or reuse the active session without applying them.

    `settings` take precedence in both cases. Other config comes from `spark-submit` or the cluster.
    """
    builder = SparkSession.builder
    if SparkSession.getActiveSession() is None:
        builder = builder.appName("hailstone").config(map=SESSION_DEFAULTS)
    if object_store:
        builder = builder.config(map=object_store.spark_settings())
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that low-parallelism stages do not leave cores idle.

    Steps inherit the caller's job group and scratch scope. Waits for all steps to finish, then
    returns their results or raises the exception of the first failed step in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        wrapped_steps = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]
