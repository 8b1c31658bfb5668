"""Tests for Parquet tables, the shared folder and object store settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from hailstone.operators.running import with_sequential_ids
from hailstone.session import ObjectStore, default_settings
from hailstone.sources.tables import ParquetTable, open_table
from hailstone.sources.workspace import (
    new_folder,
    scratch_scope,
    get_shared_folder,
    materialize,
)
from tests.compare import assert_rows_equal

SCHEMA = "id bigint, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, f"{tmp_path}/table", SCHEMA, key=["id"])


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint"), ("amount", "bigint")]
    assert table.read().isEmpty()


def test_append_missing_skips_existing_keys(table, frame):
    table.append_missing(frame([(1, 10), (None, 20)], SCHEMA))
    table.append_missing(frame([(1, 11), (None, 21), (3, 30)], SCHEMA))
    assert_rows_equal(table.read(), [(1, 10), (None, 20), (3, 30)])


def test_labelled_append_is_idempotent(table, frame):
    table.append(frame([(1, 10)], SCHEMA), "first")
    for _ in range(2):
        table.append(frame([(2, 20)], SCHEMA), "second")
    assert_rows_equal(table.read(), [(1, 10), (2, 20)])
    assert_rows_equal(table.read_label("second"), [(2, 20)])
    assert_rows_equal(table.read(without_label="second"), [(1, 10)])
    with pytest.raises(ValueError):
        table.append(table.read(), "../elsewhere")


def test_merge_upserts_deletes_and_reinserts(spark, table, frame):
    table.append(frame([(1, 10), (2, 20), (3, 30), (None, 40)], SCHEMA))
    snapshot_df = table.read()
    table.merge(
        frame([(1, 11), (2, -1), (4, None), (None, 41)], SCHEMA), col("amount") < 0
    )
    table.merge(frame([(2, 22), (3, -1), (9, -1)], SCHEMA), col("amount") < 0)
    expected = [(1, 11), (2, 22), (4, None), (None, 41)]
    assert_rows_equal(table.read(), expected)
    assert snapshot_df.count() == 4
    assert_rows_equal(open_table(spark, table.path, ["id"]).read(), expected)
    with pytest.raises(ValueError, match="key"):
        open_table(spark, table.path)


def test_accumulate_adds_to_existing_totals(table, frame):
    table.accumulate(frame([(1, 1), (None, 2)], SCHEMA))
    table.accumulate(frame([(None, 3), (2, 4)], SCHEMA))
    assert_rows_equal(table.read(), [(1, 1), (None, 5), (2, 4)])


def test_appended_since_returns_new_rows_or_none_after_merge(table, frame):
    table.append(frame([(1, 10)], SCHEMA))
    version = table.version()
    assert table.appended_since(version).isEmpty()
    table.append(frame([(2, 20)], SCHEMA))
    assert_rows_equal(table.appended_since(version), [(2, 20)])
    table.merge(frame([(1, 11)], SCHEMA))
    assert table.appended_since(version) is None


def test_failed_merge_leaves_table_unchanged(spark, table, frame):
    table.append(frame([(1, 10)], SCHEMA))
    failing_amount = when(col("id") < 3, 0).otherwise(
        raise_error("made up for the test")
    )
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(4, numPartitions=4).withColumn("amount", failing_amount)
        )
    assert_rows_equal(table.read(), [(1, 10)])
    table.merge(frame([(1, 12)], SCHEMA))
    assert_rows_equal(table.read(), [(1, 12)])


def test_compaction_writes_plain_parquet_and_retains_old_files(spark, table, frame):
    table.append(frame([(1, 10), (2, 20)], SCHEMA))
    table.merge(frame([(1, 11)], SCHEMA), label="latest")
    table.compact()
    initial_dir, _, compacted_dir = sorted(Path(table.path).iterdir())
    assert_rows_equal(spark.read.parquet(str(compacted_dir)), [(1, 11), (2, 20)])
    assert table.superseded_folders() == [str(initial_dir)]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    numbered_df = with_sequential_ids(spark.range(100).repartition(4), "amount", 1)
    table.append(numbered_df.mapInArrow(fail_on_first_attempt, numbered_df.schema))
    ids, sequential_ids = zip(*table.read().collect())
    assert (sorted(ids), sorted(sequential_ids)) == (
        list(range(100)),
        list(range(1, 101)),
    )


def test_scratch_folders_are_under_shared_folder(spark):
    assert new_folder(spark, "step").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def file_exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        outer_df = materialize(spark.range(1))
        with pytest.raises(OSError), scratch_scope(spark):
            inner_df = materialize(spark.range(1))
            raise OSError("failure made up for the test")
        assert (file_exists(outer_df), file_exists(inner_df)) == (True, False)
    assert (file_exists(unscoped_df), file_exists(outer_df)) == (True, False)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_session_settings(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.unset": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.unset") == "on"
    assert spark.conf.get("spark.unset", None) is None


def test_object_store_credentials_are_in_spark_settings_but_not_repr():
    # Dummy credentials for testing.
    store = ObjectStore("https://store.example", "made-up-access", "made-up-secret")
    assert store.spark_settings()["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    assert "made-up" not in repr(store)
    assert not any(
        "key" in name for name in ObjectStore("https://store.example").spark_settings()
    )


def test_rows_scanned_for_batch_with_old_key_stay_constant(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.adaptive.enabled": "false"})

    def make_keys(start, end):
        return spark.range(start, end, numPartitions=1).toDF("key")

    table = ParquetTable(spark, str(tmp_path), make_keys(0, 0).schema, ["key"])
    rows_scanned = []
    for end in range(1000, 21_000, 1000):
        table.append(make_keys(end - 1000, end))
        if end in (2000, 10_000, 20_000):
            candidates_df = table.read_near(
                make_keys(5, 6).union(make_keys(end, end + 1000)), "key"
            )
            assert len(candidates_df.collect()) == 1
            scan = (
                candidates_df._jdf.queryExecution()
                .executedPlan()
                .collectLeaves()
                .head()
            )
            rows_scanned.append(scan.metrics().apply("numOutputRows").value())
    assert rows_scanned == [1000] * 3
