"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailstone.sources.tables import ParquetTable
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with one task retry and a DST time zone to expose time zone bugs."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            f"-Dderby.stream.error.file={tmp_dir}/derby.log -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": f"{tmp_dir}/shared",
        "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""

    def create_df(rows, schema: str):
        struct = StructType.fromDDL(schema)
        records = [dict(zip(struct.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def break_writes(monkeypatch):
    """Return a function that makes the next `times` writes to a table raise after storing rows."""

    def inject_failures(table_name: str, times: int = 1):
        original_write = ParquetTable._write
        failures = iter(range(times))

        def write_then_fail(table, *args):
            original_write(table, *args)
            if (
                table.path.endswith(f"/{table_name}")
                and next(failures, None) is not None
            ):
                raise OSError("failure made up for the test")

        monkeypatch.setattr(ParquetTable, "_write", write_then_fail)

    return inject_failures


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Return a function that reads the physical plans of the writes captured so far."""

    def with_explain(original_write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain("formatted")
            original_write(writer, *args, **kwargs)

        return explain_and_write

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_explain(getattr(DataFrameWriter, name))
        )
    return lambda: capsys.readouterr().out.split("== Physical Plan ==")


@pytest.fixture
def with_settings(spark):
    """Return a function that overrides session settings for the rest of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(with_settings):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
