"""Tests for the CLI, run in-process against the test Spark session."""

from argparse import ArgumentParser
from datetime import date, timedelta
from pathlib import Path

import pytest

from hailstone.cli import main
from hailstone.ingest.fact import fact_table
from hailstone.jobs import JOBS
from hailstone.options import add_job_options, get_job_arguments
from hailstone.plain_sql import load_sql
from hailstone.sources.jdbc import get_session_database
from hailstone.sources.tables import ParquetTable
from hailstone.streaming.runner import Pace
from tests.compare import assert_matches_sql, assert_rows_equal


def test_every_job_is_listed_and_documented_in_readme(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        job for job in JOBS if f"  {job} " not in listing or f"`{job}`" not in readme
    ] == []


def test_run_writes_output_table_and_saves_result(spark, tiny_dir, tmp_path):
    output_args = ["--output-dir", str(tmp_path), "--save", f"{tmp_path}/result"]
    assert main(["run", "fact_trips_load", tiny_dir, *output_args]) == 0
    for df in (
        fact_table(spark, tmp_path).read(),
        spark.read.parquet(f"{tmp_path}/result"),
    ):
        assert_matches_sql(df, load_sql("ingest/fact_trips"), tiny_dir)


def test_report_job_rejects_output_dir(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "trip_metrics", tiny_dir, "--output-dir", "unused"])
    assert "--save" in capsys.readouterr().err


def test_check_exits_nonzero_on_failure(spark, tiny_dir, capsys):
    assert main(["check", tiny_dir]) == 1
    assert "starter_first" in capsys.readouterr().out


def test_check_exits_zero_for_valid_models(spark, tiny_dir):
    assert main(["check", tiny_dir, "--models", "stg_taxi", "stg_weather"]) == 0


def test_catch_up_prints_run_summary(spark, tiny_dir, tmp_path, capsys):
    assert main(["catch-up", tiny_dir, str(tmp_path), "--cutoff", "2023-02-01"]) == 0
    assert str(fact_table(spark, tmp_path).read().count()) in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "words", "expected"),
    [
        ("customer_journeys", "", {}),
        ("customer_journeys", "--max-stop 90m", {"max_stop": timedelta(minutes=90)}),
        (
            "daylight_trip_split",
            "--utc-offset=-3.5h",
            {"utc_offset": timedelta(hours=-3.5)},
        ),
        ("customer_lapse_model", "--cutoff 2023-03-01", {"cutoff": date(2023, 3, 1)}),
        (
            "stream_fact_trips",
            "--every 30s",
            {"pace": Pace(every=timedelta(seconds=30))},
        ),
        (
            "archive_trips_assign_ids",
            "--renames a=b,c=d",
            {"renames": {"a": "b", "c": "d"}},
        ),
    ],
)
def test_options_are_parsed_into_job_arguments(job, words, expected):
    parser = ArgumentParser()
    add_job_options(parser, JOBS[job])
    assert get_job_arguments(JOBS[job], parser.parse_args(words.split())) == expected


def test_duration_option_requires_unit(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "customer_journeys", tiny_dir, "--max-stop", "90"])
    assert "invalid duration" in capsys.readouterr().err


def test_save_to_database_overwrites_table(spark, tiny_dir, tmp_path, with_settings):
    with_settings(
        {"spark.hailstone.jdbc.url": f"jdbc:derby:{tmp_path}/database;create=true"}
    )
    for top_n in ("3", "1"):
        options = ["--places", top_n, "--save-to-database", "top_zones"]
        assert main(["run", "top_zones_per_hour", tiny_dir, *options]) == 0
    expected_sql = (
        f"SELECT * FROM ({load_sql('reports/busiest_zones')}) WHERE place = 1"
    )
    assert_matches_sql(
        get_session_database(spark).read(spark, "top_zones"), expected_sql, tiny_dir
    )


def test_compact_lists_obsolete_directories(spark, frame, tmp_path, capsys):
    table = ParquetTable(spark, str(tmp_path), "id int, amount int", key=["id"])
    table.append(frame([(1, 10), (2, 20)], "id int, amount int"))
    table.merge(frame([(1, 11)], "id int, amount int"))
    obsolete_dirs = sorted(map(str, tmp_path.iterdir()))
    assert main(["compact", str(tmp_path), "--key", "id"]) == 0
    assert capsys.readouterr().out.split() == obsolete_dirs
    assert_rows_equal(table.read(), [(1, 11), (2, 20)])
