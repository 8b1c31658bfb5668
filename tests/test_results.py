"""Compare job results against reference SQL for jobs that can be expressed in plain SQL."""

from functools import partial

import pytest

from hailstone.jobs import JOBS
from hailstone.operators.joins import hot_keys
from hailstone.plain_sql import load_sql
from hailstone.reports import weather_demand
from tests.compare import assert_matches_sql


def test_latest_weather_with_hot_timestamp_keys(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(weather_demand, "hot_keys", partial(hot_keys, min_rows=20))
    actual_df = JOBS["trips_with_latest_weather"](spark, awkward_dir)
    assert_matches_sql(actual_df, load_sql("reports/latest_weather"), awkward_dir)
