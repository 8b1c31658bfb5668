"""Exact quantiles and modes from value counts.

Spark's `percentile`, `median` and `mode` hold all distinct values of a group in one task's memory.
Here the caller first counts rows per group and value into a column `n`, which aggregates map-side.
`with_running_totals` or `with_window_totals` over `n` then gives each value's cumulative count:

    counts = trips.groupBy("route", "seconds").agg(F.count("*").alias("n"))
    ranked = with_running_totals(counts, ["route"], "seconds", ["n"])
    ranked.groupBy("route").agg(median("seconds"))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when


def count_values(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each distinct combination of `columns` with its row count `n`."""
    return df.groupBy(*columns).agg(count("*").alias("n"))


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Return an aggregate expression for the nearest-rank quantile `numerator / denominator`."""
    reaches_rank = col("running_n") * denominator >= col("total_n") * numerator
    return F.min(when(reaches_rank, col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate expression for the median, averaging the middle two for even counts."""
    upper_median = F.min(when(col("running_n") * 2 > col("total_n"), col(value_col)))
    return quantile(value_col, 1, 2) / 2 + upper_median / 2


def most_frequent(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's non-null value with the highest `n`, breaking ties by smallest value."""
    mode = F.min(struct((-col("n")).alias("rarity"), value_col))[value_col]
    return (
        counts.filter(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(mode.alias(value_col))
    )
