"""Column profiles and distribution drift per source file, for detecting anomalous files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    log2,
    signum,
    struct,
    try_divide,
    when,
)

from hailstone.functions.numbers import is_finite, sum_or_zero
from hailstone.operators.quantiles import count_values
from hailstone.sources.inputs import read_input

TRIP_MEASURES = (
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns per group: null and non-finite counts, and exact finite-value stats.

    A single scan computes value frequencies. Measures have low cardinality, so little is shuffled.
    """
    value, freq = col("value"), col("n")
    finite = when(is_finite(value), value)
    return (
        count_values(
            _unpivot_columns(df, group_col, columns), group_col, "column_name", "value"
        )
        .groupBy(group_col, "column_name")
        .agg(
            F.sum(freq).alias("row_count"),
            sum_or_zero(when(value.isNull(), freq)).alias("null_count"),
            sum_or_zero(when(~is_finite(value), freq)).alias("non_finite_count"),
            count(finite).alias("distinct_count"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            (F.sum(finite * freq) / F.sum(when(is_finite(value), freq))).alias(
                "mean_value"
            ),
        )
    )


def distribution_shifts(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each group's distribution with that of all other groups, per numeric column.

    Values are binned by powers of two: 0, [1, 2), [2, 4) and so on, likewise for fractions and
    negatives, with a null bin for missing or non-finite values. `shifted_share` is the total
    variation distance, the share of the group's rows that would have to change bin to match the
    other groups. It is normally near 0, and large if a unit changed or a column was left empty.
    `surplus_class` is the most overrepresented bin and `largest_surplus` is its excess share. All
    three are null if there is only one group.
    """
    value = col("value")
    freq = col("n")
    surplus = col("surplus")
    # The epsilon keeps exact powers of two in the right bin despite floating-point error in log2.
    power_of_two = signum(value) * F.pow(2.0, floor(log2(F.abs(value)) + 1e-9))
    value_bin = (
        when(value == 0, 0.0).when(is_finite(value), power_of_two).alias("class")
    )
    counts = count_values(
        _unpivot_columns(df, group_col, columns), group_col, "column_name", value_bin
    )

    def count_rows(*keys: str) -> Column:
        return F.sum(freq).over(Window.partitionBy("column_name", *keys))

    baseline_share = try_divide(
        count_rows("class") - freq, count_rows() - count_rows(group_col)
    )
    rounded_surplus = F.round(surplus, 9)
    return (
        counts.withColumn("surplus", freq / count_rows(group_col) - baseline_share)
        .groupBy(group_col, "column_name")
        .agg(
            F.sum(freq).alias("row_count"),
            F.sum((surplus + F.abs(surplus)) / 2).alias("shifted_share"),
            F.max(surplus).alias("largest_surplus"),
            F.max(when(rounded_surplus > 0, struct(rounded_surplus, "class")))[
                "class"
            ].alias("surplus_class"),
        )
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measures of each monthly trip file.

    Returns one row per file and measure, with null, non-finite and distinct counts, range and mean.
    Use it to spot an anomalous file before it reaches the marts.
    """
    return profile_columns(
        read_input(spark, data_dir, "taxi_trips"), "source_file", TRIP_MEASURES
    )


def trip_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of each monthly file's measures with that of all other files.

    Returns one row per file and measure. It detects unit changes and unpopulated columns, which a
    few outliers could mask in a mean.
    """
    trips = read_input(spark, data_dir, "taxi_trips")
    return distribution_shifts(trips, "source_file", TRIP_MEASURES)


def _unpivot_columns(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    numeric_df = df.select(group_col, *(col(name).cast("double") for name in columns))
    return numeric_df.unpivot(group_col, list(columns), "column_name", "value")
