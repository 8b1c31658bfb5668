"""Running totals and sequential ids that avoid processing a large group in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    first,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from hailstone.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    partition_by_size,
)
from hailstone.sources.workspace import materialize

MAX_WINDOW_ROWS = 100_000
_MAX_SLICES = 20_000
_FILE_STARTS = pa.schema({"_file": pa.string(), "_first": pa.int64()})


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
    reach: int | None = None,
) -> DataFrame:
    """Add `running_<c>` (the cumulative sum through the current row) and `total_<c>` per group.

    `order_col` must be numeric, non-null and unique within each group. Groups larger than
    `max_window_rows` are split into slices at the quantiles of `order_col`, and the slices are
    summed in parallel. All other groups use a regular window.

    If `reach` is set, the sum is a moving sum over rows whose `order_col` is within `reach` of the
    current row's, in either direction. This requires an integer `order_col`, non-empty `keys` and
    non-null `columns`. Such inputs are event-level and much larger than value counts, so the
    number of tasks scales with the row count.
    """
    df = materialize(df)

    def apply_window(small_df: DataFrame) -> DataFrame:
        partitioned = (
            small_df if reach is None else partition_by_size(small_df, keys, df.count())
        )
        return with_window_totals(partitioned, keys, order_col, columns, reach)

    group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    large_groups = group_sizes.filter(col("_rows") > max_window_rows)
    large_row_count = large_groups.agg(F.sum("_rows")).first()[0]
    if not large_row_count:
        return apply_window(df)

    large_groups = broadcast_if_small(materialize(large_groups.drop("_rows")))
    large_group_rows, small_group_rows = (
        join_null_safe(df, large_groups, keys, how) for how in ("semi", "anti")
    )
    num_slices = math.ceil(large_row_count / max_window_rows)
    if reach is None:
        large_totals = _totals_by_slice(
            _with_slice(large_group_rows, order_col, num_slices),
            keys,
            order_col,
            columns,
        )
    else:
        large_totals = _moving_totals_by_slice(
            large_group_rows,
            keys,
            order_col,
            columns,
            reach,
            num_slices,
            large_row_count,
        )
    return apply_window(small_group_rows).unionByName(large_totals)


def with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    reach: int | None = None,
) -> DataFrame:
    """Compute `with_running_totals` using a regular window, for groups known to be small."""
    window = _cumulative_window(keys, order_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def prefix_sum(name: str, offset: int) -> Column:
        return F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, offset))

    def running_sum(name: str) -> Column:
        if reach is None:
            return F.sum(name).over(window)
        # Subtract prefix sums, because Spark would recompute a sliding frame for every row.
        return zeroifnull(prefix_sum(name, reach)) - zeroifnull(
            prefix_sum(name, -reach - 1)
        )

    return df.select(
        "*",
        *(running_sum(name).alias(f"running_{name}") for name in columns),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in columns),
    )


def with_sequential_ids(df: DataFrame, id_col: str, start_id: int) -> DataFrame:
    """Assign consecutive ids from `start_id`, in no particular order and without a shuffle.

    The rows are materialized and each id is derived from the row's file and row index, so a
    retried task assigns the same ids. Only one row per file is collected to the driver.
    """
    indexed = materialize(df).select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    rows_per_file = dict(indexed.groupBy("_file").count().collect())
    start_ids = list(accumulate(rows_per_file.values(), initial=start_id))[:-1]
    offsets = pa.table([list(rows_per_file), start_ids], schema=_FILE_STARTS)
    joined = indexed.join(
        broadcast_if_small(df.sparkSession.createDataFrame(offsets)), "_file"
    )
    return joined.select(*df.columns, (col("_first") + col("_row")).alias(id_col))


def _cumulative_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first(order_col))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_slice(df: DataFrame, order_col: str, num_slices: int) -> DataFrame:
    """Add `_slice`, an ascending index of roughly equal-sized quantile buckets of `order_col`."""
    num_slices = min(num_slices, _MAX_SLICES)
    # Adding 0.0 normalizes -0.0 to 0.0; Bucketizer's binary search would treat them as different.
    positioned = df.withColumn("_position", col(order_col).cast("double") + 0.0)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = positioned.approxQuantile("_position", probabilities, 0.25 / num_slices)
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_bucket")
    sliced = bucketizer.transform(positioned).withColumn(
        "_slice", col("_bucket").cast("int")
    )
    return sliced.drop("_position", "_bucket")


def _totals_by_slice(
    sliced: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    row_count: int = 0,
) -> DataFrame:
    """Compute running totals per slice, prepending an offset row with the sums of prior slices."""
    slice_keys = [*keys, "_slice"]
    slice_sums = sliced.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offset_rows = with_window_totals(slice_sums, keys, "_slice", columns).select(
        *slice_keys,
        *((col(f"running_{name}") - col(name)).alias(name) for name in columns),
        *(f"total_{name}" for name in columns),
    )
    window = _cumulative_window(slice_keys, order_col)
    totals = {f"running_{name}": F.sum(name).over(window) for name in columns}
    totals |= {f"total_{name}": first(f"total_{name}").over(window) for name in columns}
    with_offsets = sliced.unionByName(offset_rows, allowMissingColumns=True)
    if row_count:
        with_offsets = partition_by_size(with_offsets, slice_keys, row_count)
    return (
        with_offsets.withColumns(totals)
        .filter(col(order_col).isNotNull())
        .drop("_slice")
    )


def _moving_totals_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    reach: int,
    num_slices: int,
    row_count: int,
) -> DataFrame:
    """Compute moving sums as a running total of add and subtract events (a sweep line).

    Each row's value is added `reach` before its position and subtracted `reach` after it, so no
    slice needs rows from another, however many fall within the window.
    """

    def build_event(sign: int) -> Column:
        # Original rows use even positions, leaving odd ones for the add and subtract events.
        position = 2 * col(order_col).cast("long") - sign * (2 * reach + 1)
        return struct(position.alias("_place"), lit(sign).alias("_sign"))

    signs = (1, 0, -1)
    deltas = {f"_{name}": col(name) * col("_sign") for name in columns}
    events = df.select("*", inline(array(*map(build_event, signs)))).withColumns(deltas)
    is_original = col("_sign") == 0
    masked_cols = {
        name: when(is_original, col(name)) for name in df.columns if name not in keys
    }
    sliced = _with_slice(
        events.withColumns(masked_cols), "_place", len(signs) * num_slices
    )
    totals = _totals_by_slice(
        sliced, keys, "_place", [*columns, *deltas], len(signs) * row_count
    )
    return totals.filter(is_original).select(
        *df.columns,
        *(col(f"running__{name}").alias(f"running_{name}") for name in columns),
        *(f"total_{name}" for name in columns),
    )
