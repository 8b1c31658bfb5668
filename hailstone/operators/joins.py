"""Equi-join helpers for size-checked broadcasts, skew handling and null-safe keys."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

MAX_BROADCAST_ROWS = 200_000
# Id-only rows take a few dozen bytes each.
MAX_BROADCAST_IDS = 1_000_000
HOT_KEY_ROWS = 50_000
# A task buffers its rows once per aggregation, at about 100 bytes per row.
_ROWS_PER_TASK = 500_000
_SAMPLED_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 1024
_MAX_CELLS = 10_000
_MAX_RANGES = 16


def has_at_most(rows: DataFrame, limit: int) -> bool:
    """Return whether there are at most `limit` rows. Each task stops reading past the limit."""
    return rows.select().offset(limit).isEmpty()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if there are at most `max_rows` rows; larger inputs are shuffled."""
    return broadcast(rows) if has_at_most(rows, max_rows) else rows


def hot_keys(
    rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS
) -> list[str | None]:
    """Return the values of `key`, as strings, that would skew a shuffle on that key.

    A key is hot if its row count, estimated from a sample, reaches `min_rows`, a quarter of an
    average partition, and 1/10,000 of all rows. There are therefore at most 10,000 hot keys.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = min(4 * num_partitions, _MAX_HOT_KEYS)
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / min_rows)
    sample = rows.select(key).sample(fraction, seed=0)
    counts = sample.rollup(key).agg(
        count("*").alias("n"), grouping(key).alias("is_total")
    )
    frequent = counts.filter(col("n") >= fraction * min_rows)
    total_first = frequent.orderBy(desc("is_total"), desc("n"))
    top_counts = total_first.select(col(key).cast("string"), "n").take(max_keys + 1)
    return [value for value, n in top_counts[1:] if n * max_keys >= top_counts[0].n]


def has_hot_key(rows: DataFrame, key: str, hot: Sequence[str | None]) -> Column:
    """Return a predicate matching rows whose `key` is one of the non-null `hot` values."""
    key_type = rows.schema[key].dataType
    return col(key).isin(
        [lit(value).cast(key_type) for value in hot if value is not None]
    )


def partition_unless_skewed(
    rows: DataFrame, key: str, hot: Sequence[str | None], size: int | None = None
) -> DataFrame:
    """Repartition by `key` up front so downstream aggregations and joins on it share one shuffle.

    If there are `hot` keys, the input is returned unchanged. The next operation, such as
    `distinct`, then combines rows map-side and shuffles on more columns than the key. Pass an
    estimated row count as `size` if counting is expensive.
    """
    if hot:
        return rows
    return partition_by_size(rows, [key], rows.count() if size is None else size)


def partition_by_size(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by `keys`, deriving the partition count from the estimated row count `size`.

    Larger inputs get more tasks rather than larger ones. Spark sizes partitions by compressed
    bytes, so millions of narrow rows could otherwise end up in a single task's hash tables.
    """
    min_partitions = math.ceil(size / _ROWS_PER_TASK)
    if min_partitions <= 1:
        return rows.repartition(*keys)
    # Using fewer partitions than the other side of a join would trigger another shuffle.
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(min_partitions, shuffle_partitions), *keys)


def join_many_to_one(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence[str | None] | None = None,
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti join to a `lookup` that is unique on `key`.

    Spark only splits a skewed join if both sides are shuffled specifically for it, which is not
    the case for a side already aggregated by the key. Hot keys therefore use a broadcast join, and
    all other rows use a regular join. Pass `hot` if `hot_keys` can be computed from a cheaper
    DataFrame than `df`; it never affects the result.
    """
    hot = hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup, key, how)
    is_hot = has_hot_key(df, key, hot)
    skewed_rows = df.filter(is_hot | col(key).isNull())
    regular_rows = df.filter(~is_hot & col(key).isNotNull())
    broadcast_joined = skewed_rows.join(broadcast(lookup.filter(is_hot)), key, how)
    return regular_rows.join(lookup, key, how).union(broadcast_joined)


def join_low_cardinality(
    large: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join on a low-cardinality key, where a regular shuffle would leave most tasks idle.

    `other` is broadcast if it is small. Otherwise `large` is salted by its `spread_by` column and
    `other` is replicated for each salt value.
    """
    if has_at_most(other, max_broadcast_rows):
        return large.join(broadcast(other), key)
    num_salts = min(large.sparkSession.sparkContext.defaultParallelism, _MAX_SALTS)
    salted = large.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(num_salts)).cast("int")
    )
    replicated = other.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


class KeyRangeFilter:
    """Prunes a large table to the `key` ranges that can match a `batch`.

    Ids increase over time, so a batch's keys fall into a few narrow ranges: one for new rows, and
    one for each late or redelivered row. `condition` filters on these ranges so Parquet can skip
    the rest of the table. Small batches also filter the scan with a broadcast semi join.
    """

    def __init__(
        self, batch: DataFrame, key: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ):
        if isinstance(batch.schema[key].dataType, IntegralType):
            size, ranges = _key_ranges(batch, key)
            predicates = (col(key).between(*bounds) for bounds in ranges)
            self.condition = reduce(or_, predicates, col(key).isNull())
        else:
            size, self.condition = batch.count(), lit(True)
        self._few_keys = batch.select(key) if size <= max_broadcast_rows else None

    def narrowed(self, target: DataFrame) -> DataFrame:
        """Drop rows of `target` that cannot match the batch, without shuffling `target`."""
        target = target.filter(self.condition)
        if self._few_keys is None:
            return target
        return join_null_safe(
            target, broadcast(self._few_keys), self._few_keys.columns, "semi"
        )


def prune_for_join(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Prune `target` to the rows that may match `batch`, using a `KeyRangeFilter`."""
    return KeyRangeFilter(batch, key, max_broadcast_rows).narrowed(target)


def find_missing_rows(
    rows: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Return the `rows` whose `keys` are not in `target`, using null-safe equality.

    `target` may be much larger and is the only side an anti join can broadcast, so it is pruned
    first to avoid shuffling a whole table for a small batch. If `rows` is expensive to compute,
    pass the `source` it derives from, and that DataFrame's keys are used for pruning instead.
    """
    pruned = prune_for_join(target, rows if source is None else source, keys[0])
    return join_null_safe(rows, pruned.select(*keys), keys, "anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _key_ranges(batch: DataFrame, key: str) -> tuple[int, list[tuple[int, int]]]:
    """Return the batch's row count and the bounds of a few ranges that cover all its keys.

    Keys are grouped into buckets, which are widened until there are few enough to collect. The
    buckets are then split into ranges at the largest gaps.
    """
    bounds = F.min(key).alias("low"), F.max(key).alias("high")
    for bits in range(8, 64, 12):
        grouped = batch.groupBy(shiftright(col(key).cast("long"), bits).alias("cell"))
        buckets = (
            grouped.agg(count("*").alias("n"), *bounds)
            .orderBy("cell")
            .take(_MAX_CELLS + 1)
        )
        if len(buckets) <= _MAX_CELLS:
            break
    non_null = [bucket for bucket in buckets if bucket.cell is not None]
    indices_by_gap = sorted(
        range(1, len(non_null)), key=lambda i: non_null[i - 1].cell - non_null[i].cell
    )
    splits = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(non_null)})
    ranges = [
        (non_null[start].low, non_null[end - 1].high) for start, end in pairwise(splits)
    ]
    return sum(bucket.n for bucket in buckets), ranges
