"""One pass of a distributed suffix sort: sort all rank pairs and give equal pairs the same rank.

A corpus has one position per byte, too many to shuffle as individual rows. The text is therefore
split into blocks and pairs are shuffled as arrays: each block sends its distinct pairs to buckets
by sort key, one task sorts each bucket, and the rank updates are shuffled back. This limits skew,
since even a pair that makes up a third of the corpus reaches its bucket only once per block. The
blocks themselves are not shuffled: they are stored in a bucketed table that every pass reads.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailstone.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    flatten_bytes,
    run_bounds,
    run_starts,
)
from hailstone.llm.rows import hint_shuffle_join
from hailstone.sources.workspace import materialize, materialize_bucketed

# Sentinel rank for a pair that occurs with only one distinct value. Values may be any other bigint.
UNIQUE = np.iinfo(np.int64).max

_PAIRS_SCHEMA = "bucket long, block long, left binary, right binary, least binary"
_RANK_UPDATES_SCHEMA = "bucket long, block long, lowered binary, is_shared binary"
_BLOCKS_PER_TASK = 5
# Spark's limit on the number of buckets in a table.
_MAX_TASKS = 100_000


class Pairs(NamedTuple):
    """A block's (`left`, `right`) pairs, with the `position` and `value` of each."""

    position: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


class _EquivalenceClasses:
    """Groups of equal pairs in sort order.

    `example` holds the index of a representative pair for each group, and `least` its minimum value.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, value: np.ndarray):
        order, is_start = _argsort_pairs(_sort_keys(left, right), left, right)
        self.example = order[is_start]
        self.of_pair = np.empty_like(order)
        self.of_pair[order] = np.cumsum(is_start) - 1
        self.least = np.full(len(self.example), UNIQUE)
        np.minimum.at(self.least, self.of_pair, value)


def repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition by `block`, with a partition count suited to about `num_blocks` blocks."""
    return df.repartition(_num_partitions(df, num_blocks), "block")


def join_by_block(
    chunks: DataFrame, metadata: DataFrame, join_keys: list[str], num_blocks: int
) -> DataFrame:
    """Join on `block` and `join_keys`, reusing the shuffle that partitions the rows by block."""
    num_tasks = _num_partitions(chunks, num_blocks)
    shuffle_partitions = int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The join would reshuffle inputs with fewer partitions than configured. Rounding up to a
    # multiple of the task count ensures each partition still holds only one task's blocks.
    num_partitions = num_tasks * math.ceil(shuffle_partitions / num_tasks)
    metadata = hint_shuffle_join(metadata.repartition(num_partitions, "block"))
    return chunks.repartition(num_partitions, "block").join(
        metadata, ["block", *join_keys]
    )


def materialize_by_block(chunks: DataFrame, num_blocks: int) -> DataFrame:
    """Materialize chunks that are already partitioned by block, preserving the partitioning."""
    return materialize_bucketed(chunks, "block", _num_partitions(chunks, num_blocks))


def rerank_pairs(
    chunks: DataFrame,
    num_blocks: int,
    extract_pairs: Callable[[pa.Table], Pairs],
    build_output: Callable[[pa.Table, Pairs, np.ndarray], pa.Table],
    schema: str,
    waves: int = 1,
    blocks_per_bucket: int = 1,
) -> DataFrame:
    """Rank each pair by the minimum value among all equal pairs, or as UNIQUE.

    `extract_pairs` reads the pairs from one block's chunks, which may arrive in any order.
    `build_output` converts a block, its pairs and their new ranks into rows matching `schema`.
    Buckets are sorted in `waves` sequential batches to reduce peak shuffle disk usage. `chunks` is
    read once per wave and again to apply the updates, so store it with `materialize_by_block`.
    """
    num_buckets = num_blocks // blocks_per_bucket + 1
    num_tasks = _num_partitions(chunks, num_blocks)
    chunks_by_block = chunks.groupBy("block")

    def compute_rank_updates(bucket_range: range) -> DataFrame:
        def serialize_block(block: pa.Table) -> pa.Table:
            return _serialize_pairs(
                block["block"][0].as_py(),
                extract_pairs(block),
                num_buckets,
                bucket_range,
            )

        sent = chunks_by_block.applyInArrow(serialize_block, _PAIRS_SCHEMA).repartition(
            num_tasks, "bucket"
        )
        return materialize(
            sent.groupBy("bucket").applyInArrow(_sort_bucket, _RANK_UPDATES_SCHEMA)
        )

    def apply_rank_updates(block: pa.Table, updates: pa.Table) -> pa.Table:
        pairs = extract_pairs(block)
        return build_output(block, pairs, _resolve_ranks(pairs, updates))

    wave_bounds = sorted({num_buckets * wave // waves for wave in range(waves + 1)})
    updates = reduce(
        DataFrame.union,
        [compute_rank_updates(range(*bounds)) for bounds in pairwise(wave_bounds)],
    )
    updates_by_block = repartition_by_block(updates, num_blocks).groupBy("block")
    return chunks_by_block.cogroup(updates_by_block).applyInArrow(
        apply_rank_updates, schema
    )


def _num_partitions(df: DataFrame, num_blocks: int) -> int:
    """Choose a partition count that uses every core before giving a task multiple blocks."""
    min_partitions = min(num_blocks, df.sparkSession.sparkContext.defaultParallelism)
    return min(max(num_blocks // _BLOCKS_PER_TASK + 1, min_partitions), _MAX_TASKS)


def _sort_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash pairs into sort keys. Any order groups equal pairs; hashing also balances the buckets."""
    keys = left.view(np.uint64) * GOLDEN_GAMMA
    keys ^= keys >> 32
    keys *= GOLDEN_GAMMA
    keys += right.view(np.uint64)
    keys ^= keys >> 32
    keys *= GOLDEN_GAMMA
    return keys


def _argsort_pairs(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by (key, left, right), and a mask of where each new pair starts.

    Packing the row index into each key's low bits and sorting is several times faster than an
    argsort. Distinct pairs can collide in the remaining bits, so those are detected and re-sorted.
    """
    row_bits = len(keys).bit_length()
    packed = np.sort(
        keys >> row_bits << row_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = packed.view(np.int64) & (2**row_bits - 1)
    prefixes = packed >> row_bits
    is_start = run_starts(left[order], right[order])
    if (is_collision := is_start & ~run_starts(prefixes)).any():
        collision_indices = np.flatnonzero(np.isin(prefixes, prefixes[is_collision]))
        rows = order[collision_indices]
        order[collision_indices] = rows[
            np.lexsort((right[rows], left[rows], keys[rows]))
        ]
        is_start = run_starts(left[order], right[order])
    return order, is_start


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def _serialize_pairs(
    block: int, pairs: Pairs, num_buckets: int, bucket_range: range
) -> pa.Table:
    bucket_ids = _assign_buckets(_sort_keys(pairs.left, pairs.right), num_buckets)
    indices = np.flatnonzero(
        (bucket_ids >= bucket_range.start) & (bucket_ids < bucket_range.stop)
    )
    classes = _EquivalenceClasses(
        pairs.left[indices], pairs.right[indices], pairs.value[indices]
    )
    distinct_indices = indices[classes.example]
    bounds = run_bounds(bucket_ids[distinct_indices])
    return pa.table(
        {
            "bucket": bucket_ids[distinct_indices[bounds[:-1]]],
            "block": np.full(len(bounds) - 1, block),
            "left": binary_column(pairs.left[distinct_indices], bounds),
            "right": binary_column(pairs.right[distinct_indices], bounds),
            "least": binary_column(classes.least, bounds),
        }
    )


def _sort_bucket(sent: pa.Table) -> pa.Table:
    """Flag pairs shared across blocks and compute each pair's delta from its global minimum value."""
    left, right, min_values = (
        _decode_int64(sent[name]) for name in ("left", "right", "least")
    )
    bounds = flatten_bytes(sent["least"])[1] // min_values.itemsize
    classes = _EquivalenceClasses(left, right, min_values)
    is_shared = np.bincount(classes.of_pair) > 1
    return pa.table(
        {
            "bucket": sent["bucket"],
            "block": sent["block"],
            "lowered": binary_column(
                min_values - classes.least[classes.of_pair], bounds
            ),
            "is_shared": binary_column(
                is_shared[classes.of_pair].view(np.uint8), bounds
            ),
        }
    )


def _resolve_ranks(pairs: Pairs, updates: pa.Table) -> np.ndarray:
    """Return each pair's new rank. Sorted by bucket, the updates align with the block's classes."""
    updates = updates.sort_by("bucket")
    classes = _EquivalenceClasses(pairs.left, pairs.right, pairs.value)
    is_shared = flatten_bytes(updates["is_shared"])[0].astype(bool)
    is_shared[classes.of_pair[pairs.value > classes.least[classes.of_pair]]] = True
    ranks = np.where(
        is_shared, classes.least - _decode_int64(updates["lowered"]), UNIQUE
    )
    return ranks[classes.of_pair]


def _decode_int64(column: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(column)[0].view(np.int64)
