"""A Bloom filter over 64-bit hashes, built with Spark and broadcast to tasks (at most 32 MB)."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftrightunsigned

# A hash's low bits select a 64-bit block; three groups of six high bits select the bits to set.
_BIT_SHIFTS = 46, 52, 58
_LEAST_CELL_BITS, _MOST_CELL_BITS = 15, 22


class BloomFilter:
    """Bloom filter over a bigint column. Exceeding its capacity only adds false positives."""

    def __init__(self, df: DataFrame, hash_col: str):
        def set_bit(mask: Column, shift: int) -> Column:
            bit_index = shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
            return mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )

        n_blocks = 2 ** min(
            max(df.count().bit_length() + 1, _LEAST_CELL_BITS), _MOST_CELL_BITS
        )
        by_block = df.groupBy(col(hash_col).bitwiseAND(n_blocks - 1))
        block_ids, masks = by_block.agg(
            bit_or(reduce(set_bit, _BIT_SHIFTS, lit(0)))
        ).toArrow()
        blocks = np.zeros(n_blocks, np.int64)
        blocks[block_ids.to_numpy()] = masks.to_numpy()
        self._cells = df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test membership with no false negatives. False positives increase as the filter fills."""
        all_blocks = self._cells.value
        blocks = all_blocks[hashes.view(np.int64) & (len(all_blocks) - 1)]
        matches = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            matches &= blocks >> (hashes >> shift & 63)
        return matches.astype(bool)
