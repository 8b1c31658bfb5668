"""Test that scanning token files for separators recovers the original document lengths."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit, substring_index

from hailstone.llm.token_counts import TokenLayout, document_lengths, list_token_files
from tests.compare import assert_rows_equal

# With two-byte IDs, 256 followed by 1 forms the separator's byte pattern across a token boundary.
SEPARATOR, OTHER_TOKENS = 257, [256, 1, 0, 65535]


def write_token_file(path, layout, lengths, is_terminated=True, stray=b""):
    """Write a token file with the given document lengths and return the expected rows."""
    rng = random.Random(1)
    tokens = [
        token for n in lengths for token in [*rng.choices(OTHER_TOKENS, k=n), SEPARATOR]
    ]
    body = np.array(tokens if is_terminated else tokens[:-1], layout.dtype).tobytes()
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(b"\1" * layout.header_bytes + body + stray)
    starts = accumulate((n + 1 for n in lengths), initial=0)
    return [
        (path.name, ordinal, start, n, is_terminated or ordinal < len(lengths) - 1)
        for ordinal, (n, start) in enumerate(zip(lengths, starts))
    ]


@pytest.mark.parametrize(
    "layout, by_range",
    [
        (TokenLayout(SEPARATOR, block_tokens=64), True),
        (TokenLayout(SEPARATOR, ">u4", header_bytes=7, block_tokens=5000), True),
        (TokenLayout(SEPARATOR, header_bytes=3), False),
    ],
)
def test_recovers_document_lengths_across_blocks(spark, tmp_path, layout, by_range):
    lengths = [0, 62, 63, 64, 0, 0, 9000, *random.Random(2).choices(range(9), k=1500)]
    expected = [
        *write_token_file(tmp_path / "a.bin", layout, lengths),
        *write_token_file(
            tmp_path / "odd name/100% [b].bin", layout, [3, 200], is_terminated=False
        ),
        *write_token_file(
            tmp_path / "c.bin", layout, [128], is_terminated=False, stray=b"\1"
        ),
        *write_token_file(tmp_path / "empty.bin", layout, []),
    ]
    (tmp_path / "notes.txt").write_text("not tokens")
    files = list_token_files(spark, str(tmp_path)).withColumn("file", lit("clash"))
    result_df = document_lengths(files.union(files), layout, by_range)
    assert_rows_equal(
        result_df.withColumn("file", substring_index("file", "/", -1)), expected
    )


def test_handles_empty_directory(spark, tmp_path):
    assert document_lengths(
        list_token_files(spark, str(tmp_path)), TokenLayout(SEPARATOR)
    ).isEmpty()
