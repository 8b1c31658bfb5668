"""Vectorized tokenization and shingling, checked against pure Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstone.llm.arrays import batch_slices
from hailstone.llm.tiles import union_roots
from hailstone.llm.words import NOT_ALPHANUMERIC, Words, count_hashes_per_text

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "é", "7", " ", "\n", "-", "\0", "longerthaneight"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(max_examples=150, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_hashes_match_iff_shingles_are_equal(texts, width):
    tokenized = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], NOT_ALPHANUMERIC)
    assert words.spelled(np.arange(len(words.hashes))).to_pylist() == sum(tokenized, [])

    starts = [range(max(len(doc) - width + 1, bool(doc))) for doc in tokenized]
    expected = [
        [tuple(doc[i : i + width]) for i in offsets]
        for doc, offsets in zip(tokenized, starts)
    ]
    hashes, counts = words.shingles(width, keep_short=True)
    assert counts.tolist() == [len(shingles) for shingles in expected]
    all_shingles = sum(expected, [])
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )

    text_indices, _, freqs = count_hashes_per_text(hashes, counts)
    expected_freqs = [
        (i, n)
        for i, shingles in enumerate(expected)
        for n in Counter(shingles).values()
    ]
    assert sorted(zip(text_indices, freqs)) == sorted(expected_freqs)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 30), max_size=20))
def test_batch_slices_cover_all_rows_within_budget(weights):
    batches = [
        weights[batch_slice] for batch_slice in batch_slices(np.array(weights, int), 10)
    ]
    assert sum(batches, []) == weights
    assert all(sum(batch[:-1]) < 10 for batch in batches)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_union_roots_assigns_smallest_index_in_component(edges):
    expected = list(range(12))
    for edge in edges:
        low, high = sorted(expected[node] for node in edge)
        expected = [low if root == high else root for root in expected]
    assert (
        union_roots(np.arange(12), *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )
