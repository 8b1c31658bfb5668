"""Vectorised word tokenisation and shingling of text batches into arrays of 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailstone.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    binary_column,
    sliding_uint64,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    batch_slices,
    concat_ranges,
    run_bounds,
)

# Word separator sets. Non-ASCII bytes are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Process texts in chunks of this size to limit memory usage per task.
_CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 512


class Words:
    """A batch of texts split into ASCII-lowercased words. Null texts have no words."""

    def __init__(self, texts: pa.Array, separators: bytes):
        data, offsets = flatten_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        delimited = (
            np.insert(data, offsets, ord(" ")).tobytes().translate(translation_table)
        )
        self._data = np.frombuffer(delimited, np.uint8)
        in_word = self._data != ord(" ")
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = self._edges[::2]
        self.lengths = self._edges[1::2] - starts
        self.offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.offsets)
        self.hashes = _hash_words(self._data, starts, self.lengths)

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles and the shingle count per text.

        With `keep_short`, a non-empty text of fewer than `width` words yields a single shingle,
        hashed as if `width` were its word count.
        """
        min_counts = np.minimum(self.counts, 1) if keep_short else 0
        counts = np.maximum(self.counts - width + 1, min_counts)
        padded_offsets = counts_to_offsets(self.counts + width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes
        sums = np.zeros(padded_offsets[-1], np.uint64)
        for shift in reversed(range(width)):
            sums *= GOLDEN_GAMMA
            sums += padded[shift : shift + len(sums)]
        return mix64(sums[concat_ranges(padded_offsets[:-1], counts)]), counts

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `indices`."""
        words_and_gaps = binary_column(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_gaps.take(2 * indices)


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide `texts` into chunks of about 1 MB without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return batch_slices(sizes + _BYTES_PER_ROW, _CHUNK_BYTES)


def count_hashes_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and frequency of each distinct (text, hash) pair."""
    text_indices = counts_to_parent_indices(counts)
    order = np.argsort(hashes + text_indices.view(np.uint64))
    text_indices = text_indices[order]
    hashes = hashes[order]
    bounds = run_bounds(hashes, text_indices)
    return text_indices[bounds[:-1]], hashes[bounds[:-1]], np.diff(bounds)


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words of any length, eight bytes at a time."""
    chunk_counts = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, chunk_counts) << 3
    remaining = np.repeat(lengths, chunk_counts) - byte_offsets
    values = sliding_uint64(data)[np.repeat(starts, chunk_counts) + byte_offsets]
    values &= BYTE_MASKS[np.minimum(remaining, 8)]
    values = mix64(mix64(values) + remaining.view(np.uint64) * GOLDEN_GAMMA)
    return np.add.reduceat(values, counts_to_offsets(chunk_counts)[:-1])
