"""Document-level text quality features for any language with whitespace-delimited words."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hailstone.llm.arrays import flatten_bytes, matrix_column, counts_to_parent_indices
from hailstone.llm.words import (
    WHITE_SPACE,
    Words,
    count_hashes_per_text,
    iter_text_chunks,
)

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "pauses",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_phrases",
)
_LETTER, _CAPITAL, _DIGIT, _PAUSE, _SYMBOL, _SPACE, _LINE_END = _CLASSES = range(7)
# Punctuation that ends clauses and sentences in prose.
_PAUSE_PUNCTUATION = ".,;:、。，"
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Compute the STATISTICS of a text as an array of finite numbers, treating null as empty.

    Counts and lengths are log-transformed and proportions are arcsine square root transformed, to
    approximate the normal distribution that discriminant analysis assumes.
    """

    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return matrix_column(
            np.vstack(
                [_compute_statistics(texts[chunk]) for chunk in iter_text_chunks(texts)]
            )
        )

    return statistics(make_valid_utf8(text))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + 1)))

    char_counts = _character_counts(texts).T
    visible_chars = char_counts[:_SPACE].sum(axis=0)
    words = Words(texts, WHITE_SPACE)
    word_text_indices, _, frequencies = count_hashes_per_text(
        words.hashes, words.counts
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, word_text_indices, frequencies - 1)
    shingles, shingle_counts = words.shingles(_PHRASE_WORDS)
    short_words = count_per_text(
        counts_to_parent_indices(words.counts)[words.lengths <= _SHORT_WORD_BYTES]
    )
    repeated_shingles = shingle_counts - count_per_text(
        count_hashes_per_text(shingles, shingle_counts)[0]
    )
    features = {
        "words": np.log1p(words.counts),
        "word_length": np.log1p(visible_chars / np.maximum(words.counts, 1)),
        "line_length": np.log1p(words.counts / (char_counts[_LINE_END] + 1)),
        "capitals": arcsine_ratio(
            char_counts[_CAPITAL], char_counts[_CAPITAL] + char_counts[_LETTER]
        ),
        "digits": arcsine_ratio(char_counts[_DIGIT], visible_chars),
        "pauses": arcsine_ratio(char_counts[_PAUSE], visible_chars),
        "symbols": arcsine_ratio(char_counts[_SYMBOL], visible_chars),
        "short_words": arcsine_ratio(short_words, words.counts),
        "distinct_words": arcsine_ratio(
            count_per_text(word_text_indices), words.counts
        ),
        "commonest_word": arcsine_ratio(max_repeats, words.counts),
        "repeated_phrases": arcsine_ratio(repeated_shingles, shingle_counts),
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _character_counts(texts: pa.Array) -> np.ndarray:
    """Count the characters in each text by character class."""
    data, offsets = flatten_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    continuations = np.flatnonzero(data >> 6 == 0b10)
    lengths = np.diff(offsets - np.searchsorted(continuations, offsets))
    class_lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _character_class(chr(cp)) for cp in unique_code_points
    ]
    flat_indices = (
        counts_to_parent_indices(lengths) * len(_CLASSES) + class_lookup[code_points]
    )
    return np.bincount(flat_indices, minlength=len(texts) * len(_CLASSES)).reshape(
        len(texts), -1
    )


def _character_class(character: str) -> int:
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _LETTER
    if character.isdigit():
        return _DIGIT
    return _PAUSE if character in _PAUSE_PUNCTUATION else _SYMBOL
