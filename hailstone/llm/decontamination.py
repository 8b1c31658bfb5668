"""Benchmark decontamination using a prefix-filtered set similarity join (Xiao et al., WWW 2008).

Each window of a benchmark item is a set of (shingle, offset) pairs. A document span that meets the
containment threshold must include one of the window's rarest shingles, called its prefix; for full
containment, the prefix is the single rarest shingle. Only prefix shingles are therefore joined.
Length and position filters prune candidates where the window cannot fit, and the remaining
candidates are verified word by word.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from hailstone.llm.arrays import (
    list_column,
    counts_to_offsets,
    batch_slices,
    concat_ranges,
)
from hailstone.llm.bloom import BloomFilter
from hailstone.llm.rows import hint_shuffle_join, get_texts_by_id, deduplicate_by_id
from hailstone.llm.scans import merge_spans, total_length
from hailstone.llm.words import NOT_ALPHANUMERIC, Words, iter_text_chunks
from hailstone.operators.joins import broadcast_if_small
from hailstone.sources.workspace import materialised, materialize

_PROBE_SCHEMA = (
    "doc_id long, n_words long, shingle long, position long, context array<binary>"
)
_PROBE_BATCH_WORDS = 1 << 19


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark text and flagging a document as contaminated.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of equal length that has at least the fraction `containment` of its
    shingles at the same offsets; 1 requires an exact match. A document is contaminated if matches
    cover at least one in `words_per_hit` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    words_per_hit: int = 20

    def __post_init__(self):
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")

    def needed(self, n_shingles: Column) -> Column:
        """Return the minimum number of matching shingles for a window with `n_shingles`."""
        counts = range(self.window_words + 1)
        return lit([math.ceil(round(self.containment * count, 9)) for count in counts])[
            n_shingles
        ]


@materialised
def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Measure each document's overlap with the windows of `benchmark` (`item_id`, `text`).

    Returns one row per `doc_id` with `n_words`, the matched word `spans`, the matched word count
    `n_hit`, the matching `item_ids` and a `contaminated` flag.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null
    text has no words. `item_ids` is deduplicated; items with a null id match but are not listed.
    Documents with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = get_texts_by_id(docs)
    item_windows = materialize(_extract_item_windows(benchmark, rule.window_words))
    shingles = materialize(
        _window_shingles(item_windows.select("window").distinct(), rule)
    )
    width = least(size("window"), lit(rule.shingle_words))
    widths = [row[0] for row in shingles.select(width).distinct().collect()]

    prefixes = materialize(
        window_prefixes(
            shingles, _count_shingle_frequencies(texts, shingles, widths), rule
        )
    )
    probes = materialize(
        _build_probes(texts, BloomFilter(prefixes, "shingle"), widths, rule)
    )
    occurrences = materialize(_find_occurrences(probes, prefixes, rule))

    spans = merge_spans(occurrences.select("doc_id", "start", "end"))
    matched_windows = occurrences.select("doc_id", "window").distinct()
    matched_items = (
        matched_windows.join(broadcast_if_small(item_windows), "window")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = col("n_hit")
    return (
        probes.filter(col("shingle").isNull())
        .select("doc_id", "n_words")
        .join(spans, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn("n_hit", total_length("spans"))
        .withColumn(
            "contaminated", (n_hit > 0) & (n_hit * rule.words_per_hit >= col("n_words"))
        )
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Deduplicate documents by id and drop those `benchmark_overlap` flags, keeping all columns."""
    contaminated = (
        benchmark_overlap(docs, benchmark, rule).filter("contaminated").select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    return unique_docs.join(
        hint_shuffle_join(contaminated),
        unique_docs["doc_id"] == contaminated["doc_id"],
        "anti",
    )


def window_prefixes(
    shingles: DataFrame, frequencies: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each `window`'s k + 1 rarest shingles with their offsets, where a match may miss k."""
    sort_key = struct(
        coalesce("frequency", lit(0)).alias("frequency"), "shingle", "offset"
    )
    ranked_df = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(sort_array(collect_list(sort_key)).alias("ranked"))
    )
    n_shingles = size("ranked")
    prefix = F.slice("ranked", 1, n_shingles - rule.needed(n_shingles) + 1)
    return ranked_df.select("window", inline(prefix)).drop("frequency")


def _extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    @arrow_udf("array<binary>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words(texts, NOT_ALPHANUMERIC)
        return list_column(words.spelled(np.arange(len(words.hashes))), words.counts)

    items = benchmark.select(
        "item_id", tokenize("text").cast("array<string>").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    item_windows = items.select("item_id", explode(windows).alias("window"))
    return item_windows.filter(size("window") > 0).distinct()


def _window_shingles(windows: DataFrame, rule: ContaminationRule) -> DataFrame:
    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = Words(texts, NOT_ALPHANUMERIC)
        hashes, counts = words.shingles(rule.shingle_words, keep_short=True)
        return list_column(hashes.view(np.int64), counts)

    hashes = hash_shingles(array_join("window", " "))
    return windows.select("window", posexplode(hashes).alias("offset", "shingle"))


def _count_shingle_frequencies(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count corpus occurrences of each benchmark shingle, plus any Bloom filter false positives."""
    bloom_filter = BloomFilter(shingles, "shingle")

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                batch["text"][row_slice]
                for row_slice in iter_text_chunks(batch["text"])
            )
            candidates = [
                _find_candidate_shingles(
                    Words(chunk, NOT_ALPHANUMERIC), bloom_filter, widths
                )[0]
                for chunk in chunks
            ]
            shingle, frequency = np.unique(
                np.concatenate(candidates), return_counts=True
            )
            yield pa.record_batch({"shingle": shingle, "frequency": frequency})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return materialize(
        partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )


def _build_probes(
    texts: DataFrame,
    bloom_filter: BloomFilter,
    widths: Sequence[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Emit a row per candidate prefix shingle position, with the context words a window could span.

    Also emits one row per document with a null shingle, to carry the document's word count.
    """
    window_words = rule.window_words

    def probe_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(chunk["text"], NOT_ALPHANUMERIC)
        doc_ids = chunk["doc_id"].to_numpy()
        names = ["doc_id", "n_words", "shingle", "position", "context"]
        null_cols = [
            pa.nulls(len(chunk), t)
            for t in (pa.int64(), pa.int64(), pa.list_(pa.binary()))
        ]
        yield pa.record_batch([doc_ids, words.counts, *null_cols], names)

        shingle, doc_idx, position = _find_candidate_shingles(
            words, bloom_filter, widths
        )
        starts = np.maximum(position - window_words + 1, 0)
        sizes = np.minimum(position + window_words, words.counts[doc_idx]) - starts
        columns = doc_ids[doc_idx], words.counts[doc_idx], shingle, position
        for row_slice in batch_slices(sizes, _PROBE_BATCH_WORDS):
            context_words = words.spelled(
                concat_ranges(
                    words.offsets[doc_idx[row_slice]] + starts[row_slice],
                    sizes[row_slice],
                )
            )
            context = list_column(context_words, sizes[row_slice])
            yield pa.record_batch(
                [*(column[row_slice] for column in columns), context], names
            )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_chunks(batch["text"]):
                yield from probe_chunk(batch[row_slice])

    return texts.mapInArrow(probe_partition, _PROBE_SCHEMA)


def _find_candidate_shingles(
    words: Words, bloom_filter: BloomFilter, widths: Sequence[int]
) -> np.ndarray:
    """Return a 3 x n array (hash, document index, position) of shingles that pass the filter."""
    candidates = [np.empty((3, 0), np.int64)]
    for width in widths:
        hashes, counts = words.shingles(width)
        offsets = counts_to_offsets(counts)
        hit_idx = np.flatnonzero(bloom_filter.may_hold(hashes))
        doc_idx = np.searchsorted(offsets, hit_idx, "right") - 1
        candidates.append(
            np.stack(
                [hashes[hit_idx].view(np.int64), doc_idx, hit_idx - offsets[doc_idx]]
            )
        )
    return np.hstack(candidates)


def _find_occurrences(
    probes: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return verified matches: `doc_id`, `window` and word range `start` to `end` (exclusive)."""
    length = size("window")
    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= length
    is_in_bounds = (start >= 0) & (start + length <= col("n_words"))
    candidates = probes.join(broadcast_if_small(prefixes), "shingle")

    context_offset = least("position", lit(rule.window_words - 1)).cast("int") - col(
        "offset"
    )
    doc_window = F.slice(
        col("context").cast("array<string>"), context_offset + 1, length
    )
    aligned = candidates.filter(is_long_enough & is_in_bounds).withColumn(
        "facing", doc_window
    )

    width = least(length, lit(rule.shingle_words))
    positions = sequence(lit(1), length - width + 1)
    matches = F.filter(
        positions,
        lambda pos: F.slice("facing", pos, width) == F.slice("window", pos, width),
    )
    verified = aligned.filter(size(matches) >= rule.needed(size(positions)))
    return verified.select(
        "doc_id", "window", start.alias("start"), (start + length).alias("end")
    )
