"""Exact substring deduplication across documents, using a suffix sort.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993) with discarding (Dementiev et al.,
2008). The first eight bytes serve as the initial rank. Each pass pairs the rank at a position with
the rank at a fixed offset, then sorts and reranks the pairs. This doubles the ranked prefix length:
16, 32 and so on up to the threshold. A suffix is discarded once its prefix is unique. Documents are
laid out in id order in a global address space, and a substring's rank is the address of its first
occurrence. A substring is therefore a duplicate if its final rank precedes its document's start.

Two lossless optimisations reduce the input to the sort. Exact duplicates of earlier documents are
removed up front. A prefilter then drops segments in which no substring of the threshold length can
occur in another document, because part of that substring does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
    struct,
    substring,
    transform,
    xxhash64,
)

from hailstone.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    binary_column,
    sliding_uint64,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_bounds,
)
from hailstone.llm.pair_ranks import (
    UNIQUE,
    Pairs,
    repartition_by_block,
    join_by_block,
    rerank_pairs,
    materialize_by_block,
)
from hailstone.llm.rows import hint_shuffle_join, get_texts_by_id, text_digest
from hailstone.llm.scans import merge_spans, total_length
from hailstone.operators.running import with_running_totals
from hailstone.sources.workspace import materialised, materialize

MIN_BYTES = 50
BLOCK_BYTES = 1 << 20

_PIECE_BYTES = 4096
_WORD_BYTES = 8
_BLOCK_BITS = 32
# Only about one in ten positions starts a new anchor.
_BLOCKS_PER_ANCHOR_BUCKET = 4
# Long texts are distributed in sections small enough to keep block sizes balanced.
_SECTIONS_PER_BLOCK = 32
_SEGMENTS_SCHEMA = (
    "family long, address long, doc_id long, start long, size long, bytes binary"
)
# `behind` stores each position's rank as a delta (address - rank). The delta is constant within a
# repeated passage, so it compresses very well.
_RANKED_SCHEMA = (
    "block long, address long, doc_id long, start long, size long, behind binary"
)
_SPANS_SCHEMA = "doc_id long, start long, end long"
_DROPPED_OUT = -1


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **options
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns one row per `doc_id` with `n_bytes`, the removed `spans`, `n_removed` and the remaining
    bytes in `kept`. `text` is `kept` decoded, with U+FFFD for any character split by a removal.
    Null text is treated as empty. Rows with a null id are dropped, and the rest are deduplicated by
    id. See `repeated_spans` for the matching rules and `options`.
    """
    texts = get_texts_by_id(docs)
    spans_df = hint_shuffle_join(repeated_spans(texts, min_bytes, **options))
    spans = coalesce("spans", array())
    texts_with_spans = texts.join(spans_df, "doc_id", "left").select(
        "doc_id", col("text").cast("binary").alias("bytes"), spans.alias("spans")
    )
    deduplicated_df = texts_with_spans.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        total_length("spans").alias("n_removed"),
        _remove_spans(col("bytes"), col("spans")).alias("kept"),
    )
    return deduplicated_df.withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


@materialised
def repeated_spans(
    texts: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    waves: int = 2,
) -> DataFrame:
    """Find the maximal `spans` of UTF-8 bytes covered by substrings of `min_bytes` bytes that also
    occur in a document with a smaller `doc_id`. Ids in `texts` must be unique.

    Substrings are matched against the original input and never cross document boundaries. Each task
    holds one block of about `block_bytes` positions at a time. The first and largest pass is
    shuffled in `waves` batches.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = texts.filter(octet_length("text") >= min_bytes)
    layout = _assign_base_addresses(texts)
    duplicate_doc_spans = layout.filter("is_copy").select("doc_id", lit(0), "size")
    segments = _find_candidate_segments(
        texts, layout.filter("NOT is_copy"), min_bytes, block_bytes
    )
    num_blocks = _count_blocks(segments, block_bytes)
    chunks = materialize_by_block(
        repartition_by_block(_colocate_by_family(segments, block_bytes), num_blocks),
        num_blocks,
    )

    width = min(_WORD_BYTES, (min_bytes + 1) // 2)
    while 2 * width < min_bytes:
        step = _PrefixDoublingStep(width, offset=width)
        ranked_chunks = rerank_pairs(
            chunks, num_blocks, step.pairs, step.with_ranks, _RANKED_SCHEMA, waves
        )
        chunks = materialize_by_block(ranked_chunks, num_blocks)
        width, waves = 2 * width, max(waves // 2, 1)
    final_step = _PrefixDoublingStep(width, offset=min_bytes - width)
    passage_spans = rerank_pairs(
        chunks, num_blocks, final_step.pairs, final_step.repeats, _SPANS_SCHEMA, waves
    )
    return merge_spans(passage_spans.union(duplicate_doc_spans))


@dataclass(frozen=True)
class _PrefixDoublingStep:
    """Ranks prefixes of `width` + `offset` bytes from two `width`-byte ranks `offset` positions apart.

    If the two ranks also differ by `offset`, the combined substring first occurs where its left part
    does. The rank is therefore reused within a repeated passage, and only other pairs need sorting.
    """

    width: int
    offset: int

    def pairs(self, block: pa.Table) -> Pairs:
        sizes = block["size"].to_numpy()
        if "bytes" in block.column_names:
            counts = sizes - self.width - self.offset + 1
            positions = concat_ranges(counts_to_offsets(sizes)[:-1], counts)
            words = (
                sliding_uint64(flatten_bytes(block["bytes"])[0])
                & BYTE_MASKS[self.width]
            )
            initial_ranks = (
                words[shift:][positions].view(np.int64) for shift in (0, self.offset)
            )
            return Pairs(
                positions,
                *initial_ranks,
                concat_ranges(block["address"].to_numpy(), counts)
            )
        left, right = self._halves(block)
        positions = np.flatnonzero(
            (left != right) & (np.minimum(left, right) != _DROPPED_OUT)
        )
        address_offsets = block["address"].to_numpy() - counts_to_offsets(sizes)[:-1]
        addresses = positions + address_offsets[_piece_indices(block, positions)]
        ranks = addresses - left[positions], addresses + self.offset - right[positions]
        return Pairs(positions, *ranks, addresses)

    def with_ranks(self, block: pa.Table, pairs: Pairs, ranks: np.ndarray) -> pa.Table:
        offsets = counts_to_offsets(block["size"].to_numpy())
        rank_deltas = binary_column(self._behind(block, pairs, ranks), offsets)
        metadata = block.select(["block", "address", "doc_id", "start", "size"])
        return metadata.append_column("behind", rank_deltas)

    def repeats(self, block: pa.Table, pairs: Pairs, ranks: np.ndarray) -> pa.Table:
        """Return a span for each run of substrings that first occur in an earlier document."""
        doc_offsets = concat_ranges(block["start"].to_numpy(), block["size"].to_numpy())
        is_repeat = self._behind(block, pairs, ranks) > doc_offsets
        starts, ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        return pa.table(
            {
                "doc_id": block["doc_id"].take(_piece_indices(block, starts)),
                "start": doc_offsets[starts],
                "end": doc_offsets[ends - 1] + self.width + self.offset,
            }
        )

    def _halves(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's left and right rank deltas. Pairs never cross a chunk boundary."""
        delta_bytes, offsets = flatten_bytes(block["behind"])
        left = delta_bytes.view(np.int64)
        right = np.roll(left, -self.offset)
        right[offsets[1:] // left.itemsize - self.width] = _DROPPED_OUT
        return left, right

    def _behind(self, block: pa.Table, pairs: Pairs, ranks: np.ndarray) -> np.ndarray:
        if "bytes" in block.column_names:
            rank_deltas = np.full(block["size"].to_numpy().sum(), _DROPPED_OUT)
        else:
            left, right = self._halves(block)
            rank_deltas = np.where(left == right, left, _DROPPED_OUT)
        rank_deltas[pairs.position] = np.where(
            ranks == UNIQUE, _DROPPED_OUT, pairs.value - ranks
        )
        return rank_deltas


@materialised
def _assign_base_addresses(texts: DataFrame) -> DataFrame:
    """Compute each text's `size` and `base` address, and flag duplicates of a lower id as `is_copy`.

    One address of padding follows each text, so substrings cannot cross document boundaries.
    """
    size = octet_length("text").cast("long").alias("size")
    digests = materialize(
        texts.select("doc_id", size, text_digest("text").alias("digest"))
    )
    first_ids = materialize(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    flagged_docs = digests.join(first_ids, "digest").select(
        "doc_id",
        "size",
        (col("doc_id") > col("first")).alias("is_copy"),
        (col("size") + 1).alias("room"),
    )
    running_totals = with_running_totals(flagged_docs, ["is_copy"], "doc_id", ["room"])
    return running_totals.select(
        "doc_id", "size", "is_copy", expr("running_room - room AS base")
    )


@materialised
def _find_candidate_segments(
    texts: DataFrame, layout: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Find segments covering every `length`-byte substring that may occur in another document.

    Each substring has an anchor: a content-defined minimizer three fifths of its length. Equal
    substrings have equal anchors and adjacent substrings usually share one, so there are few to
    sort. Only texts in `layout` are considered. A chunk's block is derived from its id and start
    offset, so a single shuffle both forms the blocks and serves the join with `layout`.
    """
    stride = max(_PIECE_BYTES, 4 * length)
    binary_texts = texts.select("doc_id", col("text").cast("binary").alias("bytes"))
    chunk_array = transform(
        sequence(lit(0), F.length("bytes") - length, lit(stride)),
        lambda start: struct(
            start.cast("long").alias("start"),
            substring("bytes", start + 1, stride + length - 1).alias("bytes"),
        ),
    )
    starts = explode(sequence(lit(0), col("size") - length, lit(stride))).alias("start")
    num_blocks = _count_blocks(layout, block_bytes)
    section = floor(col("start") * _SECTIONS_PER_BLOCK / block_bytes)
    block = pmod(xxhash64("doc_id", section), lit(num_blocks))
    chunks = binary_texts.select("doc_id", inline(chunk_array)).withColumn(
        "block", block
    )
    base_addresses = layout.select("doc_id", starts, "base").withColumn("block", block)
    addressed_chunks = join_by_block(
        chunks, base_addresses, ["doc_id", "start"], num_blocks
    )
    return rerank_pairs(
        materialize_by_block(
            addressed_chunks.withColumn("size", F.length("bytes").cast("long")),
            num_blocks,
        ),
        num_blocks,
        partial(_anchors, length=length),
        partial(_find_shared_spans, length=length),
        _SEGMENTS_SCHEMA,
        blocks_per_bucket=_BLOCKS_PER_ANCHOR_BUCKET,
    )


def _colocate_by_family(segments: DataFrame, block_bytes: int) -> DataFrame:
    """Colocate segments of the same `family` in one block, so shared pairs are shuffled only once."""
    sort_cols = "family", "address"
    sorted_segments = (
        segments.drop("size")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return _assign_blocks(sorted_segments.drop("family"), block_bytes)


def _count_blocks(df: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks needed for the total `size` of the rows."""
    return (df.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1


def _anchors(block: pa.Table, length: int) -> Pairs:
    """Return the start position and anchor hash for each run of substrings that share an anchor."""
    data, offsets = flatten_bytes(block["bytes"])
    anchor_bytes = 3 * length // 5
    word_bytes = min(_WORD_BYTES, anchor_bytes)
    words = sliding_uint64(data) & BYTE_MASKS[word_bytes]

    # Pack (hash, position) so the sliding-window minimum picks the lowest hash, leftmost on ties.
    minimizers = (words * GOLDEN_GAMMA >> 32 << 32) | np.arange(
        len(words), dtype=np.uint64
    )
    window_size = 1
    num_candidates = length - anchor_bytes + 1
    while window_size < num_candidates:
        shift = min(window_size, num_candidates - window_size)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        window_size += shift
    substring_starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    run_positions = substring_starts[run_bounds(minimizers[substring_starts])[:-1]]
    anchor_positions = (minimizers[run_positions] & 0xFFFFFFFF).view(np.int64)

    hashes = np.zeros(len(anchor_positions), np.uint64)
    for word_offset in range(0, anchor_bytes, word_bytes):
        hashes = mix64(
            hashes
            + words[anchor_positions + min(word_offset, anchor_bytes - word_bytes)]
        )
    doc_ids = block["doc_id"].to_numpy()[_piece_indices(block, run_positions)]
    return Pairs(
        run_positions, hashes.view(np.int64), np.zeros_like(run_positions), doc_ids
    )


def _find_shared_spans(
    block: pa.Table, anchors: Pairs, ranks: np.ndarray, length: int
) -> pa.Table:
    data, offsets = flatten_bytes(block["bytes"])
    chunk_ends = offsets[1:][_piece_indices(block, anchors.position)]
    is_shared = ranks != UNIQUE
    bounds = run_bounds(is_shared, chunk_ends)[:-1]
    starts = anchors.position[bounds]
    families = np.minimum.reduceat(anchors.left, bounds)
    ends = np.minimum(np.append(starts[1:], len(data)) + length - 1, chunk_ends[bounds])

    is_candidate = is_shared[bounds]
    starts, sizes = starts[is_candidate], (ends - starts)[is_candidate]
    chunk_indices = _piece_indices(block, starts)
    doc_offsets = (
        block["start"].to_numpy()[chunk_indices] + starts - offsets[chunk_indices]
    )
    return pa.table(
        {
            "family": families[is_candidate],
            "address": block["base"].to_numpy()[chunk_indices] + doc_offsets,
            "doc_id": block["doc_id"].take(chunk_indices),
            "start": doc_offsets,
            "size": sizes,
            "bytes": binary_column(
                data[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
            ),
        }
    )


def _assign_blocks(chunks: DataFrame, block_bytes: int) -> DataFrame:
    """Add each chunk's `size` and a `block` id that groups consecutive rows within a partition."""

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + counts_to_offsets(batch["size"].to_numpy())
            block_ids = pa.array(
                batch["block"].to_numpy() + offsets[:-1] // block_bytes
            )
            yield batch.set_column(0, "block", block_ids)
            bytes_seen = offsets[-1]

    first_block_id = shiftleft(spark_partition_id().cast("long"), _BLOCK_BITS)
    sized_chunks = chunks.select(
        first_block_id.alias("block"), F.length("bytes").cast("long").alias("size"), "*"
    )
    return sized_chunks.mapInArrow(assign_block_ids, sized_chunks.schema)


def _piece_indices(block: pa.Table, positions: np.ndarray) -> np.ndarray:
    """Return the index of the chunk containing each position. `positions` must be ascending."""
    return counts_to_parent_indices(
        np.diff(np.searchsorted(positions, counts_to_offsets(block["size"].to_numpy())))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted `spans`. Binary/string casts preserve every byte."""

    def slice_before_span(index: Column) -> Column:
        start = coalesce(get(spans, index - 1).end, lit(0)).cast("int")
        end = coalesce(get(spans, index).start, F.length(data)).cast("int")
        return substring(data, start + 1, end - start).cast("string")

    return array_join(
        transform(sequence(lit(0), F.size(spans)), slice_before_span), ""
    ).cast("binary")
