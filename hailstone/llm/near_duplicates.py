"""Near-duplicate detection: BagMinHash LSH candidates, verified by exact multiset overlap.

LSH buckets are never expanded into all candidate pairs. Each bucket has a leader, and the buckets
with the same leader form a candidate group. Every member is compared with its leader, and matching
members are connected through it. The others are also compared with the rest of the group, in tiles
that store only each member's diff against the leader. Every candidate pair is accounted for.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from hailstone.llm.arrays import (
    GOLDEN_GAMMA,
    list_column,
    matrix_column,
    counts_to_parent_indices,
    concat_ranges,
)
from hailstone.llm.bag_minhash import weighted_minhash_signatures, band_keys
from hailstone.llm.rows import (
    hint_shuffle_join,
    get_texts_by_id,
    deduplicate_by_id,
    text_digest,
)
from hailstone.llm.tiles import (
    TILE_KEYS,
    assign_tiles,
    find_linked_components,
    union_roots,
)
from hailstone.llm.words import (
    WHITE_SPACE,
    Words,
    count_hashes_per_text,
    iter_text_chunks,
)
from hailstone.sources.workspace import materialised, materialize

# Fixed per-member overhead, in shingles, added to its diff size when sizing slices.
_MEMBER_COST = 256
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With 32 bands of 5 rows, the false negative rate at similarity 0.8 is three in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    slice_shingles: int = 1 << 18

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


@materialised
def duplicate_classes(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `class_id` and `kept` for each `doc_id`.

    `class_id` is the minimum id in the connected component, and `kept` flags that document. Two
    texts are linked if the Jaccard similarity of their shingles, weighted by frequency, meets the
    threshold. Words are split on whitespace, with A-Z lowercased. A text shorter than one shingle
    counts as a single shingle; null and blank texts match nothing. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    texts = get_texts_by_id(docs)
    has_words = col("text").rlike(r"\S")
    signatures = materialize(
        texts.select(
            "doc_id",
            when(has_words, text_digest("text")).alias("digest"),
            _band_keys(col("text"), resemblance).alias("buckets"),
        )
    )
    non_blank = signatures.filter(col("digest").isNotNull())
    originals = materialize(
        non_blank.groupBy("digest", "buckets").agg(F.min("doc_id").alias("id"))
    )
    leader_diffs = _diff_against_leaders(
        _build_candidate_groups(originals), texts, resemblance.shingle_words
    )
    components = find_linked_components(
        _build_verified_edges(leader_diffs, resemblance)
    )

    class_by_digest = originals.join(components, "id", "left").select(
        "digest", coalesce("least", "id").alias("class_id")
    )
    blank_singletons = signatures.filter(col("digest").isNull()).select(
        "doc_id", "doc_id"
    )
    assignments = (
        non_blank.join(class_by_digest, "digest")
        .select("doc_id", "class_id")
        .union(blank_singletons)
    )
    return assignments.withColumn("kept", col("doc_id") == col("class_id"))


def remove_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document from each cluster in `duplicate_classes`, with all its columns."""
    retained_ids = duplicate_classes(docs, resemblance).filter("kept").select("doc_id")
    deduplicated = deduplicate_by_id(docs, "doc_id", "text")
    return deduplicated.join(
        hint_shuffle_join(retained_ids),
        deduplicated["doc_id"] == retained_ids["doc_id"],
        "semi",
    )


def _band_keys(text: Column, resemblance: SimilarityConfig) -> Column:
    width = resemblance.shingle_words
    num_bands = resemblance.bands
    signature_size = num_bands * resemblance.rows_per_band

    def hash_chunk(texts: pa.Array) -> np.ndarray:
        bags = count_hashes_per_text(
            *Words(texts, WHITE_SPACE).shingles(width, keep_short=True)
        )
        return band_keys(
            weighted_minhash_signatures(*bags, len(texts), signature_size), num_bands
        )

    @arrow_udf("array<long>")
    def compute_band_keys(texts: pa.Array) -> pa.Array:
        return matrix_column(
            np.vstack([hash_chunk(texts[chunk]) for chunk in iter_text_chunks(texts)])
        )

    return compute_band_keys(text)


def _numbered_shingles(text: Column, width: int) -> Column:
    """Encode a text's shingle multiset as a set, giving each occurrence a distinct hash."""

    def shingle_chunk(texts: pa.Array) -> pa.Array:
        shingles, counts = Words(texts, WHITE_SPACE).shingles(width, keep_short=True)
        text_indices, hashes, frequencies = count_hashes_per_text(shingles, counts)
        occurrence_hashes = (
            np.repeat(hashes, frequencies)
            + concat_ranges(0, frequencies).view(np.uint64) * GOLDEN_GAMMA
        )
        text_order = np.argsort(np.repeat(text_indices, frequencies), kind="stable")
        return list_column(occurrence_hashes[text_order].view(np.int64), counts)

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shingle_chunk(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    return compute_shingles(text)


@materialised
def _build_candidate_groups(originals: DataFrame) -> DataFrame:
    """Return distinct (`leader`, `id`) pairs for the non-leader members of each shared bucket.

    A bucket's leader is the member with the largest total size of shared buckets. That is usually
    the text the others were derived from, so most of them match it.
    """
    memberships = originals.select("id", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        memberships.groupBy("bucket").count().filter(col("count") > 1)
    )
    candidates = materialize(
        memberships.join(bucket_sizes, "bucket")
        .groupBy("id")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
    )
    candidate_buckets = candidates.select(
        "id", "company", explode("buckets").alias("bucket")
    )
    leader = max_by("id", struct("company", "id")).alias("leader")
    leaders = materialize(candidate_buckets.groupBy("bucket").agg(leader))
    non_leaders = candidate_buckets.join(leaders, "bucket").filter(
        col("id") != col("leader")
    )
    return non_leaders.select("leader", "id").distinct()


@materialised
def _diff_against_leaders(flocks: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return each member's `size` and the shingles `added` or `lost` relative to its leader."""
    candidate_ids = flocks.select(
        explode(array("leader", "id")).alias("doc_id")
    ).distinct()
    candidate_texts = texts.join(hint_shuffle_join(candidate_ids), "doc_id", "semi")
    bags = materialize(
        candidate_texts.select(
            "doc_id", _numbered_shingles(col("text"), width).alias("bag")
        )
    )
    pairs = flocks.join(bags.toDF("id", "own"), "id").join(
        bags.toDF("leader", "led"), "leader"
    )
    return pairs.select(
        "leader",
        "id",
        F.size("own").alias("size"),
        array_except("own", "led").alias("added"),
        array_except("led", "own").alias("lost"),
    )


def _build_verified_edges(
    leader_diffs: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (`src`, `dst`) to connect the near duplicates in each group."""
    threshold = resemblance.threshold
    size = col("size")
    matches_leader = (size - F.size("added")) / (size + F.size("lost")) >= threshold
    members = _prune_candidates(leader_diffs, threshold).select(
        col("leader").alias("group"),
        "id",
        "size",
        concat("added", "lost").alias("difference"),
        (F.size("added") + F.size("lost") + _MEMBER_COST).alias("cost"),
        when(matches_leader, 0).alias("clique"),
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_edges(tile, threshold)

    tiles = assign_tiles(materialize(members), resemblance.slice_shingles).groupBy(
        *TILE_KEYS
    )
    member_edges = tiles.applyInArrow(verify_tile, "src long, dst long")
    return member_edges.union(
        leader_diffs.filter(matches_leader).select("id", "leader")
    )


def _prune_candidates(leader_diffs: DataFrame, threshold: float) -> DataFrame:
    """Drop members with too many shingles unique within their group to meet the threshold.

    This eliminates large candidate groups whose texts share only a common passage.
    """
    added_shingles = leader_diffs.select(
        "leader", "id", explode("added").alias("shingle")
    )
    doc_frequencies = added_shingles.groupBy("leader", "shingle").agg(
        count("*").alias("holders"), F.min("id").alias("id")
    )
    unique_counts = (
        doc_frequencies.filter(col("holders") == 1).groupBy("leader", "id").count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    joined = leader_diffs.join(unique_counts, ["leader", "id"], "left")
    return joined.filter(max_overlap / col("size") >= threshold)


def _compute_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges that connect the near duplicates within a tile.

    The symmetric difference of two members equals that of their diffs against the leader.
    """
    ids = tile["id"].to_numpy()
    sizes = tile["size"].to_numpy().astype(np.int64)
    diffs = tile["difference"].combine_chunks()
    diff_sizes = diffs.value_lengths().to_numpy()
    diff_overlaps = _intersection_sizes(diffs.flatten().to_numpy(), diff_sizes)
    sym_diff_sizes = diff_sizes[:, None] + diff_sizes - 2 * diff_overlaps
    size_sums = sizes[:, None] + sizes
    is_linked = np.triu(
        (size_sums - sym_diff_sizes) / (size_sums + sym_diff_sizes) >= threshold, k=1
    )
    roots = union_roots(np.arange(len(ids)), *np.nonzero(is_linked))
    is_non_root = ids != ids[roots]
    return pa.table({"src": ids[is_non_root], "dst": ids[roots][is_non_root]})


def _intersection_sizes(elements: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets from their incidence matrix."""
    _, cols, frequencies = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = (frequencies > 1)[cols]
    rows = counts_to_parent_indices(lengths)[is_shared]
    cols = (np.cumsum(frequencies > 1) - 1)[cols[is_shared]]
    overlaps = np.zeros((len(lengths), len(lengths)), np.int32)
    chunk_ids, cols = np.divmod(cols, _SHINGLES_PER_PRODUCT)
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(lengths), cols[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], cols[in_chunk]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
