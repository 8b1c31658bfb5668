"""Near-duplicate embedding search: retrieve candidates by binary code, then rerank by exact cosine.

Identical vectors are deduplicated before the search. Each multi-index hash table buckets vectors by
one substring of their code. Within a bucket, code prefixes are compared first, and only vectors
that still have a candidate are fetched and reranked. Candidate pairs are never shuffled: each tile
emits a link count per vector and enough links to preserve connectivity.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    posexplode,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from hailstone.llm.arrays import (
    to_matrix,
    matrix_column,
    counts_to_parent_indices,
    batch_slices,
    concat_ranges,
    run_bounds,
)
from hailstone.llm.quantisation import Quantiser, fit_quantiser, normalize_rows
from hailstone.llm.rows import bounded_sample, hint_shuffle_join, deduplicate_by_id
from hailstone.llm.tiles import (
    TILE_KEYS,
    assign_tiles,
    find_linked_components,
    union_roots,
)
from hailstone.sources.workspace import materialised, materialize

_PAIRS_PER_STEP = 4096
_ROWS_PER_STEP = 1024
_MAX_CLUSTERS = 64
_CLUSTER_SAMPLE_SIZE = 2048
_MIN_CLUSTER_SIZE = 8
_TABLE_BITS = 16


@dataclass(frozen=True)
class VectorSearch:
    """Configuration for the near-duplicate vector search.

    `recall` is the target recall for pairs whose cosine similarity equals `threshold`; more similar
    pairs have higher recall. The quantiser is fitted on at most `sample_rows` vectors and applied
    to all. Larger inputs need more hash tables; searching `tables_per_pass` at a time bounds disk
    usage per vector.
    """

    threshold: float = 0.93
    recall: float = 0.997
    sample_rows: int = 4096
    slice_rows: int = 1024
    tables_per_pass: int = 20

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")
        if self.tables_per_pass < 1:
            raise ValueError("tables_per_pass must be 1 or more")


@materialised
def vector_classes(
    embeddings: DataFrame, search: VectorSearch = VectorSearch()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links`, `component_id` (the component's minimum id) and
    `kept`.

    Two rows are linked if they have the same `label` and the double-precision cosine similarity of
    their `embedding`s is at least the threshold. Rows with a null label are never linked, nor are
    vectors that are null, empty or zero, contain a null, infinity or NaN, or differ in length.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    match_cols = "label", "embedding"
    rows = deduplicate_by_id(
        embeddings.select("vec_id", *match_cols), "vec_id", *match_cols
    )
    rows = rows.withColumn("vec_id", col("vec_id").cast("long"))
    valid = rows.filter(col("label").isNotNull() & _is_finite_nonzero(col("embedding")))
    distinct = materialize(
        valid.groupBy(*match_cols).agg(
            F.min("vec_id").alias("id"), count("*").alias("copies")
        )
    )
    matches = materialize(_search(distinct, search))
    components = find_linked_components(
        matches.select(col("id").alias("src"), col("root").alias("dst"))
    )
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    results = distinct.join(link_counts, "id", "left").join(components, "id", "left")

    n_links = col("copies") - 1 + coalesce("links", lit(0))
    linked = valid.join(
        materialize(results.filter(n_links > 0)), list(match_cols)
    ).drop(*match_cols)
    all_rows = rows.select("vec_id").join(linked, "vec_id", "left")
    return all_rows.select(
        "vec_id",
        coalesce(n_links, lit(0)).alias("n_links"),
        coalesce("least", "id", "vec_id").alias("component_id"),
    ).withColumn("kept", col("vec_id") == col("component_id"))


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return all_finite & exists(vector, lambda value: value != 0)


def _search(distinct: DataFrame, search: VectorSearch) -> DataFrame:
    """Return rows of `id`, a partial `links` count (including duplicates) and a connected `root`."""
    with_space = distinct.withColumn(
        "space", struct("label", size("embedding").alias("length"))
    )
    largest = (
        with_space.groupBy("space").count().orderBy(desc("count"), "space").first()
    )
    if largest is None:
        return distinct.select(
            "id", col("copies").alias("links"), col("id").alias("root")
        )
    sample_table = (
        bounded_sample(distinct, "id", search.sample_rows).select("embedding").toArrow()
    )
    sample = _to_unit_vectors(
        sample_table["embedding"].combine_chunks(), largest.space.length
    )
    centroids, training_sample = _find_dense_clusters(sample, search.threshold)
    quantiser = fit_quantiser(
        training_sample, search.threshold, largest["count"], search.recall
    )

    encoded = _encode_vector(
        col("embedding"), quantiser, centroids, search.threshold
    ).alias("encoded")
    coded = with_space.select("id", "copies", "space", encoded)
    coded = materialize(coded.select("id", "copies", "space", "encoded.*"))
    passes = [
        _retrieve_candidate_rows(coded, first_table, quantiser, search)
        for first_table in range(0, quantiser.tables, search.tables_per_pass)
    ]
    with_codes = reduce(DataFrame.union, passes).join(coded.select("id", "code"), "id")
    with_vectors = with_codes.join(distinct, "id")
    rerank = partial(_rerank, quantiser=quantiser, threshold=search.threshold)
    reranked = _map_tiles(with_vectors, rerank, "id long, links long, root long")
    return reranked.union(_links_within_cliques(coded))


@materialised
def _retrieve_candidate_rows(
    coded: DataFrame, first_table: int, quantiser: Quantiser, search: VectorSearch
) -> DataFrame:
    """Run one search pass and return the rows that have a candidate match in their tile.

    Each bucket id is a single integer whose low bits hold the table index. Colliding buckets only
    share a tile, which is safe: keys, lengths and labels are compared before rows are linked.
    """
    keys = F.slice("code", first_table + 1, search.tables_per_pass)
    bucket = shiftleft(xxhash64("space").bitwiseXOR(col("key")), _TABLE_BITS)
    group = bucket.bitwiseOR(col("table") + first_table)
    entries = coded.select("*", posexplode(keys).alias("table", "key")).select(
        group.alias("group"), "id", lit(1).alias("cost"), "clique"
    )
    prefixes = coded.select("id", F.slice("code", 1, quantiser.head_keys).alias("code"))
    tiles = assign_tiles(entries, search.slice_rows).join(
        hint_shuffle_join(prefixes), "id"
    )
    return _map_tiles(
        tiles, partial(_retrieve, quantiser=quantiser), tiles.schema
    ).drop("code")


def _to_unit_vectors(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert vectors to unit-norm rows for encoding, summing dimensions modulo `length`."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    row_indices = counts_to_parent_indices(sizes)
    max_abs = np.maximum.reduceat(np.abs(values), run_bounds(row_indices)[:-1])
    flat_indices = row_indices * length + concat_ranges(0, sizes) % length
    folded = np.bincount(
        flat_indices, values / max_abs[row_indices], len(vectors) * length
    )
    return normalize_rows(folded.reshape(-1, length))


def _find_dense_clusters(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of the largest near-duplicate clusters, and a reduced sample.

    Each cluster in the sample is replaced by its centroid so that it does not skew the quantiser.
    Any cluster large enough to matter is expected to appear in the sample.
    """
    subset = sample[:_CLUSTER_SAMPLE_SIZE]
    is_near = subset @ subset.T >= threshold
    centroids = np.empty((0, sample.shape[1]))
    while (
        len(centroids) < _MAX_CLUSTERS
        and (degrees := is_near.sum(axis=1)).max() >= _MIN_CLUSTER_SIZE
    ):
        in_cluster = is_near[degrees.argmax()].copy()
        centroids = np.vstack(
            [centroids, normalize_rows(subset[in_cluster].mean(axis=0, keepdims=True))]
        )
        is_near[in_cluster] = is_near[:, in_cluster] = False
    return centroids, np.vstack(
        [centroids, sample[(sample @ centroids.T < threshold).all(axis=1)]]
    )


def _encode_vector(
    vector: Column, quantiser: Quantiser, centroids: np.ndarray, threshold: float
) -> Column:
    """Compute a vector's `code` and `clique` (the first centroid within half the threshold angle).

    By the triangle inequality, all members of a clique are linked, so their links can be counted
    without pairwise comparison.
    """
    length = len(quantiser.mean)
    clique_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    def encode_chunk(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors, length)
        is_close = unit_vectors @ centroids.T >= clique_threshold
        is_close &= vectors.value_lengths().to_numpy()[:, None] == length
        first_match = (~is_close).cumprod(axis=1).sum(axis=1)
        clique = pa.array(first_match, pa.int64(), mask=first_match == len(centroids))
        code = matrix_column(quantiser.keys(unit_vectors))
        return pa.StructArray.from_arrays([code, clique], ["code", "clique"])

    @arrow_udf("code array<int>, clique long")
    def encode(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _ROWS_PER_STEP)
        return pa.concat_arrays(
            [encode_chunk(vectors.slice(start, _ROWS_PER_STEP)) for start in starts]
        )

    return encode(vector)


def _links_within_cliques(coded: DataFrame) -> DataFrame:
    members = coded.filter(col("clique").isNotNull())
    cliques = members.groupBy("space", "clique").agg(
        F.sum("copies").alias("everyone"), F.min("id").alias("root")
    )
    joined = members.join(materialize(cliques), ["space", "clique"])
    return joined.select("id", (col("everyone") - col("copies")).alias("links"), "root")


def _map_tiles(tiles: DataFrame, func: Callable, schema) -> DataFrame:
    """Apply `func` to batches of complete tiles. Most tiles are tiny, so each call handles many."""
    row_number = F.row_number().over(
        Window.partitionBy(*TILE_KEYS).orderBy("slice", "id")
    )
    ordered = tiles.withColumn("place", row_number).sortWithinPartitions(
        *TILE_KEYS, "slice", "id"
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            rows = pa.concat_batches([*buffered, batch])
            last_tile_start = len(rows) - rows["place"][-1].as_py()
            buffered = [rows[last_tile_start:]]
            if last_tile_start:
                yield from func(rows[:last_tile_start])
        for rows in buffered:
            yield from func(rows)

    return ordered.mapInArrow(process_partition, schema)


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, quantiser: Quantiser
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same tile whose code prefixes are within the Hamming radius.

    Pairs in the same clique, or whose `code` shares a key from an earlier table, are skipped. With
    full codes, each pair is therefore emitted by only one table.
    """
    codes = to_matrix(tiles["code"])
    table = tiles["group"].to_numpy() % 2**_TABLE_BITS
    earlier_keys = np.minimum(table, codes.shape[1])
    clique = tiles["clique"].fill_null(-1).to_numpy()
    tile_ids = np.cumsum(tiles["place"].to_numpy() == 1)
    rows = np.arange(len(tiles))

    def find_run_ends(*columns: np.ndarray) -> np.ndarray:
        bounds = run_bounds(*columns)
        return np.repeat(bounds[1:], np.diff(bounds))

    is_diagonal = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    right_starts = np.where(
        is_diagonal, rows + 1, find_run_ends(tile_ids, tiles["slice"].to_numpy())
    )
    pair_counts = find_run_ends(tile_ids) - right_starts
    for chunk in batch_slices(pair_counts, _PAIRS_PER_STEP):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        diff_bits = codes[left] ^ codes[right]
        is_candidate = (
            np.logical_and.accumulate(diff_bits != 0, axis=1).sum(axis=1)
            == earlier_keys[left]
        )
        distances = np.bitwise_count(diff_bits[:, : quantiser.head_keys]).sum(axis=1)
        is_candidate &= distances <= quantiser.radius
        is_candidate &= (clique[left] != clique[right]) | (clique[left] < 0)
        yield left[is_candidate], right[is_candidate]


def _retrieve(tiles: pa.RecordBatch, quantiser: Quantiser) -> Iterator[pa.RecordBatch]:
    has_candidate = np.zeros(len(tiles), bool)
    for left, right in _generate_candidate_pairs(tiles, quantiser):
        has_candidate[left] = has_candidate[right] = True
    yield tiles.filter(has_candidate).drop_columns("place")


def _rerank(
    tiles: pa.RecordBatch, quantiser: Quantiser, threshold: float
) -> Iterator[pa.RecordBatch]:
    lengths = tiles["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = tiles.filter(lengths == length)
        unit_vectors = _to_unit_vectors(rows["embedding"], length)
        ids = rows["id"].to_numpy()
        copies = rows["copies"].to_numpy()
        labels = rows["label"].dictionary_encode().indices.to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right in _generate_candidate_pairs(rows, quantiser):
            is_linked = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= threshold
            )
            is_linked &= labels[left] == labels[right]
            left, right = left[is_linked], right[is_linked]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_roots(roots, left, right)
        yield pa.record_batch(
            {"id": ids, "links": link_counts, "root": ids[roots]}
        ).filter(link_counts > 0)
