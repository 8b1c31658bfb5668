"""Test embedding similarity search against brute-force pairwise cosine similarity."""

import math

import numpy as np

from hailstone.llm import similar_vectors
from hailstone.llm.quantisation import fit_quantiser, learn_rotation, normalize_rows
from hailstone.llm.queries import find_embedding_duplicates
from hailstone.llm.similar_vectors import VectorSearch, vector_classes
from tests.compare import assert_rows_equal, fetch_sql_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_clusters(rows):
    ids = np.array([row[0] for row in rows])
    labels = np.array([row[2] for row in rows])
    unit_vectors = normalize_rows(np.array([row[1] for row in rows], float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    clusters = ids
    while not np.array_equal(
        clusters, updated := np.where(adjacency, clusters, ids.max()).min(axis=1)
    ):
        clusters = updated
    return list(
        zip(
            *(
                c.tolist()
                for c in (ids, adjacency.sum(axis=1) - 1, clusters, ids == clusters)
            )
        )
    )


def rotate_vectors(unit_vectors, cosines, rng):
    """Randomly rotate each unit vector so it has the given cosine similarity to the original."""
    directions = rng.standard_normal(unit_vectors.shape)
    directions = normalize_rows(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * directions


def test_learned_rotation_reduces_quantisation_loss():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((2000, 16)) * np.geomspace(2, 0.1, 16)

    def compute_loss(rotation):
        return ((np.sign(points @ rotation) - points @ rotation) ** 2).sum()

    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert compute_loss(rotation) < compute_loss(
        np.linalg.qr(rng.standard_normal((16, 16)))[0]
    )


def test_codes_are_balanced_and_rarely_collide_for_vectors_with_nonzero_mean():
    unit_vectors = normalize_rows(
        np.random.default_rng(2).standard_normal((2000, 64)) + 0.7
    )
    keys = fit_quantiser(unit_vectors, 0.93, len(unit_vectors), recall=0.99).keys(
        unit_vectors
    )
    assert np.all(np.abs((keys & 1).mean(axis=0) - 0.5) < 0.1)
    assert (keys[:1000] == keys[1000:]).any(axis=1).mean() < 0.05


def test_recall_of_pairs_just_above_threshold(frame):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(
        rng.standard_normal((1000, 96)) * np.geomspace(1, 0.2, 96) + 0.2
    )
    vectors = np.vstack(
        [base_vectors, rotate_vectors(base_vectors, [0.9301, 0.9299] * 500, rng)]
    )
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    match_counts = {
        row.vec_id: row.n_links
        for row in vector_classes(frame(rows, EMBEDDINGS_SCHEMA)).collect()
    }
    assert sum(match_counts[n] for n in range(0, 2000, 2)) >= 980
    assert not any(match_counts[n] for n in range(1, 2000, 2))


def test_handles_large_clusters_duplicates_and_transitive_matches_across_tiles(frame):
    rng = np.random.default_rng(4)
    tight_centroid, loose_centroid, duplicate, *others = normalize_rows(
        rng.standard_normal((200, 64))
    )
    chain = [others.pop()[None]]
    for _ in range(8):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [
            rotate_vectors(
                np.tile(tight_centroid, (300, 1)), rng.uniform(0.975, 1, 300), rng
            ),
            rotate_vectors(np.tile(loose_centroid, (60, 1)), 0.98, rng),
            np.tile(duplicate, (100, 1)),
            rotate_vectors(duplicate[None], 0.97, rng) * 1e-3,
            *chain,
            others,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (n - 50, vector.tolist(), int(n % 7 == 0)) for n, vector in zip(ids, vectors)
    ]
    result_df = vector_classes(
        frame(rows, EMBEDDINGS_SCHEMA), VectorSearch(recall=1, slice_rows=40)
    )
    assert_rows_equal(result_df, expected_clusters(rows))


def test_multiple_passes_and_bucket_collisions_do_not_change_matches(
    frame, monkeypatch
):
    # Leave only four bits for the bucket hash to force collisions across keys and labels.
    monkeypatch.setattr(similar_vectors, "_TABLE_BITS", 60)
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.standard_normal((15, 64)))
    vectors = np.vstack(
        [base_vectors, rotate_vectors(base_vectors, 0.97, rng)]
    ).tolist()
    rows = [(n, vectors[n % 30], n // 30) for n in range(30 * 20)]
    result_df = vector_classes(
        frame(rows, EMBEDDINGS_SCHEMA), VectorSearch(recall=1, tables_per_pass=7)
    )
    assert_rows_equal(result_df, expected_clusters(rows))


def test_code_prefix_does_not_grow_with_dataset_size():
    unit_vectors = normalize_rows(np.random.default_rng(6).standard_normal((500, 64)))
    small, large = (
        fit_quantiser(unit_vectors, 0.93, size, recall=0.99) for size in (10**4, 10**9)
    )
    assert large.tables > 3 * small.tables
    assert large.head_keys <= small.head_keys
    prefixes = large.keys(unit_vectors)[:, : large.head_keys]
    assert (
        np.bitwise_count(prefixes[:250] ^ prefixes[250:]).sum(axis=1) > large.radius
    ).all()


def test_matches_reference_on_sample_embeddings(spark, tiny_dir):
    rows = fetch_sql_rows("SELECT vec_id, embedding, label FROM embeddings", tiny_dir)
    assert_rows_equal(
        find_embedding_duplicates(spark, tiny_dir), expected_clusters(rows)
    )


def test_invalid_or_incompatible_vectors_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    unmatched += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0], 1),
    ]
    matched_2d = [(1, [1.0, 0.0], 1), (2, [1.0, -0.0], 1), (3, [1e300, 1e299], 1)]
    matched_3d = [(4, [1.0, 0.0, 0.0], 1), (5, [1.0, 0.0, 0.01], 1)]
    rows = [*unmatched, *matched_2d, *matched_2d, *matched_3d, (None, [1.0, 0.0], 1)]
    input_df = frame(
        [(*row, "clash") for row in rows], f"{EMBEDDINGS_SCHEMA}, id string"
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched] + [
        (n, 2, 1, n == 1) for n in (1, 2, 3)
    ]
    assert_rows_equal(
        vector_classes(input_df), [*expected, (4, 1, 4, True), (5, 1, 4, False)]
    )


def test_handles_empty_input(frame):
    assert vector_classes(frame([], EMBEDDINGS_SCHEMA)).isEmpty()
