"""Binary codes for vectors by iterative quantisation (Gong and Lazebnik, CVPR 2011).

Each code is split into substrings that serve as hash table keys for multi-index hashing (Norouzi,
Punjani and Fleet, CVPR 2012). Codes whose Hamming distance is less than the number of tables are
guaranteed to share a key, and slightly more distant codes share one with high probability.
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_BITS = 64
_ROTATION_STEPS = 20
_MAX_ROTATIONS = 128
_MAX_KEY_BITS = 31
_HEAD_BITS = 192
_NUM_PROBES = 2000


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes.

    Code length grows with the dataset size. The prefix of `head_keys` keys stays bounded and is
    enough to reject most non-neighbours: near neighbours' prefixes differ in at most `radius` bits.
    """

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    head_keys: int
    radius: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one integer key per hash table."""
        bits = (unit_vectors - self.mean) @ self.projection > 0
        powers = 1 << np.arange(bits.shape[1] // self.tables, dtype=np.int32)
        return bits.reshape(len(unit_vectors), self.tables, len(powers)) @ powers


def fit_quantiser(
    sample: np.ndarray, threshold: float, num_vectors: int, recall: float, seed: int = 0
) -> Quantiser:
    """Fit a quantiser on a `sample` of unit vectors, for a search over `num_vectors` vectors.

    Keys have about log2(`num_vectors`) bits, so unrelated vectors rarely collide. Rotations are
    added until a fraction `recall` of synthetic probe pairs, with cosine similarity exactly
    `threshold`, share a key. If the longest code still misses that target, keys are shortened.
    """
    rng = np.random.default_rng(seed)
    sample_size, num_dims = sample.shape
    # Shrink the mean towards zero. A small sample's mean is so close to its vectors that centring
    # on it would separate their near-duplicates.
    mean = sample.sum(axis=0) / (sample_size + num_dims)
    centred = sample - mean
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -_ROTATION_BITS:]
    probes, neighbours = (
        vectors - mean for vectors in _probe_pairs(sample, threshold, rng)
    )

    key_bits = min(num_vectors.bit_length() + 2, _MAX_KEY_BITS)
    projections = []
    bit_diffs = np.empty((_NUM_PROBES, 0), bool)
    while not projections or _estimate_recall(bit_diffs, key_bits) < recall:
        if len(projections) == _MAX_ROTATIONS:
            key_bits -= 1
            continue
        projection = principal_axes @ learn_rotation(centred @ principal_axes, rng)
        projections.append(projection)
        bit_diffs = np.hstack(
            [bit_diffs, (probes @ projection > 0) != (neighbours @ projection > 0)]
        )

    num_tables = bit_diffs.shape[1] // key_bits if key_bits else 1
    head_keys = min(num_tables, _HEAD_BITS // max(key_bits, 1))
    hamming_distances = bit_diffs[:, : head_keys * key_bits].sum(axis=1)
    radius = int(hamming_distances.max() + 2 * hamming_distances.std())
    projection = np.hstack(projections)[:, : num_tables * key_bits]
    return Quantiser(mean, projection, num_tables, head_keys, radius)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that aligns centred points with hypercube vertices, from a random start.

    Alternates between assigning points to their nearest vertices and rotating towards them. This
    spreads the variance over all axes, so each bit is balanced and few coordinates are near zero.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation) + rotation)
        rotation = u @ vt
    return rotation


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _probe_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with synthetic neighbours at the given cosine similarity.

    Each neighbour is rotated partly towards another sampled vector and partly in a random direction.
    """
    probes, targets = sample[rng.integers(len(sample), size=(2, _NUM_PROBES))]
    directions = targets + normalize_rows(rng.standard_normal(probes.shape))
    directions = normalize_rows(
        directions - probes * (directions * probes).sum(axis=1, keepdims=True)
    )
    return probes, cosine * probes + np.sqrt(1 - cosine**2) * directions


def _estimate_recall(bit_diffs: np.ndarray, key_bits: int) -> float:
    """Return the fraction of pairs that match exactly on at least one key."""
    if not key_bits:
        return 1.0
    num_tables = bit_diffs.shape[1] // key_bits
    diffs_by_table = bit_diffs[:, : num_tables * key_bits].reshape(
        len(bit_diffs), num_tables, key_bits
    )
    return float((~diffs_by_table.any(axis=2)).any(axis=1).mean())
