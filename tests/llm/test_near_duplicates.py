"""Test BagMinHash and near-duplicate clustering against exact pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hailstone.llm.bag_minhash import weighted_minhash_signatures
from hailstone.llm.near_duplicates import (
    SimilarityConfig,
    duplicate_classes,
    remove_near_duplicates,
)
from hailstone.llm.queries import find_text_duplicates
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    replace_random_words,
    generate_words,
    generate_text,
)


def weighted_jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def expected_clusters(docs):
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        bags[doc_id] = Counter(tuple(words[pos : pos + 5]) for pos in starts)
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters, sizes = {doc_id: doc_id for doc_id in bags}, {
        i: bag.total() for i, bag in bags.items()
    }
    posting_lists = set(map(tuple, inverted_index.values()))
    for pair in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        (min_id, max_id), (min_size, max_size) = sorted(
            clusters[i] for i in pair
        ), sorted(sizes[i] for i in pair)
        if (
            min_id != max_id
            and min_size >= 0.79 * max_size
            and weighted_jaccard_similarity(*(bags[i] for i in pair)) >= 0.8
        ):
            clusters = {
                doc_id: min_id if cluster == max_id else cluster
                for doc_id, cluster in clusters.items()
            }
    return [
        (doc_id, cluster, doc_id == cluster) for doc_id, cluster in clusters.items()
    ]


def compute_signatures(bags: list[Counter], size: int) -> np.ndarray:
    rows = np.array(
        [(n, *entry) for n, bag in enumerate(bags) for entry in bag.items()]
    )
    return weighted_minhash_signatures(
        rows[:, 0], rows[:, 1].astype(np.uint64), rows[:, 2], len(bags), size
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1, 3: 7}, {1: 6, 3: 2, 4: 1}),
        ({1: 1_000_000, 2: 1}, {1: 700_000, 2: 9}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    bags = [Counter(one), Counter(other)]
    size = 20_000
    first, second = compute_signatures(bags, size)
    assert (first == second).mean() == pytest.approx(
        weighted_jaccard_similarity(*bags), abs=2 / size**0.5
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = Counter({1: 3, 2: 1})
    batch = [Counter(range(500)), bag, Counter({9: 1})]
    assert np.array_equal(
        compute_signatures([bag], 64)[0], compute_signatures(batch, 64)[1]
    )


def test_matches_reference_on_sample_documents(spark, sample_dir):
    expected = expected_clusters(
        fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    )
    assert sum(not kept for *_, kept in expected) > 50
    assert_rows_equal(find_text_duplicates(spark, sample_dir), expected)


def test_handles_large_clusters_transitive_matches_and_edge_cases_across_tiles(frame):
    base = generate_words(1, 200)
    passage = generate_text(2, 80)
    chain = generate_words(3, 200)
    texts = [
        *(replace_random_words(base, seed, edits=1 + seed % 5) for seed in range(120)),
        *(f"{passage} {generate_text(seed, seed % 25)}" for seed in range(200, 280)),
        *(" ".join(chain[start : start + 104]) for start in range(0, 90, 10)),
        *[generate_text(4, 30)] * 40,
        # One pair exactly at the similarity threshold and one just below it.
        *(generate_text(5, n_words) for n_words in (44, 54)),
        *(generate_text(6, n_words) for n_words in (44, 55)),
        # Identical shingle sets that differ only in frequency.
        *("la " * repeats for repeats in (20, 100, 110)),
        *(generate_text(7, 150_000) + suffix for suffix in ("", " and more")),
        *(None, None, "", " \n", " \n", "one", "ONE", "two words", "two\twords "),
    ]
    docs = list(enumerate(texts, -5))
    result_df = duplicate_classes(
        frame(docs, DOCS_SCHEMA), SimilarityConfig(slice_shingles=6000)
    )
    assert_rows_equal(result_df, expected_clusters(docs))


def test_handles_duplicate_rows_null_ids_and_column_collisions(frame):
    text = generate_text(1, 20)
    rows = [
        (2, text, "a", 0),
        (2, text, "a", 0),
        (3, text, "b", 0),
        (None, "x", "c", 0),
    ]
    docs = frame(
        [*rows, (4, None, None, None)], f"{DOCS_SCHEMA}, class_id string, kept int"
    )
    assert_rows_equal(remove_near_duplicates(docs), [rows[0], (4, None, None, None)])


def test_handles_empty_input(frame):
    assert duplicate_classes(frame([], DOCS_SCHEMA)).isEmpty()
