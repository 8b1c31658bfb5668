"""Test source mixing against sequential slot allocation and the words in the actual output."""

from collections import Counter

import pytest

from hailstone.llm.mixing import MixConfig, document_sizes, plan_mix
from hailstone.llm.queries import summarise_source_mix, plan_weighted_mix
from tests.compare import assert_rows_equal, fetch_sql_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "big": 1.0,
    "mid": 2.0,
    "tiny": 5.0,
    None: 1.0,
    "wordless": 1.0,
    "unwanted": 0.0,
}
RECIPE = MixConfig(block_words=16, blocks_per_shard=20)


def expected_targets(sizes: dict, weights: dict) -> dict:
    """Allocate words by weight, capping each source at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3.0 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(frame):
    """Create documents in which each word encodes its document ID and position."""
    specs = [("big", n % 40) for n in range(150)] + [
        ("big", 700),
        ("tiny", 3),
        ("unwanted", 50),
    ]
    specs += [("mid", 37)] * 25 + [(None, 90)] * 6 + [("wordless", 0), ("unnamed", 9)]
    rows = [
        (
            doc_id,
            " \n".join(f"{doc_id}:{pos}" for pos in range(size)) or None,
            source,
            "clash",
        )
        for doc_id, (source, size) in enumerate(specs)
    ]
    return frame(
        [*rows, *rows[:9], (None, "no id", "big", None)], f"{DOCS_SCHEMA}, slot string"
    )


@pytest.fixture(scope="module")
def mix(docs, frame):
    weights = frame(WEIGHTS.items(), "source string, weight double")
    return plan_mix(document_sizes(docs), weights, RECIPE)


def test_matches_reference_on_sample_documents(spark, sample_dir):
    rows = fetch_sql_rows("SELECT doc_id, source, text FROM documents", sample_dir)
    sizes = {doc_id: len(text.encode().split()) for doc_id, _, text in rows}
    totals = Counter()
    for doc_id, source, _ in rows:
        totals[source] += sizes[doc_id]
    targets = expected_targets(
        totals, {s: n % 3 + 1 for n, s in enumerate(sorted(totals))}
    )

    actual = summarise_source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    expected = [(doc_id, sizes[doc_id], totals[s], targets[s]) for doc_id, s, _ in rows]
    assert_rows_equal([row[:4] for row in actual], expected)
    for row in actual:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_caps_targets_and_redistributes_excess(mix):
    rows = mix.targets.collect()
    expected = expected_targets({row.source: row.source_size for row in rows}, WEIGHTS)
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert expected["tiny"] == 9


def test_allocates_slots_by_highest_quotient(mix):
    targets = {
        row.source: row.target for row in mix.targets.orderBy("source").collect()
    }
    slot_counts, expected_slots = Counter(), []
    while eligible := [
        s for s, target in targets.items() if slot_counts[s] * 16 < int(target + 0.5)
    ]:
        source = max(eligible, key=lambda s: targets[s] / (2 * slot_counts[s] + 1))
        expected_slots.append(
            (
                len(expected_slots),
                len(expected_slots) // 20,
                source,
                slot_counts[source],
            )
        )
        slot_counts[source] += 1
    assert_rows_equal(mix.slots, expected_slots)
    quotas = Counter((shard, source) for _, shard, source, _ in expected_slots)
    assert_rows_equal(mix.quotas(), [(*key, blocks) for key, blocks in quotas.items()])


def test_chunks_fill_slots_and_upsample_words_evenly(mix, docs):
    slot_sizes = Counter()
    word_counts = Counter()
    sources = {}
    for chunk in mix.texts(docs).orderBy("slot", "slot_offset").collect():
        positions = range(chunk.first_word, chunk.first_word + chunk.n_words)
        assert chunk.text.split() == [f"{chunk.doc_id}:{pos}" for pos in positions]
        assert chunk.slot_offset == slot_sizes[chunk.slot]
        slot_sizes[chunk.slot] += chunk.n_words
        word_counts.update((chunk.source, word) for word in chunk.text.split())
        sources[chunk.slot] = chunk.source
    partial_block_sources = [
        sources[slot] for slot, n_words in slot_sizes.items() if n_words != 16
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    for row in mix.targets.collect():
        source_word_counts = [
            n for (source, _), n in word_counts.items() if source == row.source
        ]
        assert sum(source_word_counts) == pytest.approx(row.target, abs=0.5)
        assert all(n < row.target / row.source_size + 1 for n in source_word_counts)


def test_sampling_depends_on_seed_but_not_partitioning(mix, frame):
    weights = frame(WEIGHTS.items(), "source string, weight double")
    sizes = mix.sizes

    def collect_sample(sizes, seed):
        return sorted(
            plan_mix(sizes, weights, MixConfig(seed=seed)).per_document().collect()
        )

    assert (
        collect_sample(sizes, 1)
        == collect_sample(sizes.repartition(5), 1)
        != collect_sample(sizes, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_handles_empty_input_or_blank_documents(frame, rows):
    expected = [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
    assert_rows_equal(
        plan_weighted_mix(frame(rows, DOCS_SCHEMA)).per_document(), expected
    )
