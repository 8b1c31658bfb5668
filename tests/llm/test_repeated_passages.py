"""Test suffix-sort passage deduplication against a reference that tracks all seen substrings."""

import hashlib
import random
import re

import numpy as np
import pytest

from hailstone.llm import pair_ranks
from hailstone.llm.queries import deduplicate_passages
from hailstone.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.llm.texts import DOCS_SCHEMA, generate_text


def expected_span_removals(docs, length):
    """Map each document ID to its original bytes, removed spans and remaining bytes."""
    seen, removals = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        substrings = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        mask = bytearray(len(data))
        for pos in (
            pos for pos, substring in enumerate(substrings) if substring in seen
        ):
            mask[pos : pos + length] = b"\1" * length
        seen.update(substrings)
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        removals[doc_id] = (
            data,
            spans,
            bytes(byte for byte, removed in zip(data, mask) if not removed),
        )
    return removals


def assert_spans_removed(result_df, docs, length):
    actual = {
        row.doc_id: (list(map(tuple, row.spans)), row.kept)
        for row in result_df.collect()
    }
    assert actual == {
        doc_id: removal[1:]
        for doc_id, removal in expected_span_removals(docs, length).items()
    }


def test_matches_reference_on_sample_documents(spark, sample_dir):
    removals = expected_span_removals(
        fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir), 50
    )
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (data, spans, remaining) in removals.items()
    ]
    assert_rows_equal(deduplicate_passages(spark, sample_dir), expected)


def test_handles_edge_case_texts_across_blocks(frame):
    long_text = generate_text(1, 12_000)
    line = generate_text(2, 30)
    texts = [
        *(None, "", "short", "short"),
        *(long_text, long_text, f"{long_text[3000:40_000]}!{long_text[40_001:]}"),
        *(
            f"{generate_text(seed, 9)} {line} {generate_text(-seed - 500, 9)}"
            for seed in range(10, 90)
        ),
        # Duplicates of 49 and 50 bytes, and one that would only match across a document boundary.
        *(
            f"<{long_text[100:149]}>",
            f"<{long_text[200:250]}>",
            f"#{long_text[300:330]}",
            f"{long_text[330:360]}#",
        ),
        # Repeats within a single document are preserved.
        generate_text(3, 20) * 3,
        *("a" * 9000, "a" * 51, "ab" * 5000, "ba" * 30),
        # è and é share their first UTF-8 byte, so the removed span ends mid-character.
        *(f"{'ü' * 30}è", f"{'ü' * 30}é"),
    ]
    ids = random.Random(1).sample(range(-(2**61), 2**61), len(texts))
    docs = list(zip(ids, texts))
    rows = [(*doc, "clash", 1) for doc in [*docs, *docs[:9], (None, long_text)]]
    input_df = frame(rows, f"{DOCS_SCHEMA}, spans string, bytes int")
    assert_spans_removed(
        remove_repeated_passages(input_df, block_bytes=16_384, waves=3), docs, 50
    )


@pytest.mark.parametrize("length", [3, 17])
def test_custom_passage_lengths_on_binary_alphabet(frame, length):
    rng = random.Random(length)
    docs = [
        (n, "".join(rng.choices("a\0", k=rng.randrange(length**2)))) for n in range(60)
    ]
    result_df = remove_repeated_passages(frame(docs, DOCS_SCHEMA), length, waves=1)
    assert_spans_removed(result_df, docs, length)


def test_distinguishes_pairs_with_colliding_sort_keys(monkeypatch):
    monkeypatch.setattr(
        pair_ranks, "_sort_keys", lambda left, _: np.zeros(len(left), np.uint64)
    )
    left, right, value = np.array([[1, 2, 1, 2, 1], [5, 5, 5, 5, 6], [9, 8, 7, 6, 5]])
    classes = pair_ranks._EquivalenceClasses(left, right, value)
    assert classes.least[classes.of_pair].tolist() == [7, 6, 7, 6, 5]


def test_blocks_are_shuffled_only_on_creation(spark, frame, as_if_large, written_plans):
    docs = [
        (n, f"{generate_text(n, 300)} {generate_text(n // 3 + 100, 300)}")
        for n in range(40)
    ]
    docs += [(40, None), (41, ""), (2**63 - 1, docs[0][1][:500])]
    input_df = frame([*docs, *docs[:5], (None, docs[1][1])], DOCS_SCHEMA)
    tables = spark.catalog.listTables()
    assert_spans_removed(remove_repeated_passages(input_df, block_bytes=8192), docs, 50)

    plans = written_plans()
    block_shuffle_pattern = re.compile(r"\) Exchange\nInput.*\b(bytes|behind)#")
    pass_plans = [plan for plan in plans if "GroupsInArrow" in plan]
    assert pass_plans and not any(map(block_shuffle_pattern.search, pass_plans))
    assert sum(bool(block_shuffle_pattern.search(plan)) for plan in plans) == 2
    assert not any(
        re.search(r"hashpartitioning\(block#\w+, doc_id", plan) for plan in plans
    )
    assert spark.catalog.listTables() == tables


def test_handles_empty_input(frame):
    assert remove_repeated_passages(frame([], DOCS_SCHEMA)).isEmpty()


def test_matches_do_not_cross_document_boundaries(frame):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    texts = [
        first,
        second,
        first[-60:] + second[:40] + "!",
        "?" + first[-32:] + second[:60],
    ]
    docs = list(enumerate(texts))
    assert_spans_removed(
        remove_repeated_passages(frame(docs, DOCS_SCHEMA), waves=1), docs, 50
    )
