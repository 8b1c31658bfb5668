"""Test benchmark contamination detection against a brute-force sliding-window search."""

import math
import re

import pytest

from hailstone.llm.decontamination import (
    ContaminationRule,
    benchmark_overlap,
    window_prefixes,
    without_contaminated,
)
from hailstone.llm.queries import measure_benchmark_contamination
from hailstone.plain_sql import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    DOCS_SCHEMA,
    replace_random_words,
    generate_words,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def expected_overlap(docs, items, containment):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def matches_window(candidate, window):
        offsets = range(max(len(window) - 2, 1))
        n_matches = sum(
            candidate[pos : pos + 3] == window[pos : pos + 3] for pos in offsets
        )
        return n_matches >= math.ceil(containment * len(offsets))

    windows = [
        (item_id, words[pos : pos + 13])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for pos in range(max(len(words) - 12, bool(words)))
    ]
    for doc_id, text in docs:
        words, hits, matched_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for pos in range(len(words) - len(window) + 1):
                if matches_window(words[pos : pos + len(window)], window):
                    hits.update(range(pos, pos + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hits), sorted(matched_ids - {None}), 0 < len(
            words
        ) <= 20 * len(hits)


def test_matches_sql_on_sample_documents(spark, sample_dir):
    result_df = measure_benchmark_contamination(spark, sample_dir)
    assert not result_df.filter("contaminated").isEmpty()
    assert_matches_sql(result_df, load_sql("llm/benchmark_contamination"), sample_dir)


@pytest.mark.parametrize("containment", [1.0, 0.7])
def test_handles_edge_case_items_and_documents(frame, containment):
    words = generate_words(1, 20)
    item = " ".join(words)
    window = " ".join(words[:13])
    items = [
        (10, item),
        (9, window),
        (9, window),
        (3, "Été 42"),
        (4, "solo"),
        (5, "ha " * 14),
    ]
    items += [
        (6, None),
        (7, "?!"),
        (None, "an item without id"),
        (8, "one two three four"),
    ]
    texts = [
        *(
            None,
            "",
            "...",
            item,
            item.upper().replace(" ", ",\n"),
            replace_random_words(words, 1, edits=1),
        ),
        *(" ".join(words[:12]), " ".join(words[8:]), " ".join(reversed(words))),
        # 13 of 260 words match (exactly the 5% threshold), then 13 of 261 (just below it).
        *(f"{window} {generate_text(2, 247)}", f"{generate_text(2, 248)} {window}"),
        *(
            "ÉTÉ 42",
            "x Été-42",
            "solos solo",
            "ha " * 40,
            "an item without id",
            "two three four",
        ),
    ]
    docs = list(enumerate(texts))
    rule = ContaminationRule(containment=containment)
    result_df = benchmark_overlap(
        frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA), rule
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_rows_equal(
        result_df.select(*columns), expected_overlap(docs, items, containment)
    )


def test_window_prefix_is_rarest_shingle(frame):
    rows = [(["w"], offset, shingle) for offset, shingle in enumerate([7, 8, 9])]
    shingles = frame(rows, "window array<string>, offset int, shingle bigint")
    frequencies = frame([(7, 50), (8, 2), (9, 3)], "shingle bigint, frequency bigint")
    assert_rows_equal(
        window_prefixes(shingles, frequencies, ContaminationRule()), [(["w"], 8, 1)]
    )


def test_handles_long_texts_duplicate_rows_null_ids_and_column_collisions(frame):
    item = generate_text(1, 15)
    clean = (1, f"{generate_text(2, 200_000)} {item}", "clash")
    contaminated = (2, f"{generate_text(3, 190_000)} {f'{item} ' * 700}", None)
    docs = frame(
        [clean, clean, contaminated, (None, "x", None)],
        f"{DOCS_SCHEMA}, contaminated string",
    )
    assert_rows_equal(
        without_contaminated(docs, frame([(1, item)], ITEMS_SCHEMA)), [clean]
    )


def test_handles_empty_benchmark_or_corpus(frame):
    result_df = benchmark_overlap(
        frame([(1, "a b")], DOCS_SCHEMA), frame([], ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df, [(1, 2, [], [], 0, False)])
    assert benchmark_overlap(
        frame([], DOCS_SCHEMA), frame([(1, "a b")], ITEMS_SCHEMA)
    ).isEmpty()
