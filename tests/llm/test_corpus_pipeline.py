"""Test the pipeline on the sample corpus with injected cases. All addresses are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.workspace import materialize

EMAIL_ADDRESS = "made.up@mail.example.org"


@pytest.fixture(scope="module")
def stages(spark, tiny_dir, frame):
    """Return the corpus with injected documents, followed by the output of each stage."""
    docs, labels, benchmark = read_inputs(
        spark, tiny_dir, "documents", "labels", "benchmark"
    )
    good_docs = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "n_chars BETWEEN 1200 AND 2500"
    )
    # Reversing the word order preserves quality without creating a duplicate.
    a, b, c = (
        " ".join(row.text.split(" ")[::-1])
        for row in good_docs.orderBy("doc_id").take(3)
    )
    item = benchmark.orderBy(length("text").desc()).first().text
    texts = [
        a,
        a,
        f"{a} again",
        a.upper().replace(" ", "!! "),
        f"{b} {item}",
        f"{c} {EMAIL_ADDRESS}",
    ]
    rows = [*enumerate(texts, 1000), (1000, a), (1010, None), (1011, ""), (None, b)]
    injected_docs = frame(
        [(*row, None, None, None) for row in rows], docs.schema.toDDL()
    )
    results = [materialize(docs.union(injected_docs).withColumn("kept", lit("clash")))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tiny_dir)))
    return results


def get_injected_doc_ids(docs) -> list[int]:
    return sorted(
        row.doc_id for row in docs.filter("doc_id BETWEEN 1000 AND 1005").collect()
    )


def test_each_filter_drops_expected_documents(stages):
    assert [get_injected_doc_ids(docs) for docs in stages[1:5]] == [
        [1000, 1000, 1001, 1002, 1004, 1005],
        [1000, 1004, 1005],
        [1000, 1005],
        [1000, 1005],
    ]
    assert all(docs.dtypes == stages[0].dtypes for docs in stages[:5])
    assert stages[3].count() == stages[4].count() > 0.6 * stages[0].count()


def test_pii_is_replaced_in_place(stages):
    before, after = (docs.filter("doc_id = 1005").first() for docs in stages[3:5])
    assert EMAIL_ADDRESS not in after.text
    assert after.text.endswith(".org")
    assert after.n_chars == len(after.text) == len(before.text)


def test_mix_samples_from_filtered_corpus_and_preserves_word_count(stages):
    texts_by_id = {row.doc_id: row.text for row in stages[4].collect()}
    mix = stages[5].collect()
    assert all(
        chunk.text in texts_by_id[chunk.doc_id] and chunk.kept == "clash"
        for chunk in mix
    )
    word_count = sum(len((text or "").split()) for text in texts_by_id.values())
    assert sum(len(chunk.text.split()) for chunk in mix) == pytest.approx(
        word_count, abs=10
    )
    assert any(chunk.epoch for chunk in mix)


def test_handles_empty_corpus(spark, tiny_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_input(spark, tiny_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
