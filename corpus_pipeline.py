"""Build a training mix from raw documents in five stages based on `hailstone.llm`.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the `documents`, `labels` and `benchmark` tables. Empty input yields empty output, extra columns
pass through, and null text is treated as an empty string. Stages that compare documents use
`doc_id` as the key: they drop rows with a null `doc_id` and deduplicate on it.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hailstone.llm.decontamination import without_contaminated
from hailstone.llm.near_duplicates import remove_near_duplicates
from hailstone.llm.quality import filter_by_quality
from hailstone.llm.queries import (
    train_quality_model,
    get_surrogate_secret,
    plan_weighted_mix,
)
from hailstone.llm.surrogates import with_surrogates
from hailstone.session import build_session
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.workspace import materialised, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`."""
    return filter_by_quality(
        docs, train_quality_model(*read_inputs(spark, sf_dir, "documents", "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return without_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values, keeping every document."""
    return _refresh_char_count(with_surrogates(docs, get_surrogate_secret(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the weighted source mix, with one row per occurrence of a sampled document chunk.

    Ordering the rows of a `shard` by `slot` and `slot_offset` gives its training text.
    """
    return _refresh_char_count(plan_weighted_mix(docs).texts(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the `documents` table, materializing the output of each stage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


@materialised
def _apply_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` after a stage that may have modified `text`."""
    return docs.withColumn("n_chars", length("text").cast("long"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "out", help="new folder for the mix, with a subfolder per shard"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        sharded_df = run(spark, args.data).repartition("shard")
        sorted_df = sharded_df.sortWithinPartitions("shard", "slot", "slot_offset")
        sorted_df.write.partitionBy("shard").parquet(args.out)


if __name__ == "__main__":
    main()
