"""Jobs that run each operator on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from hailstone.llm.decontamination import benchmark_overlap
from hailstone.llm.main_text import fit_token_weights, extract_main_text
from hailstone.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    document_sizes,
    plan_mix,
)
from hailstone.llm.near_duplicates import duplicate_classes
from hailstone.llm.quality import QualityModel, fit_quality_model
from hailstone.llm.repeated_passages import remove_repeated_passages
from hailstone.llm.similar_vectors import vector_classes
from hailstone.llm.surrogates import with_surrogates
from hailstone.llm.url_rules import build_rule_table, with_url_verdicts
from hailstone.sources.inputs import read_input, read_inputs

# Spark redacts config keys containing "secret" in its logs and config listings.
SURROGATE_KEY_SETTING = "spark.hailstone.surrogates.secret"
SOURCE_WEIGHTS = 1, 2, 3
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.93, keeping one per cluster."""
    return vector_classes(read_input(spark, data_dir, "embeddings"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One third is marked `held_out` and excluded from training."""
    docs, labels = read_inputs(spark, data_dir, "documents", "labels")
    score = train_quality_model(docs, labels).score(col("text"))
    scored_docs = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def apply_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in URL_RULES. Unmatched pages are allowed."""
    verdicts = with_url_verdicts(
        read_input(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def find_text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with five-word shingle similarity >= 0.8, keeping one per cluster."""
    return duplicate_classes(read_input(spark, data_dir, "documents"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark their main content."""
    pages = read_input(spark, data_dir, "pages")
    text = extract_main_text(col("html"), fit_token_weights(pages))
    page_texts = pages.select("page_id", "url", text.alias("text"))
    return page_texts.withColumn("n_chars", length("text").cast("long"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in an earlier document.

    Returns one row per document, with removal counts and a digest of the remaining bytes.
    """
    return remove_repeated_passages(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    overlap = benchmark_overlap(*read_inputs(spark, data_dir, "documents", "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def pseudonymise_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the count and kinds replaced."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, get_surrogate_secret(spark), report="replaced").select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("replaced.kind")), ",").alias("kinds"),
    )


def summarise_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix as large as the corpus."""
    return plan_weighted_mix(read_input(spark, data_dir, "documents")).per_document()


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the labels outside the holdout set."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def get_surrogate_secret(spark: SparkSession) -> str | None:
    return spark.conf.get(SURROGATE_KEY_SETTING, None)


def plan_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a data mix, cycling through SOURCE_WEIGHTS to weight the sources in order."""
    sizes = document_sizes(docs)
    return plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
