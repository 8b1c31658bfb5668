"""Shared DataFrame helpers for deduplicating by id, sampling and joining operator results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

_SAMPLE_HASH_BITS = 62


def deduplicate_by_id(df: DataFrame, id_col: str, *tiebreak_cols: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Rows are ranked by a hash of `tiebreak_cols`, so an operator that selects only those columns
    picks the same values as a caller with every column. If ids are already unique, as expected,
    only the id column is shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter(col("count") > 1).isEmpty():
        return df
    row_struct = struct("*")
    precedence = struct(xxhash64(*tiebreak_cols), xxhash64(to_json(row_struct)))
    ranked_df = df.select(
        col(id_col).alias("id"), row_struct.alias("row"), precedence.alias("rank")
    )
    return (
        ranked_df.groupBy("id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, apply `deduplicate_by_id` and fill null text with an empty string."""
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return texts.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


def bounded_sample(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most `max_rows` rows by taking the lowest id hashes."""
    id_hash = shiftrightunsigned(xxhash64(id_col), 64 - _SAMPLE_HASH_BITS)
    # Prefilter so that each task does not send its own `max_rows` rows to the global limit.
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(id_hash < int(fraction * 2**_SAMPLE_HASH_BITS))
        .orderBy(id_hash)
        .limit(max_rows)
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so the smaller side, such as per-document results, is not broadcast.

    That side grows with the corpus, and its compressed size is a poor estimate of its in-memory
    size. Building a hash table per partition also avoids sorting the other side.
    """
    return df.hint("shuffle_hash")
