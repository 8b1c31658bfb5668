"""Pseudonymise personal data and secrets with keyed surrogates, using only DataFrame functions.

Each distinct entity in the corpus maps to one surrogate, so references stay consistent within and
across documents. Surrogates are unique and never collide with a real value in the corpus. Known
given names are instead permuted among names of the same script and gender. Without the key, a
surrogate cannot be checked against a guess of the original.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from hailstone.llm.entities import (
    GIVEN_NAMES,
    normalize_entity,
    split_mention,
    mention_kind,
    mention_pattern,
    extract_names,
)
from hailstone.llm.lookalikes import generate_surrogate, apply_original_format
from hailstone.llm.rows import hint_shuffle_join
from hailstone.sources.workspace import materialised, materialize

_MAX_ATTEMPTS = 40
# HMAC's block size for SHA-256, and its inner and outer padding bytes (RFC 2104).
_HMAC_BLOCK = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def with_surrogates(
    docs: DataFrame, key: str | None = None, report: str | None = None
) -> DataFrame:
    """Replace each entity mention in `text` with a surrogate, leaving the rest of `docs` unchanged.

    Detects email and IP addresses, phone, card, bank account and US social security numbers,
    labelled or well-known secrets, and person names that follow a title or have a known given name.
    Standalone occurrences of a detected name in the same text are also replaced. `report` names a
    column to add or overwrite with the `kind` and `surrogate` of each mention.

    Null and empty texts are unchanged. Rows are processed separately even if they share a `doc_id`.
    If `key` is omitted, it is derived from all detected entities, so surrogates are stable across
    reruns but differ between corpora. The key appears in query plans, so treat Spark's event logs
    as being as sensitive as the key itself.
    """
    text = col("row.text")
    join_key = struct(col("row.doc_id"), xxhash64(text).alias("variant"))
    rows = docs.select(struct("*").alias("row")).withColumn("identity", join_key)
    replacements = _build_replacements(rows.select("identity", text), key)
    joined = rows.join(hint_shuffle_join(replacements), "identity", "left")

    segments = split(text, mention_pattern(col("names")), -1)
    interleaved = zip_with(
        segments,
        "replaced.surrogate",
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    new_text = when(isnull("replaced"), text).otherwise(array_join(interleaved, ""))
    row = col("row").withField("text", new_text)
    if report:
        row = row.withField(report, coalesce("replaced", array()))
    return joined.select(row.alias("row")).select("row.*")


@materialised
def surrogate_dictionary(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each of the distinct `entities` (`kind`, `value`).

    Candidates are generated for all entities at once. An entity is retried if its candidate
    collides with a real value, an assigned surrogate or the candidate of a smaller `value`.
    """
    is_given_name = col("kind") == "given"
    name_surrogate = coalesce(
        _build_given_name_mapping(key)[col("value")],
        _generate_surrogate(key, attempt=0),
    )
    assignments = [
        entities.filter(is_given_name).withColumn("surrogate", name_surrogate)
    ]
    pending = reserved = entities.filter(~is_given_name)
    for attempt in range(_MAX_ATTEMPTS):
        candidates = materialize(
            pending.withColumn("surrogate", _generate_surrogate(key, attempt))
        )
        available = candidates.join(
            reserved.toDF("kind", "surrogate"), ["kind", "surrogate"], "anti"
        )
        assigned = materialize(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assignments.append(assigned)
        pending = candidates.join(assigned, ["kind", "value"], "anti").drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
    raise RuntimeError(
        "the corpus has so many entities of one format that no surrogate is left"
    )


@materialised
def _build_replacements(texts: DataFrame, key: str | None) -> DataFrame:
    """Return the detected `names` and ordered replacements (`replaced`) per text with mentions."""
    detected = (
        materialize(_find_mentions(texts)).filter(size("mentions") > 0).distinct()
    )
    mentions = detected.select(
        "identity", "names", posexplode("mentions").alias("place", "mention")
    )
    classified = mentions.withColumn("mention_kind", mention_kind(col("mention")))
    parts = posexplode(split_mention(col("mention"), col("mention_kind"))).alias(
        "part", "field"
    )
    fields = materialize(
        classified.select("*", parts)
        .select("identity", "place", "mention_kind", "part", "field.*")
        .withColumn("value", normalize_entity(col("kind"), col("written")))
    )
    entities = materialize(
        fields.dropna(subset="kind").select("kind", "value").distinct()
    )
    dictionary = surrogate_dictionary(entities, (key or _derive_key(entities)).encode())

    formatted = apply_original_format(col("kind"), col("written"), col("surrogate"))
    field_text = when(isnull("kind"), col("written")).otherwise(formatted)
    replacement = struct(col("mention_kind").alias("kind"), "surrogate")
    return (
        fields.join(dictionary, ["kind", "value"], "left")
        .groupBy("identity", "place", "mention_kind")
        .agg(array_join(_collect_ordered(field_text, "part"), "").alias("surrogate"))
        .groupBy("identity")
        .agg(_collect_ordered(replacement, "place").alias("replaced"))
        .join(detected.drop("mentions"), "identity")
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Extract mentions, rescanning texts with person names to catch standalone occurrences."""
    first_pass = texts.withColumn(
        "mentions", regexp_extract_all("text", mention_pattern(), 0)
    )
    with_names = first_pass.withColumn("names", extract_names(col("mentions")))
    second_pass = regexp_extract_all("text", mention_pattern(col("names")), 0)
    mentions = when(size("names") > 0, second_pass).otherwise(col("mentions"))
    return with_names.select("identity", "names", mentions.alias("mentions"))


def _collect_ordered(value: Column, order_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value.alias("value")))).value


def _generate_surrogate(key: bytes, attempt: int) -> Column:
    """Generate a surrogate seeded by the entity's HMAC.

    The single-element array ensures that the HMAC is evaluated only once.
    """
    kind, value = col("kind"), col("value")
    digest = _hmac(key, concat_ws(":", lit(str(attempt)), kind, value))
    return transform(
        array(digest), lambda seed: generate_surrogate(kind, value, seed, attempt)
    )[0]


def _hmac(key: bytes, message: Column) -> Column:
    padded_key = hashlib.sha256(key).digest().ljust(_HMAC_BLOCK, b"\0")
    digest = message.cast("binary")
    for pad in (_INNER_PAD, _OUTER_PAD):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _build_given_name_mapping(key: bytes) -> Column:
    """Map each given name to the next in its group's cyclic HMAC order, so none maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names.lower().split(), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        mapping.update(zip(ordered, ordered[1:] + ordered[:1]))
    return str_to_map(lit(",".join(f"{old}:{new}" for old, new in mapping.items())))


def _derive_key(entities: DataFrame) -> str:
    """Derive a key from a digest of all entities; reproducing it requires the full entity set."""
    parts = (bit_xor(xxhash64(lit(part), sha2("value", 256))) for part in range(4))
    return repr(tuple(entities.agg(*parts).first()))
