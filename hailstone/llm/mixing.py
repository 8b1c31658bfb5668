"""Weighted source mixing by Sainte-Laguë apportionment. Uses only DataFrame functions.

Each source's documents are concatenated in a seeded order, repeated as often as its target
requires, and split into blocks of equal word count. Output slots are assigned to sources by the
highest quotients target / 1, target / 3, target / 5 and so on. Slots are never reassigned, so each
contiguous range of slots, and hence each shard, has integer quotas close to the target proportions.
A seeded permutation then maps each source's blocks to its slots.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    xxhash64,
)

from hailstone.llm.rows import hint_shuffle_join, deduplicate_by_id
from hailstone.llm.scans import with_prefix_aggregates
from hailstone.operators.joins import broadcast_if_small, join_null_safe
from hailstone.sources.workspace import materialised, materialize

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITH_WHITESPACE = r"\s*+\S++\s*+"
_NUMBERS_PER_RUN = 100
_REQUIRED_COLUMNS = "source", "text"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, in at most `max_epochs` epochs."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that define a mix.

    `sizes`: each `doc_id` with its `source` and `size` in words.
    `targets`: each `source` with its `source_size`, `weight` and `target`.
    `slots`: each zero-based `slot` with its `shard`, `source` and index in that source (`seat`).
    `pieces`: document slices. Each takes `n_words` words of `doc_id`, starting at `first_word`,
    and places them at word offset `slot_offset` of `slot`, in the given `epoch` of its source.
    """

    sizes: DataFrame
    targets: DataFrame
    slots: DataFrame
    pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.slots.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def per_document(self) -> DataFrame:
        """Return each document with its source totals and words `taken`, including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        joined = _join_source_targets(self.sizes, self.targets).join(
            hint_shuffle_join(sampled_counts), "doc_id", "left"
        )
        return joined.fillna({"taken": 0}).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Build the mixed dataset: one document row per slice, with `text` limited to that slice.

        Columns of `docs` that share a name with a column of `pieces` are replaced.
        """
        slice_cols = [
            name for name in self.pieces.columns if name not in ("doc_id", "source")
        ]
        slices_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(struct(*slice_cols)).alias("cuts")
        )
        deduplicated = deduplicate_by_id(docs, "doc_id", *_REQUIRED_COLUMNS).drop(
            *slice_cols
        )
        doc_structs = deduplicated.select("doc_id", struct("*").alias("row"))
        words = regexp_extract_all("row.text", lit(_WORD_WITH_WHITESPACE), 0)

        def build_slices(words: Column) -> Column:
            def build_slice(doc_slice: Column) -> Column:
                slice_words = F.slice(
                    words,
                    (doc_slice.first_word + 1).cast("int"),
                    doc_slice.n_words.cast("int"),
                )
                row = col("row").withField("text", array_join(slice_words, ""))
                return struct(row.alias("row"), doc_slice.alias("piece"))

            return transform("cuts", build_slice)

        # Wrap in a one-element array so each text is tokenized once rather than once per slice.
        slices = transform(array(words), build_slices)[0]
        joined = doc_structs.join(hint_shuffle_join(slices_by_doc), "doc_id")
        return joined.select(inline(slices)).select("row.*", "piece.*")


@materialised
def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `source` and word count (`size`), which is 0 for null text.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    deduplicated = deduplicate_by_id(
        docs.select("doc_id", *_REQUIRED_COLUMNS), "doc_id", *_REQUIRED_COLUMNS
    )
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0))
    return deduplicated.select(
        "doc_id", "source", word_count.cast("long").alias("size")
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = materialize(sizes.select("source", lit(1).alias("sources")).distinct())
    bucket = struct(isnull("source"), substring("source", 1, 6))
    ranked = with_prefix_aggregates(sources, [], bucket, ["source"], ["sources"])
    cycle_index = (col("sources_before") % len(cycle)).cast("int")
    return ranked.select("source", lit(list(cycle))[cycle_index].alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from the output of `document_sizes` and a `weight` for each `source`.

    Words are allocated by weight. Each target is capped at `max_epochs` times the source size, and
    the excess is redistributed. A source's last block is truncated to meet its target to the
    nearest word. Null is a valid source, sources without a positive weight contribute nothing, and
    multiple weights for one source are summed. The plan is deterministic for an input and seed.
    """
    targets = _compute_targets(sizes, weights, recipe)
    slots = _apportion_slots(targets, recipe)
    return MixPlan(
        sizes, targets, slots, _build_document_slices(sizes, targets, slots, recipe)
    )


@materialised
def _compute_targets(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Compute targets by water-filling: equal words per unit of weight, up to each source's cap."""
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_null_safe(sources, source_weights, ["source"], "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("cap", col("source_size") * recipe.max_epochs)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # For each source, compute the level assuming only the sources that saturate before it are
    # capped. Every candidate is a lower bound on the true level and one is exact, so take the max.
    saturation_level = col("cap") / col("weight")
    bucket = floor(log1p(saturation_level) * 64)
    active_sources = sources.filter(col("weight") > 0)
    prefix_sums = with_prefix_aggregates(
        active_sources, [], bucket, [saturation_level, "source"], ["cap", "weight"]
    )
    remaining_words = lit(total_words) * recipe.share - col("cap_before")
    candidate_level = try_divide(
        remaining_words, lit(total_weight) - col("weight_before")
    )
    level = prefix_sums.agg(F.max(candidate_level)).first()[0] or 0.0
    target = least(col("cap").cast("double"), col("weight") * level)
    return sources.withColumns(
        {"target": target, "due": F.round(target).cast("long")}
    ).drop("cap")


@materialised
def _apportion_slots(targets: DataFrame, recipe: MixConfig) -> DataFrame:
    """Assign slots to sources by descending quotient, breaking ties by source sort order."""
    source_slots = _replicate_rows(
        targets, ceil(col("due") / recipe.block_words), "seat"
    )
    quotient = col("target") / (2 * col("seat") + 1)
    # A quotient's rank is about total_target / (2 * quotient), so these buckets are evenly sized.
    total_target = targets.agg(F.sum("target")).first()[0] or 0.0
    bucket = floor(
        total_target / (2 * quotient) / math.sqrt(1 + total_target / recipe.block_words)
    )
    unit_counts = source_slots.select("source", "seat", "target", lit(1).alias("slots"))
    ranked = with_prefix_aggregates(
        unit_counts, [], bucket, [quotient.desc(), "source"], ["slots"]
    )
    slot = col("slots_before")
    shard = floor(slot / recipe.blocks_per_shard)
    return ranked.select(slot.alias("slot"), shard.alias("shard"), "source", "seat")


def _sample_blocks(targets: DataFrame, recipe: MixConfig) -> DataFrame:
    """Map each per-source slot index (`seat`) to a `block` and its `start` and `end` offsets.

    Blocks are sampled epoch by epoch, so no word repeats until nearly all others have been used.
    The final block of a source may be partial, in which case it is sampled last.
    """
    block_size = recipe.block_words
    stream_size = _epoch_count() * col("source_size")
    blocks = _replicate_rows(targets, ceil(stream_size / block_size), "block")
    start = col("block") * block_size
    random_key = xxhash64(lit(recipe.seed), "source", "block")
    bucket = struct(
        (start + block_size > stream_size).alias("is_short"),
        floor(start / col("source_size")).alias("epoch"),
        _random_bucket(random_key, col("source_size") / block_size).alias("lot"),
    )
    unit_counts = blocks.select(
        "source", "block", "source_size", "due", lit(1).alias("seats")
    )
    ranked = with_prefix_aggregates(
        unit_counts, ["source"], bucket, [random_key, "block"], ["seats"]
    )
    rank = col("seats_before")
    end = start + least(lit(block_size), col("due") - rank * block_size)
    bounds = start.alias("start"), end.alias("end")
    return ranked.select("source", rank.alias("seat"), "block", *bounds)


@materialised
def _build_document_slices(
    sizes: DataFrame, targets: DataFrame, slots: DataFrame, recipe: MixConfig
) -> DataFrame:
    assigned_blocks = join_null_safe(
        _sample_blocks(targets, recipe), hint_shuffle_join(slots), ["source", "seat"]
    )
    docs = _join_source_targets(
        sizes.filter(col("size") > 0), targets.filter(col("due") > 0)
    )
    random_key = xxhash64(lit(recipe.seed), "doc_id")
    bucket = _random_bucket(random_key, col("documents"))
    doc_offsets = with_prefix_aggregates(
        docs, ["source"], bucket, [random_key, "doc_id"], ["size"]
    )

    first_offset = col("epoch") * col("source_size") + col("size_before")
    last_offset = first_offset + col("size") - 1
    block_ids = sequence(
        floor(first_offset / recipe.block_words),
        floor(last_offset / recipe.block_words),
    )
    doc_epochs = doc_offsets.withColumn(
        "epoch", explode(sequence(lit(0), _epoch_count() - 1))
    )
    doc_blocks = doc_epochs.withColumn("block", explode(block_ids))
    joined = join_null_safe(
        doc_blocks, hint_shuffle_join(assigned_blocks), ["source", "block"]
    )
    start = greatest("start", first_offset)
    end = least("end", last_offset + 1)
    return joined.filter(start < end).select(
        "doc_id",
        "source",
        "shard",
        "slot",
        (start - col("start")).alias("slot_offset"),
        "epoch",
        (start - first_offset).alias("first_word"),
        (end - start).alias("n_words"),
    )


def _random_bucket(random_key: Column, num_rows: Column) -> Column:
    """Assign a row to one of about sqrt(`num_rows`) buckets, balancing bucket count and size."""
    return pmod(random_key, ceil(sqrt(num_rows)))


def _epoch_count() -> Column:
    return ceil(try_divide("due", "source_size"))


def _join_source_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    return join_null_safe(sizes, broadcast_if_small(targets), ["source"])


def _replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, indexed from 0. Large counts are spread across tasks."""
    chunk_starts = sequence(lit(0), count - 1, lit(_NUMBERS_PER_RUN))
    chunks = df.filter(count > 0).withColumn("_first", explode(chunk_starts))
    indices = sequence("_first", least(col("_first") + _NUMBERS_PER_RUN, count) - 1)
    repartitioned = chunks.repartition("source", "_first")
    return repartitioned.withColumn(index_col, explode(indices)).drop("_first")
