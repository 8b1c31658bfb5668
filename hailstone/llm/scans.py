"""Prefix scans over arbitrarily large groups, and helpers for merging overlapping spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from hailstone.operators.joins import join_null_safe


def with_prefix_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    section: Column,
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_before`: the sum or maximum over the group's preceding rows, or 0 if none.

    The aggregated columns must be non-negative. Rows in a group are ordered by `section`, then by
    `order_by`. Sections are scanned in parallel and combined with a prefix scan of the per-section
    totals, so no task has to process a whole group. `df` is read twice.
    """
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    def build_prefix_columns(
        name_template: str, window: WindowSpec
    ) -> dict[str, Column]:
        return {
            name_template.format(name): coalesce(agg_func(name).over(window), lit(0))
            for name, agg_func in agg_funcs.items()
        }

    section_keys = [*group_keys, "_section"]
    sectioned_df = df.withColumn("_section", section)
    section_totals = sectioned_df.groupBy(*section_keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    totals_scan = section_totals.withColumns(
        build_prefix_columns(
            "{}_before", _preceding_rows_window(group_keys, ["_section"])
        )
    )
    local_scan = sectioned_df.withColumns(
        build_prefix_columns("_{}", _preceding_rows_window(section_keys, order_by))
    )
    output_cols = {
        f"{name}_before": col(f"{name}_before") + col(f"_{name}") for name in sums
    }
    output_cols |= {
        f"{name}_before": greatest(f"{name}_before", f"_{name}") for name in maxima
    }
    return (
        join_null_safe(local_scan, totals_scan.drop(*agg_funcs), section_keys)
        .withColumns(output_cols)
        .drop("_section", *(f"_{name}" for name in agg_funcs))
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Collect rows of `doc_id`, `start` and `end` (exclusive) into sorted `spans` per document.

    Overlapping or adjacent spans are merged. Each window partition holds one document, so its size
    is bounded by the document's length.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", when(col("start") <= prev_max_end, 0).otherwise(1)
    )
    merged_spans = (
        flagged_spans.withColumn("run", F.sum("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_spans.groupBy("doc_id").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def total_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _preceding_rows_window(
    partition_keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
