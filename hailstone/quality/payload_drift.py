"""Detect schema drift by inventorying the fields in the weather service's payloads."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    inline,
    lit,
    map_entries,
    regexp_replace,
    sha2,
    struct,
    transform,
    when,
)

from hailstone.functions.strict_json import is_json_object
from hailstone.ingest.weather_responses import HTTP_OK
from hailstone.operators.partitions import spread_over_cores
from hailstone.sources.inputs import read_input
from hailstone.sources.workspace import checkpoint_rows

_INSIDE_QUOTES = r'(?:[^"\\]++|\\.)*+'
# Group 1 captures a key and its colon; otherwise, group 2 captures a string value's opening quote.
_KEY_OR_TEXT = rf'("{_INSIDE_QUOTES}"\s*+:)|("){_INSIDE_QUOTES}"'
# Group 1 captures everything from the previous match up to the next unquoted number.
_UP_TO_NUMBER = rf'\G((?:"{_INSIDE_QUOTES}"|[^"\d-]++)*+)[-\d][-+.\deE]*+'


def payload_inventory(responses: DataFrame) -> DataFrame:
    """List each JSON path and type in successful responses, with its count and first and last seen.

    Each body is normalized to its shape by replacing string values with "" and numbers with 0. A
    feed has few distinct shapes regardless of its volume, and only those shapes are flattened.
    """
    ok_responses = spread_over_cores(
        responses.filter(col("status_code") == HTTP_OK), "fetch_id"
    )
    body = col("body")
    shapes = ok_responses.groupBy(
        when(is_json_object(body), _normalize_json_shape(body)).alias("shape")
    ).agg(
        count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    shape_stats = struct(
        sha2("shape", 256), "responses", "first_seen", "last_seen"
    ).alias("seen")
    roots = shapes.select(
        shape_stats,
        lit(None).cast("string").alias("path"),
        btrim("shape", lit(" \t\r\n")),
    ).toDF("seen", "path", "value")
    return (
        _descendants(roots)
        .select("seen", "path", _json_type(col("value")).alias("json_type"))
        .distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("seen.responses").alias("responses"),
            F.min("seen.first_seen").alias("first_seen"),
            F.max("seen.last_seen").alias("last_seen"),
        )
    )


def weather_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory the fields and types in the weather service's responses.

    Returns one row per JSON path and type, with when it was first and last seen. Ingestion ignores
    unknown fields, so only this report shows that one was added, removed or changed type.
    """
    return payload_inventory(read_input(spark, data_dir, "weather_responses"))


def _normalize_json_shape(json_text: Column) -> Column:
    with_empty_strings = regexp_replace(json_text, _KEY_OR_TEXT, "$1$2$2")
    return regexp_replace(with_empty_strings, _UP_TO_NUMBER, r"$1\0")


def _descendants(roots: DataFrame) -> DataFrame:
    """Return all values nested under `roots`, expanding objects and arrays breadth-first."""
    levels = [checkpoint_rows(_children(roots))]
    while (
        not levels[-1]
        .filter(_json_type(col("value")).isin("object", "array"))
        .isEmpty()
    ):
        levels.append(checkpoint_rows(_children(levels[-1])))
    return reduce(DataFrame.union, levels)


def _children(parents: DataFrame) -> DataFrame:
    path, value = col("path"), col("value")

    def build_child(child_path: Column, child_value: Column) -> Column:
        return struct(child_path.alias("path"), child_value.alias("value"))

    members = transform(
        map_entries(from_json(value, "map<string, string>")),
        lambda entry: build_child(concat_ws(".", path, entry["key"]), entry["value"]),
    )
    elements = transform(
        from_json(value, "array<string>"),
        lambda x: build_child(concat(path, lit("[]")), x),
    )
    children = when(value.startswith("{"), members).when(
        value.startswith("["), elements
    )
    return parents.select("seen", inline(children))


def _json_type(value: Column) -> Column:
    """Infer the JSON type of a normalized value, which `from_json` returns as a string."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )
