"""URL allow and block rules, indexed by their rarest literal token. Uses only DataFrame functions.

A rule consists of a `host`, a `path` and a `verdict`. It matches URLs on that host or any subdomain
whose path starts with the rule's path. In both parts, `*` matches any sequence of characters.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    translate,
)

from hailstone.operators.joins import broadcast_if_small
from hailstone.sources.workspace import materialised, materialize

_RULES_SCHEMA = "array<struct<host: string, path: string, verdict: string>>"
_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the end of the rule: they may be only part of a URL token.
_LITERAL_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens, and used as the index key for rules with no literal token.
_WILDCARD_TOKEN = ""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few rules. For large lists, read a file with the same columns."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(rule_array.cast(_RULES_SCHEMA))
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`, or empty."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return _url_part(url, 2)


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and its `verdict`.

    The longest matching rule takes precedence. Ties are broken by verdict and then by rule, both
    descending, so `block` overrides `allow`. If no rule matches, `rule` is null and the verdict is
    `default`. Rules with a null host or verdict are ignored, and a null path is treated as empty.
    Duplicate rows are preserved, and existing columns with any of the four names are overwritten.
    """
    url = col("url")
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    parsed = parsed.drop("rule", "verdict")
    address = concat(parsed["host"], parsed["path"])
    best_matches = _find_best_matching_rules(
        parsed.select(address.alias("address")).distinct(), rules
    )
    joined = parsed.join(best_matches, address == best_matches["address"], "left")
    return joined.drop(best_matches["address"]).fillna({"verdict": default})


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each `rule`, with its `verdict` and `pattern`, by one `token` used as the join key.

    The key is the rule's least frequent literal token in `url_tokens`, or the longest on a tie.
    """
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    subdomains = lit(r"(?s)\A(?:[^/]*\.)?")
    host_boundary = lit("(?![^/])")
    pattern = concat(
        subdomains, _as_regex(host, "[^/]*"), host_boundary, _as_regex(path, ".*")
    )
    compiled = rules.dropna(subset=["host", "verdict"]).select(
        concat(host, path).alias("rule"), "verdict", pattern.alias("pattern")
    )
    literals = regexp_extract_all("rule", lit(_LITERAL_TOKEN), 0)
    candidates = compiled.withColumn("token", explode_outer(literals)).fillna(
        {"token": _WILDCARD_TOKEN}
    )
    rule_tokens = broadcast_if_small(candidates.select("token"))
    frequencies = url_tokens.join(rule_tokens, "token", "semi").groupBy("token").count()
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        candidates.join(frequencies, "token", "left")
        .groupBy(*compiled.columns)
        .agg(min_by("token", sort_key).alias("token"))
    )


@materialised
def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN), 0))
    url_tokens = materialize(addresses).withColumn(
        "token", explode(array_append(tokens, _WILDCARD_TOKEN))
    )
    index = broadcast_if_small(materialize(build_rule_index(rules, url_tokens)))
    matches = url_tokens.join(index, "token").filter(
        regexp_like("address", col("pattern"))
    )
    best_match = F.max(struct(length("rule"), "verdict", "rule")).alias("winner")
    return (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "winner.rule", "winner.verdict")
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _as_regex(part: Column, wildcard: str) -> Column:
    escaped = regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard)
