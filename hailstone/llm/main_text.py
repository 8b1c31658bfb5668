"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

The probability that each token kind is content is estimated from labelled pages. Words score that
probability and tags score its logarithm, so words are positive and tags negative. A run of prose
outweighs the penalty of its own paragraph tags, but not the penalty of spanning a menu.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, make_valid_utf8

from hailstone.llm.html_tokens import (
    FURNITURE,
    LAYOUT_TAGS,
    LINK,
    PROSE_TAGS,
    TEXT,
    UNMARKED,
    Token,
    tokenize,
)
from hailstone.llm.rows import bounded_sample

MAX_TRAINING_PAGES = 2_000
INSIDE = "inside"
OUTSIDE = "outside"
UNKNOWN = "unknown"

_INLINE = "#inline"
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
# Smoothing pseudocount: each token kind's prior is weighted as this many labelled tokens.
_PRIOR_TOKENS = 20
_COUNTS_SCHEMA = "name string, zone string, side string, content long, seen long"


class TokenKind(NamedTuple):
    """Features used to score a token. `side` says whether it is inside the declared article."""

    name: str
    zone: str
    side: str


@dataclass(frozen=True)
class TokenWeights:
    """Content and total counts for each token kind, smoothed with priors when scoring."""

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)

    def of(self, kind: TokenKind) -> float:
        """Return the score of a single word or tag of this kind."""
        content_count, total_count = self.counts.get(kind, (0, 0))
        probability = (content_count + _PRIOR_TOKENS * _prior(kind)) / (
            total_count + _PRIOR_TOKENS
        )
        return probability if kind.name == TEXT else math.log(probability)


def fit_token_weights(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TokenWeights:
    """Fit token weights on a sample of at most `max_pages` pages (`page_id`, `html`).

    A page is labelled if an `<article>` or `<main>` element marks its content, whether added by
    the author or an annotator. Each labelled page is also counted with that feature masked, which
    yields the weights for pages without such markup. Unlabelled pages are ignored.
    """
    sampled_ids = broadcast(
        bounded_sample(pages.select("page_id"), "page_id", max_pages)
    )
    sample = pages.select("page_id", "html").join(sampled_ids, "page_id", "semi")
    partial_counts = sample.select(make_valid_utf8("html")).mapInArrow(
        _count_kinds, _COUNTS_SCHEMA
    )
    counts = partial_counts.groupBy(*TokenKind._fields).sum("content", "seen").collect()
    return TokenWeights(
        {TokenKind(*kind): (content, total) for *kind, content, total in counts}
    )


def extract_main_text(html: Column, weights: TokenWeights = TokenWeights()) -> Column:
    """Extract a page's highest-scoring region, one block per line, with boilerplate removed.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages return an empty string. Ties go to the first region. Malformed markup
    is parsed on a best-effort basis, in time linear in the page length.
    """

    @arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract(page.as_py() or "", weights) for page in pages], pa.string()
        )

    return extract_batch(make_valid_utf8(html))


def max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), which is empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def _extract(page: str, weights: TokenWeights) -> str:
    tokens = tokenize(page)
    kinds = _classify_tokens(tokens)
    weight_by_kind = {kind: weights.of(kind) for kind in set(kinds)}
    region = max_subarray(
        weight_by_kind[kind] * _token_size(token) for token, kind in zip(tokens, kinds)
    )
    blocks = [[]]
    for token in tokens[region]:
        if token.name in _BLOCK_TAGS:
            blocks.append([])
        elif token.zone != FURNITURE:
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for page in batch.column(0).drop_null():
            for kind, size, is_content in _label_tokens(tokenize(page.as_py())):
                for variant in (kind, kind._replace(side=UNKNOWN)):
                    total_counts[variant] += size
                    content_counts[variant] += size * is_content
    if total_counts:
        rows = [
            {
                **kind._asdict(),
                "content": content_counts[kind],
                "seen": total_counts[kind],
            }
            for kind in total_counts
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _label_tokens(tokens: Sequence[Token]) -> Iterator[tuple[TokenKind, int, bool]]:
    """Label the article's words, and every tag between its first and last word, as content."""
    kinds = _classify_tokens(tokens)
    sizes = [_token_size(token) for token in tokens]
    is_prose = [
        k.name == TEXT and k.side == INSIDE and k.zone != FURNITURE for k in kinds
    ]
    if prose_indices := [i for i, size in enumerate(sizes) if size and is_prose[i]]:
        for i, kind in enumerate(kinds):
            is_content = (
                is_prose[i]
                if kind.name == TEXT
                else prose_indices[0] < i < prose_indices[-1]
            )
            yield kind, sizes[i], is_content


def _classify_tokens(tokens: Sequence[Token]) -> list[TokenKind]:
    markup_levels = (
        token.marked
        for token in tokens
        if token.zone != FURNITURE and token.text.strip()
    )
    max_level = max(markup_levels, default=UNMARKED)
    inside, outside = (UNKNOWN, UNKNOWN) if max_level == UNMARKED else (INSIDE, OUTSIDE)
    return [
        TokenKind(
            name if name == TEXT or name in _BLOCK_TAGS else _INLINE,
            zone,
            inside if level >= max_level else outside,
        )
        for name, zone, level, _ in tokens
    ]


def _token_size(token: Token) -> int:
    """Return 1 for a tag and the word count for text (characters / 10 for unspaced scripts)."""
    if token.name != TEXT:
        return 1
    words = token.text.split()
    return max(len(words), len("".join(words)) // 10)


def _prior(kind: TokenKind) -> float:
    if kind.name == TEXT:
        if kind.zone == FURNITURE or kind.side == OUTSIDE:
            return 0.001
        return 0.2 if kind.zone == LINK and kind.side == UNKNOWN else 0.9
    if kind.side != UNKNOWN:
        return 0.98 if kind.side == INSIDE else 0.01
    if kind.zone == FURNITURE or kind.name in LAYOUT_TAGS:
        return 0.1
    return 0.5 if kind.zone == LINK else 0.9
