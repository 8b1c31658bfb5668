"""Count tokens per document in flat, unindexed token files with separator-terminated documents.

Files are read in blocks distributed across tasks, and each block is scanned for the separator with
one vectorised comparison. A document may span any number of blocks. A prefix scan over one summary
row per block gives each block the start offset and ordinal of the document in progress.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from hailstone.llm.arrays import list_column
from hailstone.llm.scans import with_prefix_aggregates
from hailstone.sources.workspace import materialised, materialize

_SEPARATORS_SCHEMA = "file string, n_tokens long, first long, separators array<long>"
_BLOCKS_PER_TASK = 32
_BLOCKS_PER_SECTION = 64
# Maximum number of separator offsets per output row; a block may emit several rows.
_SEPARATORS_PER_ROW = 1024


@dataclass(frozen=True)
class TokenLayout:
    """Token file format: the `separator` id, the NumPy dtype of token ids and the header size."""

    separator: int
    dtype: str = "<u2"
    header_bytes: int = 0
    block_tokens: int = 1 << 21

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize


def list_token_files(
    spark: SparkSession, location: str, pattern: str = "*.bin"
) -> DataFrame:
    """List files recursively with Spark's `binaryFile` source, without reading their contents."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.format("binaryFile").load(location)


@materialised
def document_lengths(
    files: DataFrame, layout: TokenLayout, by_range: bool = True
) -> DataFrame:
    """Return one row per document in the files from `list_token_files`.

    The columns are `file`, `ordinal` (zero-based within the file), `start` (token offset),
    `n_tokens` (excluding the separator) and `is_terminated`.

    Consecutive separators produce an empty document. Tokens after a file's last separator form an
    unterminated document. A trailing partial token is ignored, and an empty file has no documents.
    Files are deduplicated by path, and null paths are dropped.

    Tasks read their own byte ranges through Arrow (local, S3, GCS, Azure, HDFS), so file size is
    unlimited. For storage that only Spark can access, set `by_range=False`: Spark then reads each
    file whole, which limits files to 2 GB.
    """
    n_tokens = expr(f"(length - {layout.header_bytes}) div {layout.token_bytes}")
    content_cols = [] if by_range else ["content"]
    sized_files = files.select(
        col("path").alias("file"), n_tokens.alias("n_tokens"), *content_cols
    )
    sized_files = (
        sized_files.dropna().filter(col("n_tokens") > 0).dropDuplicates(["file"])
    )
    scan = _scan_by_range if by_range else _scan_whole_files
    return _blocks_to_documents(materialize(scan(sized_files, layout)), layout)


def _scan_by_range(files: DataFrame, layout: TokenLayout) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            count = min(layout.block_tokens, block["n_tokens"] - block["first"])
            byte_offset = layout.header_bytes + block["first"] * layout.token_bytes
            with _open_file(block["file"]) as stream:
                data = stream.read_at(count * layout.token_bytes, byte_offset)
            yield _find_separators(data, layout, **block)

    block_starts = sequence(lit(0), col("n_tokens") - 1, lit(layout.block_tokens))
    blocks = files.withColumn("first", explode(block_starts))
    n_partitions = blocks.count() // _BLOCKS_PER_TASK + 1
    return blocks.repartition(n_partitions, "file", "first").mapInArrow(
        scan, _SEPARATORS_SCHEMA
    )


def _scan_whole_files(files: DataFrame, layout: TokenLayout) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, n_tokens, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            count = n_tokens.as_py()
            data = content.as_buffer().slice(
                layout.header_bytes, count * layout.token_bytes
            )
            yield _find_separators(data, layout, file.as_py(), count, first=0)

    return files.mapInArrow(scan, _SEPARATORS_SCHEMA)


def _open_file(location: str) -> pa.NativeFile:
    """Open a file from its Hadoop path, which is a URI without percent-encoding."""
    scheme, _, rest = location.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    file_system, path = FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
    return file_system.open_input_file(path)


def _find_separators(
    data: bytes | pa.Buffer, layout: TokenLayout, file: str, n_tokens: int, first: int
) -> pa.RecordBatch:
    """Find document end offsets (separators or EOF) in the block starting at token `first`."""
    tokens = np.frombuffer(data, layout.dtype)
    end_offsets = first + np.flatnonzero(tokens == layout.separator)
    if first + len(tokens) == n_tokens and tokens[-1] != layout.separator:
        end_offsets = np.append(end_offsets, n_tokens)
    row_starts = np.arange(0, len(end_offsets), _SEPARATORS_PER_ROW)
    return pa.record_batch(
        {
            "file": pa.repeat(file, len(row_starts)),
            "n_tokens": np.full(len(row_starts), n_tokens),
            "first": end_offsets[row_starts],
            "separators": list_column(
                end_offsets, np.diff(row_starts, append=len(end_offsets))
            ),
        }
    )


def _blocks_to_documents(blocks: DataFrame, layout: TokenLayout) -> DataFrame:
    summarised = blocks.withColumns(
        {"ended": size("separators"), "resumed": element_at("separators", -1) + 1}
    )
    section = floor(col("first") / (_BLOCKS_PER_SECTION * layout.block_tokens))
    scanned = with_prefix_aggregates(
        summarised, ["file"], section, ["first"], ["ended"], ["resumed"]
    )
    documents = transform(
        "separators",
        lambda end, index: struct(
            (col("ended_before") + index).alias("ordinal"),
            coalesce(get("separators", index - 1) + 1, "resumed_before").alias("start"),
            end.alias("end"),
        ),
    )
    return scanned.select("file", "n_tokens", inline(documents)).select(
        "file",
        "ordinal",
        "start",
        (col("end") - col("start")).alias("n_tokens"),
        (col("end") < col("n_tokens")).alias("is_terminated"),
    )
