"""Suffix-array deduplication: remove every long substring that also occurs earlier in the corpus.

Only suffixes with a common prefix need to be sorted together, so the suffix array is built in partitions:

1. Spark partitions the suffixes into buckets of bounded size (see ``suffix_buckets``).
2. Each task sorts its suffixes with the difference-cover algorithm and compares adjacent prefixes byte by
   byte. In each run of equal prefixes, all but the earliest occurrence are duplicates.
3. A substring too frequent for one bucket is split across several. The earliest occurrence in each is repartitioned
   by its full prefix and sorted again until resolved; each pass cuts the copies by a factor of hundreds.

Hashes are only used for partitioning, so the result is exact.
"""

from collections.abc import Sequence
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.documents import evaluate_once
from tillflow.llm.corpus import staged, text_bytes
from tillflow.llm.difference_cover import equal_to_previous, build_suffix_array
from tillflow.llm.suffix_buckets import (
    DOCUMENT_KEY,
    POSITION_SCHEMA,
    WindowPartitioner,
    ChunkBuffer,
)
from tillflow.llm.tasks import configure_workers

_WINDOWS_PER_CHUNK = 2**13
_SORTS_PER_BLOCK = 8
_SPAN_SCHEMA = f"{POSITION_SCHEMA}, size long, data binary"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_DEDUP_RESULT_ARROW_TYPE = pa.struct(
    [
        ("removed_spans", _SPANS_ARROW_TYPE),
        ("kept_bytes", pa.binary()),
        ("kept_text", pa.string()),
    ]
)
_DEDUP_RESULT_SCHEMA = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    bucket_copies: int = 256,
    block_bytes: int = 2**21,
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a substring of length ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches may overlap, never cross documents, and are
    computed on the original input. ``bucket_copies`` and ``block_bytes`` control task size and do not affect the
    result. Every row is returned with three added columns, which overwrite existing columns of the same name:

    - ``removed_spans``: the merged byte ranges ``[start, end)`` that were removed, in order;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as valid UTF-8, dropping partial characters at span boundaries.

    Null text is treated as empty, and null IDs sort last. Duplicate rows count as one document and get the same
    result; different texts with the same ID are ordered by text hash. Empty input returns an empty result.
    """
    if min_bytes < 1 or bucket_copies < 2:
        raise ValueError("min_bytes must be positive and bucket_copies at least 2")
    configure_workers(docs.sparkSession)
    spans = _find_repeated_spans(
        _split_into_chunks(docs, min_bytes), min_bytes, bucket_copies, block_bytes
    )
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )

    docs_with_spans = docs.select(*_document_key(), F.struct("*").alias("row")).join(
        spans, DOCUMENT_KEY, "left"
    )
    dedup_result = F.arrow_udf(_remove_spans_from_texts, _DEDUP_RESULT_SCHEMA)(
        F.col("row.text").cast("binary"), "spans"
    )
    row = F.col("row")
    for name in _DEDUP_RESULT_ARROW_TYPE.names:
        row = row.withField(name, F.col("cut")[name])
    # Without evaluate_once, a downstream filter would rerun the UDF on every text in a second Python worker per task.
    return (
        docs_with_spans.select("row", evaluate_once(dedup_result).alias("cut"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _document_key() -> list[Column]:
    max_id = F.lit(2**63 - 1)
    return [
        F.coalesce(F.col("doc_id").cast("long"), max_id).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _split_into_chunks(docs: DataFrame, window_size: int) -> DataFrame:
    """Split texts into bounded-size chunks that overlap so that each window is contained in exactly one chunk."""
    texts = docs.filter(F.octet_length("text") >= window_size).select(
        *_document_key(), text_bytes().alias("data")
    )
    starts = F.sequence(
        F.lit(0), F.length("data") - window_size, F.lit(_WINDOWS_PER_CHUNK)
    )
    chunk = F.substring(
        "data", F.col("start") + 1, _WINDOWS_PER_CHUNK + window_size - 1
    )
    exploded = texts.withColumn("start", F.explode(starts))
    return exploded.select(
        *DOCUMENT_KEY, F.col("start").cast("long"), chunk.alias("data")
    )


def _find_repeated_spans(
    chunks: DataFrame, window_size: int, bucket_copies: int, block_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte ranges whose union is exactly the repeated windows in ``chunks``."""
    repeated_spans = chunks.sparkSession.createDataFrame([], _SPAN_SCHEMA).limit(0)
    for iteration in count():
        total_bytes = chunks.agg(F.sum(F.length("data"))).first()[0]
        if not total_bytes:
            return repeated_spans
        anchor_size = window_size if iteration else ceil(0.32 * window_size)
        partitioned = WindowPartitioner(
            window_size, anchor_size, bucket_copies, block_bytes, seed=iteration
        ).deal(chunks, total_bytes)
        num_buckets = ceil(_SORTS_PER_BLOCK * total_bytes / block_bytes)
        buckets = partitioned.withColumn(
            "bucket", F.pmod("bucket", F.lit(num_buckets))
        ).groupBy("bucket")
        spans = staged(
            buckets.applyInArrow(
                lambda rows: _find_bucket_repeats(rows, window_size), _SPAN_SCHEMA
            ),
            "spans",
        )
        repeated_spans = repeated_spans.unionByName(spans.filter(F.isnull("data")))
        chunks = spans.filter(F.isnotnull("data")).drop("size")


def _find_bucket_repeats(rows: pa.Table, window_size: int) -> pa.Table:
    """Return a bucket's repeated spans, plus unresolved spans (with ``data``) that may occur earlier in another bucket."""
    chunks = ChunkBuffer(rows)
    positions = np.arange(len(chunks.data))
    is_window_start = positions + window_size <= np.repeat(chunks.ends, chunks.sizes)
    suffixes = build_suffix_array(chunks.data)
    suffixes = suffixes[is_window_start[suffixes]]
    is_new_prefix = ~equal_to_previous(chunks.data, suffixes, window_size)
    prefix_ids = np.cumsum(is_new_prefix) - 1

    corpus_order = (
        np.repeat(_compute_corpus_offsets(chunks) - chunks.firsts, chunks.sizes)
        + positions
    )[suffixes]
    is_repeat = (
        corpus_order
        > np.minimum.reduceat(corpus_order, np.flatnonzero(is_new_prefix))[prefix_ids]
    )
    # Duplicate rows tie for the earliest occurrence, so keep only one per prefix.
    earliest = suffixes[~is_repeat][np.diff(prefix_ids[~is_repeat], prepend=-1) > 0]
    unresolved = earliest[np.repeat(chunks.column("is_split"), chunks.sizes)[earliest]]

    def build_spans(window_starts: np.ndarray, with_data: bool) -> pa.Table:
        is_selected = np.zeros(len(positions) + 2, bool)
        is_selected[window_starts + 1] = True
        is_continuation = is_selected[:-1] & is_selected[1:]
        is_continuation[chunks.firsts] = False
        starts = np.flatnonzero(is_selected[1:] & ~is_continuation)
        ends = np.flatnonzero(is_selected[:-1] & ~is_continuation) + window_size - 1
        data = (
            chunks.strings(starts, ends)
            if with_data
            else pa.nulls(len(starts), pa.binary())
        )
        return pa.table(chunks.places(starts) | {"size": ends - starts, "data": data})

    return pa.concat_tables(
        [build_spans(suffixes[is_repeat], False), build_spans(unresolved, True)]
    )


def _compute_corpus_offsets(chunks: ChunkBuffer) -> np.ndarray:
    """Return a sort key for each chunk's first byte that orders by document, then by byte offset."""
    is_new_document = np.any(
        [np.diff(chunks.column(name), prepend=0) != 0 for name in DOCUMENT_KEY], axis=0
    )
    return (np.cumsum(is_new_document) << 32) + chunks.column("start")


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            _cut(text.as_py() or b"", text_spans or [])
            for text, text_spans in zip(texts, spans.to_pylist())
        ],
        _DEDUP_RESULT_ARROW_TYPE,
    )


def _cut(
    data: bytes, spans: Sequence[dict[str, int]]
) -> tuple[list[dict[str, int]], bytes, bytes]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    starts = [0, *(span["end"] for span in merged)]
    ends = [*(span["start"] for span in merged), len(data)]
    kept_segments = [data[start:end] for start, end in zip(starts, ends)]
    return (
        merged,
        b"".join(kept_segments),
        "".join(segment.decode(errors="ignore") for segment in kept_segments).encode(),
    )
