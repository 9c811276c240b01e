"""Partition a corpus's suffixes into small buckets, co-locating those that start with the same *window* of bytes.

A window's *anchor* is its minimizer: the minimum hash of the short substrings inside it. Equal windows therefore have
equal anchors, and adjacent windows usually share one. All windows with a given anchor go to the bucket of its *owner*,
the first text chunk that contains it. The anchors of a duplicated passage have the same owner, so the passage is
shuffled as one string instead of one row per suffix. A window whose anchor occurs only once in the corpus has no
duplicate and is dropped before that shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.difference_cover import pack_byte_windows

DOCUMENT_KEY = ["doc_id", "text_hash"]
POSITION_SCHEMA = "doc_id long, text_hash long, start long"

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WINDOWS = 2**14
_ANCHORS_PER_GROUP = 2**18


class ChunkBuffer:
    """One task's rows ``(doc_id, text_hash, start, data)`` in corpus order, with their bytes concatenated."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
        )
        strings = self.rows["data"].to_pylist()
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.ends = np.cumsum(self.sizes)
        self.firsts = self.ends - self.sizes

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def places(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map each buffer position to its document key and its ``start`` offset within that document."""
        row_indices = self.row_at(positions)
        starts = (
            self.column("start")[row_indices] + positions - self.firsts[row_indices]
        )
        return {name: self.column(name)[row_indices] for name in DOCUMENT_KEY} | {
            "start": starts
        }

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


@dataclass(frozen=True)
class WindowPartitioner:
    """Partitions windows of ``window`` bytes into buckets by anchors of ``anchor`` bytes.

    An anchor that occurs more than ``bucket_copies`` times is salted across several buckets. Text is processed in
    blocks of about ``block_bytes``.
    """

    window: int
    anchor: int
    bucket_copies: int
    block_bytes: int
    seed: int

    def deal(self, chunks: DataFrame, total_bytes: int) -> DataFrame:
        """Return the candidate duplicate spans of ``chunks``, each with its ``bucket`` and an ``is_split`` flag."""
        n_blocks = ceil(total_bytes / self.block_bytes)
        n_groups = ceil(
            2 * total_bytes / (self.window - self.anchor + 2) / _ANCHORS_PER_GROUP
        )
        chunks = chunks.withColumn(
            "block", F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), F.lit(n_blocks))
        )
        anchor_counts = chunks.groupBy("block").applyInArrow(
            lambda rows: self._count_in_block(rows, n_groups),
            "anchor_group long, anchor array<long>, piece array<int>, copies array<int>, home long",
        )
        shared_anchors = anchor_counts.groupBy("anchor_group").applyInArrow(
            lambda rows: self._shared_anchors(rows),
            "home long, anchor array<long>, owner array<long>, splits array<long>",
        )
        cogrouped = chunks.groupBy("block").cogroup(shared_anchors.groupBy("home"))
        return cogrouped.applyInArrow(
            lambda rows, anchors: self._cut(rows, anchors),
            f"{POSITION_SCHEMA}, data binary, bucket long, is_split boolean",
        )

    def _count_in_block(self, rows: pa.Table, n_groups: int) -> pa.Table:
        chunks = ChunkBuffer(rows)
        starts, _, anchors = self._runs(chunks)
        anchors, first_runs, occurrences = np.unique(
            anchors, return_index=True, return_counts=True
        )
        chunk_indices = chunks.row_at(starts[first_runs]).astype(np.int32)
        occurrences = occurrences.astype(np.int32)
        anchor_counts = _group_into_lists(
            "anchor_group",
            anchors % n_groups,
            anchor=anchors,
            piece=chunk_indices,
            copies=occurrences,
        )
        return anchor_counts.append_column(
            "home", pa.repeat(rows["block"][0], anchor_counts.num_rows)
        )

    def _shared_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        """Return each block's anchors that occur more than once in the corpus, with their owners and bucket counts."""
        block_ids = np.repeat(
            anchor_counts["home"].to_numpy(),
            anchor_counts["anchor"].combine_chunks().value_lengths(),
        )
        anchors = _flatten_column(anchor_counts, "anchor")
        unique_anchors, inverse = np.unique(anchors, return_inverse=True)
        owners = np.full(len(unique_anchors), np.iinfo(np.int64).max)
        np.minimum.at(
            owners, inverse, block_ids << 31 | _flatten_column(anchor_counts, "piece")
        )
        occurrences = np.bincount(inverse, _flatten_column(anchor_counts, "copies"))
        # Round up to a power of two so most adjacent anchors get the same bucket count and their passage stays intact.
        splits = 2 ** np.ceil(
            np.log2(np.ceil(occurrences / self.bucket_copies))
        ).astype(np.int64)
        is_shared = occurrences[inverse] > 1
        inverse = inverse[is_shared]
        return _group_into_lists(
            "home",
            block_ids[is_shared],
            anchor=anchors[is_shared],
            owner=owners[inverse],
            splits=splits[inverse],
        )

    def _cut(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        chunks = ChunkBuffer(rows)
        starts, ends, anchors = self._runs(chunks)
        anchor_indices = (
            pc.index_in(anchors, pa.array(_flatten_column(shared_anchors, "anchor")))
            .fill_null(-1)
            .to_numpy()
        )
        starts, ends, anchor_indices = (
            starts[anchor_indices >= 0],
            ends[anchor_indices >= 0],
            anchor_indices[anchor_indices >= 0],
        )
        owners, splits = (
            _flatten_column(shared_anchors, name)[anchor_indices].view(np.uint64)
            for name in ("owner", "splits")
        )
        doc_ids, chunk_offsets = (
            chunks.column(name).view(np.uint64) for name in ("doc_id", "start")
        )
        chunk_indices = chunks.row_at(starts)
        salts = (
            _mix_hashes(_mix_hashes(doc_ids) + chunk_offsets)[chunk_indices] % splits
        )
        buckets = _mix_hashes(_mix_hashes(owners) + splits + salts).view(np.int64)

        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] != ends[:-1]) | np.any(
            [values[1:] != values[:-1] for values in (chunk_indices, buckets, splits)],
            0,
        )
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        data = chunks.strings(starts, ends + self.window - 1)
        span_columns = {
            "data": data,
            "bucket": buckets[is_span_start],
            "is_split": splits[is_span_start] > 1,
        }
        return pa.table(chunks.places(starts) | span_columns)

    def _runs(self, chunks: ChunkBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor of each run of windows that share one occurrence of an anchor.

        Two equal windows have their anchors at the same offset, so they are never in the same run.
        """
        anchors, is_anchor_at_start = (
            np.concatenate(parts) for parts in zip(*self._anchors(chunks.data))
        )
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | is_anchor_at_start[:-1]
        is_boundary[chunks.firsts] = is_boundary[chunks.ends - self.window + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        within_chunk = starts + self.window <= chunks.ends[chunks.row_at(starts)]
        return (
            starts[within_chunk],
            ends[within_chunk],
            anchors[starts[within_chunk]].view(np.int64),
        )

    def _anchors(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each window's anchor and whether it is at the window's start, in batches that fit the CPU cache."""
        for start in range(0, len(data) - self.window + 1, _CACHED_WINDOWS):
            width = min(self.anchor, 8)
            batch = data[start : start + _CACHED_WINDOWS + self.window - 1]
            hashes = _mix_hashes(pack_byte_windows(batch, width) + np.uint64(self.seed))
            for step in _doubling_steps(width, self.anchor):
                hashes = _mix_hashes(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
            min_hashes = hashes
            for step in _doubling_steps(1, self.window - self.anchor + 1):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            yield min_hashes, min_hashes == hashes[: len(min_hashes)]


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    while width < target:
        step = min(width, target - width)
        width += step
        yield step


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _group_into_lists(
    key_name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect each of ``columns`` into one list per key, which is far cheaper to shuffle than one row per value."""
    order = np.argsort(keys)
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    offsets = np.append(group_starts, len(keys)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table({key_name: unique_keys} | list_columns)


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()
