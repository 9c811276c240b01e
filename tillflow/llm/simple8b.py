"""Simple-8b encoding (Anh and Moffat, 2010) of unsigned 32-bit ids.

The top four bits of each 64-bit word select how many ids are packed into the other sixty. Ids are encoded in blocks
of ``IDS_PER_BLOCK``, with the last block zero-padded. No word spans two blocks, so decoding can start at any block
offset. A block's few outliers would force a large bit width on their neighbours, so they are *escaped*: encoded as
zero and stored separately.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

IDS_PER_BLOCK = 1024

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BIT_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)
_SELECTOR_SHIFT = np.uint64(60)
_ESCAPES_PER_BLOCK = 4


class EncodedIds(NamedTuple):
    """``n_ids`` encoded ids, stored as little-endian arrays.

    ``words`` holds the 64-bit words. ``block_offsets`` holds the 32-bit index of each block's first word, followed by
    the total word count. ``escapes`` holds 32-bit (position, id) pairs, sorted by position.
    """

    n_ids: int
    words: bytes
    block_offsets: bytes
    escapes: bytes


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode ``ids``, greedily packing as many as fit into each word. There must be fewer than 2^32 ids."""
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % IDS_PER_BLOCK)).reshape(
        -1, IDS_PER_BLOCK
    )
    bit_widths = np.frexp(blocks)[1].astype(np.uint8)
    cutoff_widths = np.sort(bit_widths, axis=1, kind="stable")[
        :, -1 - _ESCAPES_PER_BLOCK
    ]
    escape_positions = np.flatnonzero(
        bit_widths
        > _SELECTOR_BIT_WIDTHS[
            np.searchsorted(_SELECTOR_BIT_WIDTHS, cutoff_widths), np.newaxis
        ]
    )
    values = blocks.reshape(-1)
    escapes = np.column_stack([escape_positions, values[escape_positions]])
    values[escape_positions] = bit_widths.reshape(-1)[escape_positions] = 0

    selectors = _find_densest_selectors(bit_widths).reshape(-1)
    word_starts = _find_word_starts(selectors)
    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        slots = values[
            np.add.outer(
                np.arange(_SELECTOR_COUNTS[selector]), word_starts[word_indices]
            )
        ]
        words[word_indices] |= np.bitwise_or.reduce(slots << _bit_shifts(selector))
    offsets = np.searchsorted(word_starts, np.arange(len(blocks) + 1) * IDS_PER_BLOCK)
    arrays = words.astype("<u8"), offsets.astype("<u4"), escapes.astype("<u4")
    return EncodedIds(len(ids), *(array.tobytes() for array in arrays))


def decode(encoded: EncodedIds, start: int = 0, end: int | None = None) -> np.ndarray:
    """Decode the ids at positions ``[start, end)``, by default all. Only blocks overlapping the range are unpacked."""
    end = encoded.n_ids if end is None else end
    start_block = start // IDS_PER_BLOCK
    end_block = -(-end // IDS_PER_BLOCK)
    offsets = np.frombuffer(encoded.block_offsets, "<u4")
    words = np.frombuffer(encoded.words, "<u8")[
        offsets[start_block] : offsets[end_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    counts = _SELECTOR_COUNTS[selectors]
    if counts.sum() != (end_block - start_block) * IDS_PER_BLOCK:
        raise ValueError("The coded words do not match their block offsets")

    word_starts = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), "<u4")
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        slots = words[word_indices] >> _bit_shifts(selector) & np.uint64(
            2 ** int(_SELECTOR_BIT_WIDTHS[selector]) - 1
        )
        ids[
            np.add.outer(
                np.arange(_SELECTOR_COUNTS[selector]), word_starts[word_indices]
            )
        ] = slots
    ids = ids[start - start_block * IDS_PER_BLOCK :][: end - start]
    escape_positions, escape_values = (
        np.frombuffer(encoded.escapes, "<u4").reshape(-1, 2).T
    )
    in_range = slice(*np.searchsorted(escape_positions, [start, end]))
    ids[escape_positions[in_range] - start] = escape_values[in_range]
    return ids


def _find_densest_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """Return, for a word starting at each position, the selector that packs the most ids within the block."""
    selectors = np.full(bit_widths.shape, len(_SELECTOR_COUNTS) - 1, np.uint8)
    max_widths = bit_widths
    for prev_selector, selector in pairwise(reversed(range(len(_SELECTOR_COUNTS)))):
        step = _SELECTOR_COUNTS[selector] - _SELECTOR_COUNTS[prev_selector]
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        selectors[:, : max_widths.shape[1]] -= (
            max_widths <= _SELECTOR_BIT_WIDTHS[selector]
        )
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word. The scan is vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + _SELECTOR_COUNTS[selectors[positions]]
        positions = positions[positions % IDS_PER_BLOCK > 0]
    return np.flatnonzero(is_start)


def _bit_shifts(selector: int) -> np.ndarray:
    return (
        np.arange(_SELECTOR_COUNTS[selector], dtype=np.uint64)[:, np.newaxis]
        * _SELECTOR_BIT_WIDTHS[selector]
    )
