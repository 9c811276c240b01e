"""Per-task suffix array construction with DC3, difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

_WORD_BYTES = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix of ``symbols`` (non-negative integers), in lexicographic suffix order."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.zeros(length + 3, np.int64)
    text[:length] = symbols
    text[:length] += 1

    # Include the empty suffix in the sample if it falls in residue class 1, so that class always ends in padding.
    sample = np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])
    pairs = _encode_symbol_pairs(text)
    ranks, order = _rank_keys(pairs[sample] * (text.max() + 1) + text[sample + 2])
    if ranks[order[-1]] < len(sample) - 1:
        order = build_suffix_array(ranks)
    return _merged(text, pairs, sample[order], length)


def equal_to_previous(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of whether the ``length`` bytes at each offset in ``starts`` match those at the previous entry."""
    width = min(length, _WORD_BYTES)
    words = pack_byte_windows(data, width)
    is_equal = np.arange(len(starts)) > 0
    for offset in {*range(0, length - width, width), length - width}:
        chunks = words[offset:][starts]
        is_equal[1:] &= chunks[1:] == chunks[:-1]
    return is_equal


def pack_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Pack each sliding window of ``width`` bytes (at most eight) into one integer."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES - width, np.uint8)])
    windows = np.ndarray(len(data) - width + 1, "<u8", padded, strides=(1,))
    return windows & np.uint64(256**width - 1)


def _rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each key and the indices that sort the keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return ranks, order


def _encode_symbol_pairs(text: np.ndarray) -> np.ndarray:
    """Encode adjacent symbol pairs as order-preserving integers, leaving room in 63 bits for a symbol or a rank."""
    alphabet_size = int(text.max()) + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    return (
        pairs
        if alphabet_size**2 * max(alphabet_size, len(text)) < 2**63
        else _rank_keys(pairs)[0]
    )


def _merged(
    text: np.ndarray, pairs: np.ndarray, sample: np.ndarray, length: int
) -> np.ndarray:
    """Merge the suffixes of residue class 0 into the sorted ``sample``.

    Advancing a class 0 and a class 1 suffix by one symbol puts both in the sample; class 2 needs two symbols.
    Each comparison therefore needs only one or two symbols and a sample rank.
    """
    ranks = np.zeros(len(text), np.int64)
    radix = len(text)
    ranks[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < length]
    in_class_1 = sample % 3 == 1
    one_symbol_keys = text[:-1] * radix + ranks[1:]
    two_symbol_keys = pairs[:-1] * radix + ranks[2:]

    non_sample = 3 * np.argsort(one_symbol_keys[:length:3])
    output_indices = np.arange(len(non_sample))
    output_indices += np.searchsorted(
        one_symbol_keys[sample[in_class_1]], one_symbol_keys[non_sample]
    )
    output_indices += np.searchsorted(
        two_symbol_keys[sample[~in_class_1]], two_symbol_keys[non_sample]
    )
    suffixes = np.full(length, -1)
    suffixes[output_indices] = non_sample
    suffixes[suffixes < 0] = sample
    return suffixes
