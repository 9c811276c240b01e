"""Brute-force reference implementations in plain Python, used to verify exact results."""

import re
from collections import Counter
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words covered by repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def compute_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(first: int, second: int) -> int:
    return ((first ^ second) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def remove_repeated_spans(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], remaining
    return results


def apply_bpe_merges(symbols: list[str], merges: list[tuple[str, str]]) -> list[str]:
    """Apply byte-pair encoding by repeatedly merging the lowest-ranked pair, leftmost first."""
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
    return symbols


def compute_capped_targets(sizes: dict, weights: dict, max_epochs: int) -> dict:
    """Allocate the total word count by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
