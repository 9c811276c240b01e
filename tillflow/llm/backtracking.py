"""Backtracking byte-pair encoder that avoids applying merges one by one (van Antwerpen and Neubeck, 2024).

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text yields the same two tokens. The encoder takes the longest matching token, checks it against the previous
token, and backtracks to shorter ones. Each position is abandoned at most once, so time is linear in the text length.
"""

import sys
from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

# Offset that shifts a word's last symbol out of the byte alphabet, so word endings can be matched as ordinary symbols.
_WORD_END = 0x400
_NEVER = sys.maxsize
_PAIR_CACHE_SIZE = 2**17


class BacktrackingEncoder:
    """Encodes words in the byte-level alphabet, with the same result as applying ``merges`` in order.

    ``end_of_word`` is the suffix, if any, that marks word-final tokens in ``vocabulary``.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word: str = "",
    ):
        self._marks_ends = bool(end_of_word)
        self._pair_ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._origins: dict[int, tuple[int, int, int]] = {}
        patterns = {}
        for token, token_id in vocabulary.items():
            if len(token.removesuffix(end_of_word)) == 1:
                patterns[token_id] = token if len(token) == 1 else self._ended(token[0])
                self._origins[token_id] = (-1, token_id, token_id)
        for (left, right), rank in self._pair_ranks.items():
            # Skip unreachable merges: if the two parts can never be adjacent, the merged token must not be matched.
            if (
                left in patterns
                and right in patterns
                and self._stay_apart(left, right, until=rank)
            ):
                token_id = vocabulary["".join(merges[rank])]
                patterns[token_id] = patterns[left] + patterns[right]
                self._origins[token_id] = (rank, left, right)

        self._matcher = ahocorasick.Automaton()
        for token_id, pattern in patterns.items():
            self._matcher.add_word(pattern, (token_id, len(pattern)))
        self._matcher.make_automaton()
        self._lengths = {
            token_id: len(pattern) for token_id, pattern in patterns.items()
        }
        self._next_shorter = {
            token_id: self._longest_prefix(pattern[:-1])
            for token_id, pattern in patterns.items()
        }
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token IDs for one pre-tokenized word."""
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for last_index, (token_id, length) in self._matcher.iter(
            self._ended(word) if self._marks_ends and word else word
        ):
            longest_match[last_index + 1 - length] = token_id

        token_ids = []
        dead_ends = set()
        position = 0
        token_id = longest_match[0]
        while position < len(word):
            if token_id is None:
                if not token_ids:
                    raise ValueError(f"The vocabulary cannot spell {word!r}")
                dead_ends.add(position)
                position -= self._lengths[token_ids[-1]]
                token_id = self._next_shorter[token_ids.pop()]
                continue
            end = position + self._lengths[token_id]
            if end in dead_ends or (
                token_ids and not self._is_compatible(token_ids[-1], token_id)
            ):
                token_id = self._next_shorter[token_id]
            else:
                token_ids.append(token_id)
                position, token_id = end, longest_match[end]
        return token_ids

    def _stay_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Return True if no merge ranked before ``until`` applies across the boundary between two tokens.

        Undoes each token's merges in reverse order, which visits every pair that was ever adjacent at the boundary.
        """
        while self._pair_ranks.get((left, right), _NEVER) >= until:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, until = inner_left, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the one across the boundary wins the tie.
                right, until = inner_right, right_rank + 1
            else:
                return True
        return False

    def _longest_prefix(self, text: str) -> int | None:
        prefixes = (text[:length] for length in range(len(text), 0, -1))
        return next(
            (
                self._matcher.get(prefix)[0]
                for prefix in prefixes
                if prefix in self._matcher
            ),
            None,
        )

    @staticmethod
    def _ended(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _WORD_END)
