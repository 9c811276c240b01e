"""Tokenizer loading, and a per-worker cache that avoids re-tokenizing repeated words."""

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_TOKENIZER_BYTES = 2**26


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if file.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with no truncation or padding, single-threaded since Spark already runs one worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Check whether a text's token ids equal the concatenated ids of its words, which word caching requires."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = " a b\tc\nd\x0be\x0cf\r\n.  . "
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return encode(probe) == [*chain(*map(encode, probe.split()))] and all(
        token.split() == [token] for token in added_tokens
    )


def packed(ids: Sequence[int]) -> bytes:
    """Pack ``ids`` as little-endian unsigned 32-bit integers, the format of every ``token_ids`` column."""
    return pack(f"<{len(ids)}I", *ids)


class WordCache:
    """Encodes texts word by word and caches up to ``capacity`` short words, at about 150 bytes per entry.

    ``encode_words`` returns the packed ids of each word. Frequent words tend to be seen first, so a full cache
    evicts its newest entries.
    """

    _LONGEST_KEPT = 40

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        capacity: int = 650_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        """Return the packed ids of each UTF-8 text. Only the distinct words are processed in Python."""
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        results = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        for i, ids in zip(
            miss_indices,
            self._encode_words(
                [words[i].decode(errors="replace") for i in miss_indices]
            ),
        ):
            results[i] = ids
            if len(words[i]) <= self._LONGEST_KEPT:
                cache[words[i]] = ids
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return results
