"""Encode and decode documents with a byte-level BPE tokenizer that discards whitespace.

Uncached words go through the tokenizer's normalizer and pre-tokenizer, then the encoder in ``backtracking``.
Token IDs are stored in the binary column ``token_ids`` as little-endian uint32 values. No shuffle is required.

All three operators preserve every row, including duplicates, and every column except the input column. Existing
columns named like an output column are overwritten. Nulls are treated as empty, and empty input gives empty output.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.llm.backtracking import BacktrackingEncoder
from tillflow.llm.tasks import kept_between_tasks, configure_workers, split_batches
from tillflow.llm.word_cache import (
    WordCache,
    supports_word_caching,
    load_tokenizer,
    packed,
    broadcast_tokenizer,
)


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids``, encoding the full text without adding special tokens."""
    return _map_with_codec(
        docs,
        "text",
        "token_ids binary",
        tokenizer_path,
        lambda codec, texts: [codec.encode(texts)],
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``token_ids`` with ``decoded``: the space-joined tokens, including special tokens."""
    return _map_with_codec(
        encoded_df,
        "token_ids",
        "decoded string",
        tokenizer_path,
        lambda codec, ids: [codec.decode(ids)],
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the round-tripped ``decoded`` text in a single pass."""

    def round_trip(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _map_with_codec(
        docs, "text", "token_ids binary, decoded string", tokenizer_path, round_trip
    )


class BpeCodec:
    """BPE encoder and decoder built from the JSON contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        tokenizer = load_tokenizer(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        unsupported_options = map(
            model.get,
            ["dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"],
        )
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or config["decoder"]
            or not supports_word_caching(tokenizer)
        ):
            raise ValueError(
                "Only plain BPE tokenizers that drop white space and have no decoder are supported"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._encoder = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._words = WordCache(lambda words: map(self._encode_word, words))

        # An Arrow string array is an offset table into one buffer. Unused IDs map to null and are dropped on decode.
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._specials).items()
        }
        self._offset_table = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._words.encode(texts.to_pylist()), pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        def decode_row(ids: bytes) -> pa.Array:
            clamped_ids = np.minimum(
                np.frombuffer(ids, "<u4"), len(self._offset_table) - 1
            )
            tokens = self._offset_table.take(clamped_ids).drop_null()
            return pc.binary_join(
                pa.ListArray.from_arrays([0, len(tokens)], tokens), " "
            )

        return pa.concat_arrays(map(decode_row, encoded.to_pylist()))

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for part in self._around_specials.split(word):
            if part in self._specials:
                ids.append(self._specials[part])
            else:
                for piece, _ in self._split(self._normalize(part)):
                    ids += self._encoder.encode(piece)
        return packed(ids)


def _map_with_codec(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    tokenizer_path: str | None,
    convert: Callable[[BpeCodec, pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    configure_workers(df.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    output_fields = StructType.fromDDL(output_ddl)
    # Pack the pass-through columns into one struct so their names are never parsed.
    df = df.drop(*output_fields.names).withColumn(
        input_col, F.coalesce(F.col(input_col).cast("binary"), F.lit(b""))
    )
    df = df.select(
        F.struct("*").withField(input_col, F.lit(b"")).alias("row"), input_col
    )
    schema = StructType([df.schema["row"], *output_fields])

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with kept_between_tasks(BpeCodec, tokenizer_broadcast.value) as codec:
            for batch in split_batches(batches, input_col):
                yield pa.record_batch(
                    [batch["row"], *convert(codec, batch[input_col])], schema.names
                )

    return (
        df.mapInArrow(process_partition, schema)
        .select("row.*", *output_fields.names)
        .drop(input_col)
    )
