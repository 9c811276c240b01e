"""On-disk format for a tokenized corpus: one stream of ids in ascending ``doc_id`` order, encoded with Simple-8b.

``segments/``
    One file per *part*, a range partition of ``doc_id``. Each row encodes the documents from about 1 MB of text in
    the fields of ``simple8b.EncodedIds``, along with their ``doc_ids``, their ``lengths`` and the row's
    ``start_in_part``. The files are uncompressed Parquet, so that Spark commits them atomically to any file system.
``index/``
    The offset of each part in the full stream, as ``part_start``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.folders import Folder
from tillflow.llm import simple8b
from tillflow.llm.corpus import text_bytes
from tillflow.llm.tasks import kept_between_tasks, configure_workers, split_batches
from tillflow.llm.word_cache import (
    WordCache,
    supports_word_caching,
    load_tokenizer,
    packed,
    broadcast_tokenizer,
)
from tillflow.operators.sequences import Sequences

_WORD_SEPARATOR = " \x01 "
_WORD_BATCH_SIZE = 256
_SEGMENT_SCHEMA = (
    "start_in_part long, doc_ids array<long>, lengths array<long>, "
    "n_ids long, words binary, block_offsets binary, escapes binary"
)
# Rows are about 1 MB each, so check the size from the first row; by default a row group would buffer 100 of them.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, path: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each ``text`` in full without special tokens, append ``end_id``, and write to the new folder ``path``.

    The folder is published atomically. A null or empty text yields only ``end_id``. Null ``doc_id`` values sort first,
    ties are ordered by text, and duplicate rows are preserved. Other columns are ignored, and empty input produces
    files with no segments.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

    def encode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        with kept_between_tasks(
            _make_text_encoder, tokenizer_broadcast.value
        ) as encode:
            for batch in split_batches(batches, "text"):
                segment = _build_segment(
                    start, batch["doc_id"], encode(batch["text"].to_pylist()), end_id
                )
                start += segment["n_ids"][0].as_py()
                yield segment

    def write(folder: str) -> None:
        sorted_docs = docs.select(
            F.col("doc_id").cast("long"), text_bytes().alias("text")
        )
        sorted_docs = sorted_docs.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        segments = sorted_docs.mapInArrow(encode_segments, _SEGMENT_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
        segments.write.options(**_SEGMENT_OPTIONS).parquet(f"{folder}/segments")
        part_sizes = (
            _read_segments(spark, folder)
            .groupBy("part")
            .agg(F.sum("n_ids").alias("n_ids"))
        )
        index = Sequences([], ["part"]).with_earlier_sum(
            part_sizes, part_start=F.col("n_ids")
        )
        index.drop("n_ids").write.parquet(f"{folder}/index")

    Folder(spark, path).publish(write)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and packed ``token_ids``."""
    configure_workers(spark)
    index = spark.read.schema("part int, part_start long").parquet(f"{path}/index")
    segments = _read_segments(spark, path).join(index, "part")
    return segments.mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _build_segment(
    start: int, doc_ids: pa.Array, tokenized_docs: list[bytes], end_id: int
) -> pa.RecordBatch:
    encoded = simple8b.encode(
        np.frombuffer(packed([end_id]).join([*tokenized_docs, b""]), "<u4")
    )
    header = {
        "start_in_part": [start],
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        "lengths": [[len(ids) // 4 + 1 for ids in tokenized_docs]],
    }
    return pa.record_batch(
        header | {name: [value] for name, value in encoded._asdict().items()}
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(f"{path}/segments")


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (segment,) = batch.slice(row_index, 1).to_pylist()
            ids = simple8b.decode(
                simple8b.EncodedIds(
                    *(segment[name] for name in simple8b.EncodedIds._fields)
                )
            )
            doc_offsets = np.cumsum(segment["lengths"]) - segment["lengths"]
            columns = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["part_start"] + segment["start_in_part"] + doc_offsets,
                "n_tokens": segment["lengths"],
                "token_ids": [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(ids, doc_offsets[1:])
                ],
            }
            yield pa.record_batch(columns)


def _make_text_encoder(definition: str) -> Callable[[list[bytes]], list[bytes]]:
    tokenizer = load_tokenizer(definition)
    if supports_word_caching(tokenizer):
        return WordCache(partial(_encode_concatenated, tokenizer)).encode
    return lambda texts: _encode_each(
        tokenizer, [text.decode(errors="replace") for text in texts]
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        packed(encoding.ids)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Encode each batch of words as one text and split the ids on the separator, to reduce per-word overhead.

    If a word itself produces the separator's id, the split is ambiguous and the batch is encoded word by word.
    """
    (separator,) = _encode_each(tokenizer, [_WORD_SEPARATOR])
    for batch in batched(words, _WORD_BATCH_SIZE):
        (ids,) = _encode_each(tokenizer, [_WORD_SEPARATOR.join(batch)])
        separator_offsets = 4 * np.flatnonzero(
            np.frombuffer(ids, "<u4") == int.from_bytes(separator[:4], "little")
        )
        if len(separator) == 4 and len(separator_offsets) == len(batch) - 1:
            yield from (
                ids[offset + 4 : end]
                for offset, end in pairwise([-4, *separator_offsets.tolist(), len(ids)])
            )
        else:
            yield from _encode_each(tokenizer, list(batch))
