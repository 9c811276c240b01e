"""Helpers for building small test corpora. All text is synthetic, and the edge cases are intentional."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_STOP_WORDS = {
    "en": "the of and to a in is it".split(),
    "de": "der die und zu das mit von ist".split(),
}
_SYLLABLES = "ka lo mi ren sta vel dor pin tu bex".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no break space\x1cand\x85more",
    "ÀÉÎ İstanbul ΟΔΟΣ straße é J̌ ﬁn",
    "灯 🙂🙂 \x00 \x01 ﻿ \U00010400 １２3",
    "it's 'S <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> </w> a</w>b",
    "same line\nsame line\n\n \n \nsame line\r\n# * $ % & | < >",
    "a" * 300,
    "to be " * 40,
]


def generate_prose(seed: int, num_words: int = 200, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with stop words from ``lang``."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(_STOP_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(random_word() for _ in range(min(10, num_words - start)))
        for start in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_corrupted_text(seed: int, num_words: int = 200) -> str:
    """Generate prose with one of three corruption patterns, selected by ``seed``."""
    words = generate_prose(seed, num_words).split()
    return ["!! ".join(words).upper(), "$$$ ".join(words), " | ".join(words)][seed % 3]


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from texts by id or ``(doc_id, text, lang, source)`` tuples; trailing fields are optional."""
    tuples = rows.items() if isinstance(rows, Mapping) else rows
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in tuples], _DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("extra")))


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def read_stored_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(data_dir, "documents")
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
