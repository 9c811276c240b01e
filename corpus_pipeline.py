"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

    python corpus_pipeline.py INPUT_FOLDER NEW_OUTPUT_FOLDER

Each stage is materialized before the next reads it, so losing an executor only recomputes work in the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.folders import cleanup_scratch
from tillflow.llm import jobs
from tillflow.llm.corpus import ASCII_WHITESPACE, sort_by_file_order, read_table, staged
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.repeats import remove_repeated_substrings
from tillflow.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents under ``sf_dir``."""
    scored_df = jobs.train_quality_model(spark, sf_dir).score(
        docs.select(*DOCUMENT_COLUMNS)
    )
    return scored_df.filter(F.col("score") >= jobs.MIN_QUALITY).drop("score")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row per SimHash cluster: the document with the lowest id."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that repeat earlier text and drop documents that lose all words. Null texts become empty."""
    deduped_df = remove_repeated_substrings(
        docs.select(*DOCUMENT_COLUMNS), jobs.MIN_REPEAT_BYTES
    )
    deduped_df = deduped_df.filter(
        (F.size("removed_spans") == 0)
        | F.col("kept_text").rlike(f"[^{ASCII_WHITESPACE}]")
    )
    deduped_df = deduped_df.withColumns(
        {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    )
    return deduped_df.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mix and sort them in training order. Documents with no words are dropped."""
    return (
        jobs.plan_training_curriculum(docs)
        .arrange(docs.select(*DOCUMENT_COLUMNS))
        .drop("position")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, and add digests of the token ids and the decoded text."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir`` and return the tokens in training order."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = staged(stage(spark, docs, sf_dir), name)
    return last_stage(spark, sort_by_file_order(docs), sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument("input", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    run(spark, args.input).write.parquet(args.output)
    cleanup_scratch(spark)


if __name__ == "__main__":
    main()
