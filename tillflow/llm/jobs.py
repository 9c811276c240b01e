"""Jobs that run each operator over a full corpus table with production settings.

Each job returns one compact row per document, with digests in place of texts and token IDs, so that runs or
corpora can be compared. Call the underlying operators directly to get the full texts, spans and token IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.folders import new_scratch_folder
from tillflow.llm.bpe import encode_and_decode
from tillflow.llm.corpus import read_table, staged, text_bytes
from tillflow.llm.curriculum import (
    Curriculum,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tillflow.llm.discriminant import QualityModel, fit_quality_model
from tillflow.llm.divergence import apply_quality_rules, fit_language_profiles
from tillflow.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_texts,
    find_near_fingerprints,
)
from tillflow.llm.near_duplicates import cluster_near_duplicates
from tillflow.llm.repeats import remove_repeated_substrings
from tillflow.llm.sharding import write_shards
from tillflow.llm.site_templates import extract_main_text
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.operators.joins import enable_skew_split

MIN_QUALITY = 0.7
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 100
EOS_TOKEN_ID = 1
NUM_SHARDS = 8
# Source weights at the start, middle and end of training (means 5, 2 and 1). High weights decay while low ones ramp up.
SCHEDULES = ((6, 5, 4), (2, 2, 2), (0.5, 1, 1.5))


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the base quality rules and its divergence from its language's reference profile."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, fit_language_profiles(docs))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and count the other documents within Hamming distance 3."""
    fingerprints = staged(
        fingerprint_texts(read_table(spark, data_dir, "documents")), "fingerprints"
    )
    with_neighbours = fingerprints.join(
        enable_skew_split(find_near_fingerprints(fingerprints)), "fingerprint"
    )
    return with_neighbours.select(
        "doc_id",
        fingerprint_to_hex(F.col("fingerprint")).alias("fingerprint"),
        "n_links",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the ``held_out`` labels."""
    scored = train_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle fingerprint and the minimum ID in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn("fingerprint", fingerprint_to_hex(F.col("fingerprint")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packed_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    path = output_dir or new_scratch_folder(spark, "token-files").path
    write_token_files(read_table(spark, data_dir, "documents"), path, EOS_TOKEN_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate earlier text, with a digest of the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        MIN_REPEAT_BYTES,
    )
    n_bytes = F.length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to shuffled shards balanced by row count, and return each document's shard and slot."""
    path = output_dir or new_scratch_folder(spark, "shards").path
    return write_shards(
        read_table(spark, data_dir, "documents"), path, NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the data mix samples from each document, and the document's first training position."""
    planned_docs = plan_training_curriculum(
        read_table(spark, data_dir, "documents")
    ).documents
    sampled_words = F.col("size") * F.size("positions")
    planned_docs = planned_docs.withColumns(
        {"taken": sampled_words, "first_position": F.get("positions", 0)}
    )
    columns = ["doc_id", "size", "source_size", "target", "taken", "first_position"]
    return planned_docs.orderBy(F.asc_nulls_last("first_position"), "draw").select(
        *columns
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set used to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def plan_training_curriculum(docs: DataFrame) -> Curriculum:
    return plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``token_ids``, token count, and SHA-256 digests of the token IDs and decoded text."""
    return encode_and_decode(docs.select("doc_id", "text")).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
