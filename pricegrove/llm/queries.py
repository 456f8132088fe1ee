"""Queries that run the corpus operators with production settings on the full tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrove.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    token_files,
    warc,
)
from pricegrove.llm.pretokens import resolve_tokenizer_path
from pricegrove.session import new_work_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return sampling rates that upsample smaller languages at constant corpus size, using languages as domains."""
    docs = read_table(spark, folder, "documents")
    rates = mixing.fit_domain_mixture(docs, labelled=docs, domain_column="lang").rates
    membership = F.col("posterior")[F.col("domain")].alias("membership")
    return rates.select("doc_id", "n_tokens", "domain", membership, "rate", "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.85
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_folder = new_work_folder(spark, "archives")
    records = warc.read_records(
        warc.write_archives(read_table(spark, folder, "pages"), archive_folder),
        archive_folder,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document after removing lines that duplicate an earlier line in the corpus."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic text statistics, filter flags and quality score."""
    scored, _ = quality.score_quality(read_table(spark, folder, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% flagged as ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back and return each document's metadata."""
    return token_round_trip(
        read_table(spark, folder, "documents"), new_work_folder(spark, "token-ids")
    )


def token_round_trip(docs: DataFrame, output_folder: str) -> DataFrame:
    """Write token files to ``output_folder`` and read back each document's offset, length and checksum."""
    token_files.write_token_files(
        docs, output_folder, resolve_tokenizer_path(TRAINING_TOKENIZER), EOS_TOKEN_ID
    )
    stored = token_files.read_token_files(docs.sparkSession, output_folder, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
