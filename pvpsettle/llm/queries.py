"""Each operator applied to the whole of its table, ``query(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvpsettle.llm import (
    balanced_mix, contamination, importance_sampling, near_duplicates, personal_data,
    piece_tokens, quality_rules, repeated_passages, token_records, url_rules, web_archive,
)
from pvpsettle.session import work_dir

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
PIECE_VOCABULARY = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in each document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and the verdict of the quality rules for each document."""
    return quality_rules.rate_quality(table(spark, folder, "documents"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read them back, and give each one's place and checksum."""
    target = work_dir(spark, "token-records")
    token_records.write_records(table(spark, folder, "documents"), target,
                                token_records.tokenizer_file(TOKENIZER), END_ID)
    return token_records.read_records(spark, target)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each record."""
    target = work_dir(spark, "web-archive")
    web_archive.write_archive(table(spark, folder, "pages"), target)
    return web_archive.read_archive(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL."""
    rules = f"{work_dir(spark, 'url-rules')}/rules.bin"
    url_rules.write_rules(URL_RULES, rules)
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def source_weight(number):
    """Sources weigh 1, 2, 3 and again 1, 2, 3 in their order."""
    return (number - 1) % 3 + 1


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources get their share of all words."""
    return balanced_mix.mix_sources(table(spark, folder, "documents"), work_dir(spark, "mix"), source_weight)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like those labelled good."""
    return importance_sampling.resample(table(spark, folder, "documents"), table(spark, folder, "labels"),
                                        work_dir(spark, "quality-sample"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates.group_duplicates(table(spark, folder, "documents"), work_dir(spark, "near-duplicates"),
                                            width=4, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur twice."""
    kept = repeated_passages.remove_repeats(table(spark, folder, "documents"), work_dir(spark, "repeats"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def piece_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary, decode them, and give a checksum of both."""
    model = token_records.tokenizer_file(PIECE_VOCABULARY)
    tokens = piece_tokens.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), model)
    return (piece_tokens.decode_ids(tokens.withColumn("ids_sha256", F.sha2("ids", 256)), model)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")))
