"""Queries that run each operator with production settings on full tables in a folder of ``<table>.parquet``."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremarts.llm.decontamination import find_leaks
from hiremarts.llm.exact_dedup import exact_duplicates
from hiremarts.llm.extraction import extract_main_text, train_block_labeller
from hiremarts.llm.language_id import identify_language, train_language_models
from hiremarts.llm.lz_dedup import remove_repeated_words
from hiremarts.llm.packing import pack
from hiremarts.llm.page_outcomes import page_outcomes
from hiremarts.llm.simhash import near_duplicates
from hiremarts.llm.suffix_dedup import remove_repeated_bytes
from hiremarts.llm.url_reputation import Rule, classify_urls
from hiremarts.llm.warc import read_archives, resolve_revisits, write_archives
from hiremarts.storage import StoragePath, create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(str(StoragePath(spark, folder) / f"{name}.parquet"))


def tokenizer_file(tokenizer_folder: str | None = None) -> Path:
    """Return the production tokenizer path. The folder defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := tokenizer_folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Path(folder, TOKENIZER_FILE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, read them back, and return each page's record metadata."""
    archive_path = str(create_scratch_folder(spark, "archives") / "pages")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    records = resolve_revisits(read_archives(spark, archive_path), with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove later occurrences of 20-word spans; return per-document word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, folder, "documents"))
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its best match."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on a sample of the pages."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, train_block_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document piece."""
    return pack(
        read_table(spark, folder, "documents"), tokenizer_file(tokenizer_folder)
    ).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation derived from labelled pages."""
    pages, docs, labels = (
        read_table(spark, folder, name) for name in ("pages", "documents", "labels")
    )
    return classify_urls(pages, page_outcomes(pages, docs, labels), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language. About 20% are ``held_out`` from training so that accuracy can be measured."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    languages = identify_language(docs, train_language_models(docs.filter(~held_out)))
    return languages.select(
        "doc_id", held_out.alias("held_out"), *languages.columns[1:]
    )
