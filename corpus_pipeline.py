"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last are
filters: they return the retained rows unchanged and preserve every column, regardless of its name. Every stage drops
rows with a null ``doc_id``, deduplicates on ``doc_id`` by keeping the greatest text, processes long texts without
truncation, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hiremarts.llm.decontamination import find_leaks
from hiremarts.llm.exact_dedup import exact_duplicates
from hiremarts.llm.language_id import filter_known_languages, train_language_models
from hiremarts.llm.packing import pack, assemble_sequences
from hiremarts.llm.queries import read_table, tokenizer_file
from hiremarts.llm.simhash import near_duplicates
from hiremarts.llm.tables import deduplicate_by_id, written
from hiremarts.operators.key_sets import KeySet
from hiremarts.session import build_session


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the ``lang`` labels and drop texts that match none, are null or have no letters.

    Classification uses only the text, so a null ``lang`` excludes a document from training only.
    """
    return filter_known_languages(
        deduplicate_by_id(docs, "doc_id", "text"), train_language_models(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return _exclude_docs(docs, exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash near-duplicates. Null and blank texts form one cluster."""
    return _exclude_docs(
        docs,
        near_duplicates(docs, shingle_words=3, max_distance=2).filter(
            "doc_id != component_id"
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return _exclude_docs(
        docs,
        find_leaks(docs, read_table(spark, sf_dir, "benchmark")).filter("contaminated"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 2048-token sequences, with token ids. Null or empty text yields only the EOS token."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return KeySet(excluded_docs.select("doc_id")).exclude(
        deduplicate_by_id(docs, "doc_id", "text"), "doc_id"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the padded sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.source)).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
