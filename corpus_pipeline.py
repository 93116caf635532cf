"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, pseudonymize and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
returns documents with all input columns preserved. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from faremart.llm.corpus import read_corpus, deduplicate_full_rows
from faremart.llm.decontamination import drop_leaks
from faremart.llm.jaccard import JaccardJoin
from faremart.llm.pseudonyms import pseudonymize
from faremart.llm.queries import (
    QUALITY_THRESHOLD,
    encode_with_digests,
    fit_quality_classifier,
    get_pseudonym_key,
)
from faremart.operators.joins import join_summary
from faremart.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with the dataset's quality classifier. Only the text is scored, and null is treated as empty."""
    return docs.filter(
        fit_quality_classifier(spark, sf_dir).score() >= QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster of exact and near duplicates. Texts without words never match.

    Rows with a null ID are dropped. Among rows that share an ID, the one whose text sorts last is kept.
    """
    docs = deduplicate_full_rows(docs)
    duplicate_ids = (
        JaccardJoin(docs).components().filter("doc_id != component_id").select("doc_id")
    )
    return join_summary(docs, duplicate_ids, ["doc_id"], "left_anti")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the dataset's benchmark. All others are kept, regardless of ID."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize each text with the session's key and recompute ``n_chars``. Preserves all rows and null texts."""
    return pseudonymize(docs, get_pseudonym_key(spark)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs for each document ID, with digests of the tokens and of the decoded text.

    For duplicate IDs, the text that sorts last is used. Null text yields no tokens. Rows with a null ID are dropped.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet before the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
