"""Jobs that run each corpus operator on a data directory, with settings suited to a production corpus."""

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sha2

from faremart.errors import BadParameter
from faremart.llm.corpus import read_corpus
from faremart.llm.decontamination import find_leaks
from faremart.llm.extraction import extract_text
from faremart.llm.jaccard import JaccardJoin
from faremart.llm.neighbours import find_nearest_neighbours
from faremart.llm.pseudonyms import pseudonymize
from faremart.llm.quality import QualityClassifier
from faremart.llm.revisits import resolve_revisits
from faremart.llm.sharding import write_shards
from faremart.llm.substrings import deduplicate_substrings
from faremart.llm.tokenizing import CorpusTokenizer
from faremart.llm.warc import parse_records, read_records
from faremart.operators.joins import join_summary
from faremart.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.7

# Spark redacts config values whose name contains "secret". The demo key is public and provides no protection.
PSEUDONYM_KEY_CONF = "spark.faremart.pseudonym.secret"
DEMO_KEY = "trial key"

_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"
_SHARDS = [f"shard-{shard_index:02}" for shard_index in range(64)]


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, falling back to the demo key."""
    return spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on ``data_dir``, holding out a quarter of the labels for evaluation."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(
        f"NOT {_HOLDOUT_FILTER}"
    )
    return QualityClassifier(read_corpus(spark, data_dir, "documents"), train_labels)


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the texts and add SHA-256 digests of the token ids and decoded text so consumers can verify them.

    Loads ``byte_bpe_50k.json`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise BadParameter(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    tokenizer = CorpusTokenizer(
        docs.sparkSession, os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    )
    return tokenizer.encode(docs, digests=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "reused_bytes",
        "token_ids",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents at a Jaccard similarity of 0.8 over five-word shingles."""
    return JaccardJoin(read_corpus(spark, data_dir, "documents")).components()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage of 20 or more words, and hash the rest."""
    deduplicated = deduplicate_substrings(read_corpus(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and flag the documents that contained any."""
    docs = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "text AS original"
    )
    return pseudonymize(docs, get_pseudonym_key(spark)).selectExpr(
        "doc_id", "text", "NOT text <=> original AS has_pii"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(read_corpus(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum word-level edit distance."""
    docs = read_corpus(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    leaks = leaks.agg(
        expr("sort_array(collect_set(item_id)) AS item_ids"),
        F.min("edits").alias("least_edits"),
    )
    return join_summary(docs.select("doc_id"), leaks, ["doc_id"], "left").selectExpr(
        "doc_id",
        "least_edits IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "least_edits",
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the not-modified revisits in a WARC directory. Corrupt files are logged and do not fail the job."""
    corruption_observation = Observation()
    records = read_records(spark, data_dir, report_damage=True).observe(
        corruption_observation, collect_set("problem").alias("all")
    )
    revisits = resolve_revisits(parse_records(records))
    for error in sorted(corruption_observation.get["all"]):
        log.error(error)
    return revisits


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_text(read_corpus(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards, then read back each document's shard, slot and size in bytes."""
    sharded_docs = write_shards(
        read_corpus(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark)}/shards",
        _SHARDS,
    )
    return sharded_docs.selectExpr(
        "doc_id", "shard", "slot", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = fit_quality_classifier(spark, data_dir).score().alias("score")
    scored = read_corpus(spark, data_dir, "documents").select(
        "doc_id", expr(_HOLDOUT_FILTER).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )
