"""Pipeline that converts raw documents into shuffled token ids for training.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. Every
stage except the last returns only the columns of the ``documents`` table. All stages accept an
empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from erario.llm.bpe import encode_documents
from erario.llm.mixing import mix_sources
from erario.llm.quality import apply_quality_rules
from erario.llm.queries import default_tokenizer_path
from erario.llm.secrets import redact, scan_secrets
from erario.llm.simhash import drop_near_duplicates
from erario.llm.tables import DOCUMENT_COLUMNS, read_corpus
from erario.sources.scratch import materialize


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule. Null and empty texts count as too short."""
    checked_df = apply_quality_rules(docs.select(*DOCUMENT_COLUMNS))
    return checked_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Rows with no secrets or null text are unchanged."""
    has_secrets = size("secrets") > 0
    return (
        scan_secrets(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("text", redact(col("text"), col("secrets")))
        .withColumn(
            "n_chars", when(has_secrets, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one epoch, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids and a hash of the decoded text per row. Null text has no tokens."""
    encoded_df = encode_documents(
        docs.select(*DOCUMENT_COLUMNS), default_tokenizer_path(), decode=True
    )
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", digest
    )


STAGES = [
    ("quality_rules", keep_good_prose),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_and_shuffle),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    only reruns that executor's tasks in the current stage.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
