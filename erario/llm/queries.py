"""Queries that run each corpus operator on its full table with production settings.

Large outputs, such as token ids and spans, are reported as counts and digests, so that two runs or
two versions of a corpus are cheap to compare.
"""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from erario.llm import (
    bpe,
    embeddings,
    licenses,
    mixing,
    quality,
    secrets,
    simhash,
    toxicity,
    urls,
    warc,
)
from erario.llm.license_signatures import CORE_NAME
from erario.llm.tables import read_corpus
from erario.sources.files import TemporaryFolder
from erario.sources.literals import create_literal_df
from erario.sources.scratch import get_shared_folder

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, duplicate group and keep flag."""
    return embeddings.embedding_groups(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of the three core license names.

    The ``base`` columns include every core name match, even those suppressed by a longer detection.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    core_matches = F.filter(
        "detections", lambda detection: detection["evidence"] == CORE_NAME
    )
    scanned = licenses.scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned.withColumn("core", core_matches).select(
        "doc_id",
        "n_words",
        size("core").cast("long").alias("n_base"),
        array_min("core.start").cast("long").alias("first_word"),
        array_max("core.start").cast("long").alias("last_word"),
        format_labels(col("core.label")).alias("base_labels"),
        format_labels(concat("core.label", "licenses.label")).alias("labels"),
        "score",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its document count."""
    return mixing.mix_sources(read_corpus(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results.

    ``base_failed`` flags documents that are too short or repetitive.
    """
    evaluated = quality.apply_quality_rules(read_corpus(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_passages"])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def default_tokenizer_path() -> str:
    """Return the production vocabulary path, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir, "documents")
    encoded = bpe.encode_documents(
        docs, tokenizer_path or default_tokenizer_path(), decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, holding a third of ids out of training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_tagger(docs, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of generic ones.

    Generic spans cover the whole match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in generic_kinds) for rule in secrets.RULES
    ]
    return secrets.scan_secrets(
        read_corpus(spark, data_dir, "documents"), rules
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the verified records.

    If ``folder`` is omitted, use a temporary folder that is removed when the application ends.
    """
    folder = folder or TemporaryFolder(get_shared_folder(spark), "warc").location.path
    archives = warc.write_warc(read_corpus(spark, data_dir, "pages"), folder)
    records = warc.read_warc(archives, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching URL rule and allow/block verdict."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    evaluated = urls.filter_urls(read_corpus(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 2."""
    groups = simhash.simhash_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
