"""Predefined queries that each apply one corpus operator to a directory of tables.

Queries that write files read them back to build their result. Files are written to ``output``, or
by default to a temporary directory that lasts for the lifetime of the Spark application.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from logweir.llm import (
    bpe,
    decontamination,
    fingerprints,
    jaccard_join,
    language,
    token_files,
    warc,
)
from logweir.llm.quality import QualityModel, fit_quality_model, score_quality
from logweir.llm.tables import ensure_parallelism, read_corpus_table
from logweir.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from logweir.llm.training import assign_fold
from logweir.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_site_rules
from logweir.sources.folders import new_temp_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
# Crawl policy rules as (verdict, host, path prefix).
SITES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit the toxicity lexicon on the training split of the labelled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_lexicon(docs, _read_training_labels(spark, data_dir, "toxic"))


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the training split of the labelled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write token files and return each document's token offset, token count and checksum."""
    output_dir = output or new_temp_path(spark)
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer_file, END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", _n_tokens("token_ids"), crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of documents for evaluation."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), build_toxicity_lexicon(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_label_held_out(), "score", "predicted", "n_hits"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of documents for evaluation."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), build_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_label_held_out(), "score", "predicted", "advantage"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return jaccard_join.near_duplicates(_read_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint for use with `fingerprints.fingerprint_similarity`."""
    docs = _read_documents(spark, data_dir)
    fingerprint_col = fingerprints.fingerprint(
        "text", fingerprints.compute_rarity_ranks(docs)
    )
    return docs.select("doc_id", fingerprint_col.alias("fingerprint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    report_df = decontamination.build_contamination_report(
        _read_documents(spark, data_dir), benchmark_df
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page. Pages that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_site_rules(SITES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return digests of the ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.with_round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        _n_tokens("packed_ids"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out 20% of documents for evaluation."""
    is_held_out = (assign_fold("doc_id", 5) == 0).alias("held_out")
    model = language.fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = language.identify_languages(
        _read_documents(spark, data_dir), model
    )
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "rejected"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive and return the metadata of the records read back."""
    output_dir = output or new_temp_path(spark)
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records_df = warc.read_archive(spark, output_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _n_tokens(packed_ids_col: str) -> Column:
    return (length(packed_ids_col) / 4).cast("bigint").alias("n_tokens")


def _is_label_held_out() -> Column:
    return (assign_fold("doc_id", 4) == 2).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_label_held_out())
    return labels.select("doc_id", col(column).alias("label"))
