"""Corpus operators with production settings, each called as ``(spark, tables_dir)`` on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from ordertide.llm import (
    bpe,
    context_tree,
    decontamination,
    host_rules,
    license_rules,
    licenses,
    near_duplicates,
    page_differencing,
    pii,
    sharding,
    toxicity,
)
from ordertide.workspace import resolve_output_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = range(32)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(tables_dir).rstrip('/')}/{name}.parquet"
    )


def is_held_out(num_folds: int) -> Column:
    """Return a predicate for the holdout set, one of ``num_folds`` deterministic folds hashed by ``doc_id``."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> 2")


def fit_toxicity(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled ``docs``, holding out a quarter of the labels."""
    return toxicity.ToxicityModel.fit(
        docs, read_table(spark, tables_dir, "labels").where(~is_held_out(4))
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, token count, and SHA-256 digests of the ids and the decoded bytes.

    The rank file is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    token_ids = col("token_ids")
    return bpe.with_token_ids(docs, vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(bpe.pack_little_endian(token_ids, vocabulary), 256).alias("ids_sha256"),
        sha2(bpe.decoded(token_ids, vocabulary), 256).alias("decoded_sha256"),
        token_ids,
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item ids and their maximum score and overlaps."""
    docs = read_table(spark, tables_dir, "documents")
    items = read_table(spark, tables_dir, "benchmark")
    metrics = ["score", "question_overlap", "answer_overlap"]
    return decontamination.with_leaks(docs, items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS items",
        *(f"coalesce(array_max(leaks.{name}), 0) AS {name}" for name in metrics),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.8 over five-word shingles."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, tables_dir, "documents")
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return tokenize_documents(read_table(spark, tables_dir, "documents")).drop(
        "token_ids"
    )


def document_shards(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards, then read back each document's slot, shard and size in bytes."""
    sharded = sharding.with_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    written = sharding.write_shards(
        sharded, f"{resolve_output_dir(spark, out_dir)}/shards"
    )
    return written.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def host_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level rules."""
    evaluated = host_rules.evaluate_documents(
        read_table(spark, tables_dir, "documents"), col("source")
    )
    return evaluated.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_passages')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_failed",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a context tree language model trained on six sevenths of the documents."""
    return context_tree.score_documents(
        read_table(spark, tables_dir, "documents"), is_held_out(7)
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and number of matched clauses."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.with_toxicity(docs, fit_toxicity(spark, docs, tables_dir)).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.REJECTION_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        size("clauses").cast("bigint").alias("n_clauses"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's license labels. Plain phrase matches are counted and listed even when suppressed."""
    scanned = licenses.with_licenses(
        read_table(spark, tables_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        f"filter(detections, found -> found.kind = '{license_rules.PHRASE_KIND}') AS base",
        f"filter(detections, found -> found.kind = '{license_rules.PHRASE_KIND}' OR NOT found.suppressed) AS reported",
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(reported.label)), ',') AS labels",
        "coalesce(array_max(reported.confidence), 0) AS score",
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with the id of the page it was diffed against."""
    extracted = page_differencing.extract_main_text(
        read_table(spark, tables_dir, "pages")
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_id",
        "n_lines",
        "n_shared",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the four high-confidence kinds."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = tuple(
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    )
    return pii.with_pii_spans(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
