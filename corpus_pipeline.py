"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination, PII redaction and BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
preserve their input columns, including extra ones. Null or blank text passes every filter and yields no
tokens. The second stage deduplicates rows that contain words. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ordertide.llm import decontamination, near_duplicates, pii, plans, toxicity
from ordertide.session import build_session
from ordertide.workspace import DirectoryWriter, resolve_output_dir, staging_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the clause grammar on the labels and drop the documents it classifies as toxic."""
    return toxicity.drop_toxic(docs, plans.fit_toxicity(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark test item."""
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return pii.redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and their decoded bytes."""
    # Cap the plan string: the vocabulary is inlined as a literal, and Spark retains every executed plan's text.
    spark.conf.set("spark.sql.maxPlanStringLength", "128k")
    return plans.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    If ``out_dir`` is set, stage outputs persist there and a rerun resumes after the last completed stage.
    """
    writer = DirectoryWriter(spark, resolve_output_dir(spark, out_dir))
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        if not writer.find(name):
            with staging_scope(spark):
                writer.write(
                    name, stage_fn(spark, docs, sf_dir).write.format("parquet")
                )
        docs = spark.read.parquet(writer.find(name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "tables_dir", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out_dir", help="the folder for each stage's result")
    args = parser.parse_args()
    run(build_session("ordertide-corpus"), args.tables_dir, args.out_dir)


if __name__ == "__main__":
    main()
