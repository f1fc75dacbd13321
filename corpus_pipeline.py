"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the table directory. All but
the last return the `documents` schema. Every stage processes text without truncation, drops extra
columns regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from rotaledger.llm import bpe, decontamination, language, secret_scan, simhash
from rotaledger.llm.tables import SCHEMAS, read_table
from rotaledger.sources.folders import materialize
from rotaledger.sources.schemas import select_and_cast


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents the language classifier rejects, including null text or text without letters.

    The classifier is trained on the labelled documents, and its prediction fills in a null `lang`.
    Null ids and sources do not affect filtering. Duplicate rows are all kept or all dropped.
    """
    classified_df = language.identify_language(
        docs, language.train_language_model(docs)
    )
    accepted_df = classified_df.filter("NOT rejected")
    return _create_documents_df(
        accepted_df.withColumn("lang", coalesce("lang", "lang_pred"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster linked by a SimHash Hamming distance <= 2.

    Null and empty texts form one cluster. Null ids sort last, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(
        _create_documents_df(docs), shingle_words=3, max_distance=2
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters.

    Null and empty texts are kept, and null ids do not affect filtering. Duplicate rows are all
    kept or all dropped.
    """
    flagged_df = decontamination.find_leaks(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _create_documents_df(flagged_df.filter("NOT contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for modified text, keeping all documents.

    Nulls and empty texts are unchanged. Duplicate rows are redacted identically.
    """
    scanned_df = secret_scan.scan_secrets(docs, secret_scan.train_secret_tagger(docs))
    n_chars = when(size("secrets") > 0, length("redacted_text")).otherwise(
        col("n_chars")
    )
    return _create_documents_df(
        scanned_df.withColumns({"text": col("redacted_text"), "n_chars": n_chars})
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE, adding `token_ids` and `n_tokens`.

    Null and empty texts produce no tokens. All rows are kept, including duplicates.
    """
    encoded_df = bpe.encode(_create_documents_df(docs), bpe.load_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _create_documents_df(df: DataFrame) -> DataFrame:
    return select_and_cast(df, SCHEMAS["documents"])
