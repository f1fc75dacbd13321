"""Schemas and reader for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from rotaledger.sources.tables import Source, as_source

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a full table with its declared schema from a Parquet directory or another source."""
    return as_source(source).read(spark, name, SCHEMAS[name])
