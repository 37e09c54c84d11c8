"""Readers for the three relevance inputs straight from text files, folders or globs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import parse
from tessera.sources.lines import read_lines


def read_doc_categories(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Category assignment files as ``(file, line_no, doc_id, category)``."""
    return parse.parse_topic_lines(read_lines(spark, path))


def read_doc_terms(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Term vector files as one row per entry ``(file, line_no, entry_no, doc_id, term_id, weight)``."""
    return parse.parse_vector_lines(read_lines(spark, path))


def read_term_stems(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Dictionary files as ``(file, line_no, term_id, stem)``."""
    return parse.parse_stem_lines(read_lines(spark, path))
