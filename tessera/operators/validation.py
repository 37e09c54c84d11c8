"""Data-quality checks on the relevance inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ascii_fields


def documents_missing_side(doc_categories: DataFrame, vector_lines: DataFrame) -> DataFrame:
    """``(doc_id, side)`` for documents with categories but no vector, or the reverse.

    A vector line holding only its document id still counts as a vector.
    Both id sets are tagged and grouped in a single shuffle.
    """
    cat_ids = doc_categories.select("doc_id", F.lit(1).alias("_cat"), F.lit(0).alias("_vec"))
    fields = ascii_fields(F.col("line"))
    vec_ids = vector_lines.where(F.size(fields) >= 1).select(
        fields[0].alias("doc_id"), F.lit(0).alias("_cat"), F.lit(1).alias("_vec")
    )
    flags = cat_ids.unionByName(vec_ids).groupBy("doc_id").agg(F.max("_cat").alias("c"), F.max("_vec").alias("v"))
    return flags.where(F.col("c") != F.col("v")).select(
        "doc_id", F.when(F.col("c") == 1, F.lit("no_vector")).otherwise(F.lit("no_category")).alias("side")
    )


def unknown_vector_terms(doc_terms: DataFrame, term_stems: DataFrame) -> DataFrame:
    """``(term_id, n_entries, n_docs)`` for vector terms the dictionary lacks."""
    per_doc = doc_terms.groupBy("term_id", "doc_id").agg(F.count(F.lit(1)).alias("_n"))
    per_term = per_doc.groupBy("term_id").agg(
        F.sum("_n").cast("long").alias("n_entries"), F.count(F.lit(1)).alias("n_docs")
    )
    return per_term.join(term_stems.select("term_id"), "term_id", "left_anti")


def repeated_document_vectors(vector_lines: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, files, identical)`` for documents on two or more vector lines.

    Lines are compared by their field sequence, so spacing differences do not
    matter; ``identical`` holds when all lines of the document agree.
    """
    fields = ascii_fields(F.col("line"))
    lines = vector_lines.where(F.size(fields) >= 1).select(
        fields[0].alias("doc_id"), "file", F.concat_ws(" ", fields).alias("_norm")
    )
    grouped = lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_set("file")).alias("files"),
        (F.min("_norm") == F.max("_norm")).alias("identical"),
    )
    return grouped.where(F.col("n_lines") >= 2)


def dictionary_conflicts(term_stems: DataFrame) -> DataFrame:
    """``(kind, value, n_rows, alternatives)``: repeated term ids and stems shared by ids."""
    by_term = (
        term_stems.groupBy("term_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("stem")).alias("alternatives"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit("term_id").alias("kind"), F.col("term_id").alias("value"), "n_rows", "alternatives")
    )
    by_stem = (
        term_stems.groupBy("stem")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("term_id")).alias("alternatives"))
        .where(F.size("alternatives") >= 2)
        .select(F.lit("stem").alias("kind"), F.col("stem").alias("value"), "n_rows", "alternatives")
    )
    return by_term.unionByName(by_stem)
