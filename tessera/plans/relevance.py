"""Relevance queries over a folder of line tables.

Each function takes a Spark session and the folder holding the
``topic_lines``, ``vector_lines`` and ``stem_lines`` tables (one Parquet
table each, ``(file, line_no, line)``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import categories, classifier, parse, relevance, themes, validation
from tessera.operators.ranking import top_k_per_group
from tessera.sources.checkpoints import new_folder
from tessera.sources.tables import read_table


def _topics(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_topic_lines(read_table(spark, folder, "topic_lines"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_vector_lines(read_table(spark, folder, "vector_lines"))


def _stems(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_stem_lines(read_table(spark, folder, "stem_lines"))


def parse_topic_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Category assignment lines as ``(file, line_no, doc_id, category)``."""
    return _topics(spark, folder)


def parse_vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Term vector lines as one row per entry with its weight."""
    return _vectors(spark, folder)


def parse_stem_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary lines as ``(file, line_no, term_id, stem)``."""
    return _stems(spark, folder)


def malformed_relevance_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Input lines of the three sources that give no usable row, with the reason."""
    return parse.malformed_lines(
        read_table(spark, folder, "topic_lines"),
        read_table(spark, folder, "vector_lines"),
        read_table(spark, folder, "stem_lines"),
    )


def docs_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Assignment rows per category."""
    return relevance.docs_per_category(_topics(spark, folder))


def docs_per_term(spark: SparkSession, folder: str) -> DataFrame:
    """Vector entries per term id (document frequency by rows)."""
    return relevance.docs_per_term(_vectors(spark, folder))


def term_category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Matching (entry, assignment) combinations per term and category."""
    return relevance.term_category_overlap(_vectors(spark, folder), _topics(spark, folder))


def term_category_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """``(category, stem, jaccard)`` with row-count semantics, as the classic job scores it."""
    return relevance.term_category_relevance(_vectors(spark, folder), _topics(spark, folder), _stems(spark, folder))


def distinct_term_category_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """True set-based Jaccard index of terms and categories."""
    return relevance.distinct_relevance(_vectors(spark, folder), _topics(spark, folder), _stems(spark, folder))


def stem_category_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Set-based Jaccard index of stems (merged term ids) and categories."""
    return relevance.stem_category_relevance(_vectors(spark, folder), _topics(spark, folder), _stems(spark, folder))


def top_stems_per_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most relevant terms of each category by set-based Jaccard index."""
    scored = distinct_term_category_relevance(spark, folder)
    ranked = top_k_per_group(
        scored,
        ["category"],
        [F.desc("jaccard"), F.asc("stem"), F.asc("term_id")],
        k,
        spread_cols=["term_id", "stem"],
    )
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "term_id", "stem", "jaccard")


def suggest_missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The three likeliest categories of every document that has terms but no category."""
    return relevance.suggest_missing_categories(_vectors(spark, folder), _topics(spark, folder))


def category_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard index of every pair of categories sharing a document."""
    return relevance.category_pair_overlap(_topics(spark, folder))


def documents_missing_side(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with categories but no vector, or a vector but no category."""
    return validation.documents_missing_side(_topics(spark, folder), read_table(spark, folder, "vector_lines"))


def unknown_vector_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Vector term ids absent from the dictionary, with entry and document counts."""
    return validation.unknown_vector_terms(_vectors(spark, folder), _stems(spark, folder))


def repeated_document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose vector appears on more than one line."""
    return validation.repeated_document_vectors(read_table(spark, folder, "vector_lines"))


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Term ids defined more than once and stems shared by several term ids."""
    return validation.dictionary_conflicts(_stems(spark, folder))


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Categories predicted for held-out documents (ids divisible by 5) from their term vectors."""
    return classifier.category_classifier(_vectors(spark, folder), _topics(spark, folder))


def document_themes(spark: SparkSession, folder: str) -> DataFrame:
    """One of 20 themes for every document, found without looking at categories.

    The result is read from ``documents`` in a new folder of the shared folder;
    ``terms`` beside it holds the ten terms that mark each theme, with stems.
    """
    vectors, out = _vectors(spark, folder), new_folder(spark, "document-themes")
    themes.document_themes(vectors).write.parquet(f"{out}/documents")
    found = spark.read.parquet(f"{out}/documents")
    themes.theme_terms(found, vectors, _stems(spark, folder)).write.parquet(f"{out}/terms")
    return found


def category_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Categories that a document very likely has too, given those it has."""
    return categories.category_rules(_topics(spark, folder))


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """The joins that nest categories in ever larger groups, the most strongly overlapping first."""
    return categories.category_hierarchy(category_pair_overlap(spark, folder))
