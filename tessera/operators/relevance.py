"""Term/category relevance by the Jaccard index of document sets.

Two counting modes:

* **Row counts** (the classic job): ``n_term`` counts vector entries,
  ``n_category`` counts assignment rows and ``n_both`` counts pairs of a
  vector entry and an assignment row with the same document.  Nothing is
  deduplicated, so repeats multiply and the "index" may exceed 1 or turn
  negative; a zero union gives 0.0.
* **Sets**: every input is first reduced to distinct pairs, giving the true
  Jaccard index in (0, 1].

Plan shape: the term/category pairs come from one join on ``doc_id`` whose
output feeds a partial aggregate in the same stage, so the fan-out
(terms x categories per document) is combined map-side and never shuffled
or cached.  Set sizes are counted before that join, so documents lacking a
vector or a category still count on the other side; the per-term sizes and
the join read one shared exchange of the entries, so the vector input is
scanned once.  The per-category and
per-term count tables are joined last; adaptive execution broadcasts them
when their measured size is small and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.metrics import jaccard, union_size
from tessera.operators.ranking import top_k_per_group


def docs_per_category(doc_categories: DataFrame) -> DataFrame:
    """``(category, n_category)``: assignment rows per category text."""
    return doc_categories.groupBy("category").agg(F.count(F.lit(1)).alias("n_category"))


def docs_per_term(doc_terms: DataFrame) -> DataFrame:
    """``(term_id, n_term)``: vector entries per term id, whatever the weight."""
    return doc_terms.groupBy("term_id").agg(F.count(F.lit(1)).alias("n_term"))


def term_category_overlap(doc_terms: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """``(term_id, category, n_both)``: matching (entry, assignment) combinations."""
    pairs = doc_terms.select("doc_id", "term_id").join(
        doc_categories.select("doc_id", "category"), "doc_id", "inner"
    )
    return pairs.groupBy("term_id", "category").agg(F.count(F.lit(1)).alias("n_both"))


def by_document(rows: DataFrame, column: str) -> DataFrame:
    """``(doc_id, column)`` hash-partitioned by document.

    Removing repeats, joins on the document and counts can all start from this
    one exchange, so the input is scanned and parsed once.
    """
    # Parsed rows always carry a document id; stating it keeps all uses
    # identical (a join would otherwise add the filter to one of them only).
    return rows.select("doc_id", column).where(F.col("doc_id").isNotNull()).repartition("doc_id")


def relevance_counts(entries: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """``(term_id, category, n_both, n_term, n_category)`` of ``entries`` that come from :func:`by_document`."""
    return (
        term_category_overlap(entries, doc_categories)
        .join(docs_per_term(entries), "term_id", "inner")
        .join(docs_per_category(doc_categories), "category", "inner")
    )


def score(counts: DataFrame, left: str, right: str) -> DataFrame:
    """Add ``jaccard`` from ``n_both`` and the two set sizes named ``left``/``right``."""
    return counts.withColumn(
        "jaccard", jaccard(F.col("n_both"), union_size(F.col(left), F.col(right), F.col("n_both")))
    )


def term_category_relevance(
    doc_terms: DataFrame, doc_categories: DataFrame, term_stems: DataFrame
) -> DataFrame:
    """``(category, stem, jaccard)`` for every co-occurring term and category.

    One row per (term, category) pair and dictionary row of the term; terms
    missing from the dictionary are dropped and repeated dictionary rows
    repeat the result.
    """
    scored = score(relevance_counts(by_document(doc_terms, "term_id"), doc_categories), "n_term", "n_category")
    return scored.join(term_stems.select("term_id", "stem"), "term_id", "inner").select(
        "category", "stem", "jaccard"
    )


def distinct_relevance(
    doc_terms: DataFrame, doc_categories: DataFrame, term_stems: DataFrame
) -> DataFrame:
    """``(category, term_id, stem, n_both, jaccard)`` over distinct pairs (true sets)."""
    terms = by_document(doc_terms, "term_id").distinct()
    cats = by_document(doc_categories, "category").distinct()
    stems = term_stems.select("term_id", "stem").distinct()
    scored = score(relevance_counts(terms, cats), "n_term", "n_category")
    return scored.join(stems, "term_id", "inner").select("category", "term_id", "stem", "n_both", "jaccard")


def stem_category_relevance(
    doc_terms: DataFrame, doc_categories: DataFrame, term_stems: DataFrame
) -> DataFrame:
    """``(category, stem, n_stem, n_category, n_both, jaccard)`` with stems as sets of documents.

    A document belongs to DOC(s) when one of its terms has stem ``s`` in the
    dictionary; term ids sharing a stem are merged.
    """
    stems = term_stems.select("term_id", "stem").distinct()
    stemmed = doc_terms.select("doc_id", "term_id").join(stems, "term_id", "inner")
    doc_stems = by_document(stemmed.select("doc_id", F.col("stem").alias("term_id")), "term_id").distinct()
    cats = by_document(doc_categories, "category").distinct()
    scored = score(relevance_counts(doc_stems, cats), "n_term", "n_category")
    return scored.select(
        "category",
        F.col("term_id").alias("stem"),
        F.col("n_term").alias("n_stem"),
        "n_category",
        "n_both",
        "jaccard",
    )


def suggest_missing_categories(doc_terms: DataFrame, doc_categories: DataFrame, k: int = 3) -> DataFrame:
    """``(doc_id, rank, category, score)``: up to ``k`` categories for each document with terms but no category.

    A category's score is the mean set-based relevance of the document's
    distinct terms to it, rounded to 9 decimals; equal scores rank by name.
    """
    terms = by_document(doc_terms, "term_id").distinct()
    cats = by_document(doc_categories, "category").distinct()
    relevance = score(relevance_counts(terms, cats), "n_term", "n_category").select("term_id", "category", "jaccard")
    unlabelled = terms.join(cats, "doc_id", "left_anti")
    sizes = unlabelled.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_terms"))
    sums = unlabelled.join(relevance, "term_id").groupBy("doc_id", "category").agg(F.sum("jaccard").alias("total"))
    scored = sums.join(sizes, "doc_id").select("doc_id", "category", F.round(F.col("total") / F.col("n_terms"), 9).alias("score"))
    # a document's candidates are at most the categories, so one task can rank them
    best = top_k_per_group(scored.where("score > 0"), ["doc_id"], [F.desc("score"), F.asc("category")], k, spread=1)
    return best.select("doc_id", "rank", "category", "score")


def category_pair_overlap(doc_categories: DataFrame) -> DataFrame:
    """``(category_a, category_b, n_a, n_b, n_both, jaccard)`` for co-occurring categories.

    Pairs are formed inside each document's own (distinct) category list,
    whose length is bounded by the category vocabulary, not by the corpus.
    """
    cats = doc_categories.select("doc_id", "category").distinct()
    sizes = cats.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    a = cats.select("doc_id", F.col("category").alias("category_a"))
    b = cats.select("doc_id", F.col("category").alias("category_b"))
    both = (
        a.join(b, "doc_id")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    out = both.join(
        sizes.select(F.col("category").alias("category_a"), F.col("n").alias("n_a")), "category_a"
    ).join(sizes.select(F.col("category").alias("category_b"), F.col("n").alias("n_b")), "category_b")
    return score(out, "n_a", "n_b").select("category_a", "category_b", "n_a", "n_b", "n_both", "jaccard")
