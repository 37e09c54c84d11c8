"""Recurring themes of a document collection, found from the documents' terms alone.

A document is the set of its terms, each weighted by how rare it is, scaled to
unit length.  Principal components reduce it to the few directions in which
documents differ most, and k-means (both Spark MLlib) groups documents that
point the same way.  Terms are first hashed to a fixed number of dimensions, so
what reaches the driver does not grow with the vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, PCA, HashingTF, Normalizer, StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group
from tessera.sources.checkpoints import materialize

DIMENSIONS = 1 << 10
COMPONENTS = 16


def document_themes(doc_terms: DataFrame, n_themes: int = 20, seed: int = 7) -> DataFrame:
    """``(doc_id, theme)`` for every document with a term; themes are numbered from 0 in no particular order."""
    docs = materialize(doc_terms.groupBy("doc_id").agg(F.collect_set("term_id").alias("terms")))
    if docs.limit(2).count() < 2:
        return docs.select("doc_id", F.lit(0).alias("theme"))
    # the solver for blocks of rows fails where there are fewer different documents than themes
    steps = [
        HashingTF(numFeatures=DIMENSIONS, binary=True, inputCol="terms", outputCol="present"),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="scaled"),
        PCA(k=COMPONENTS, inputCol="scaled", outputCol="reduced"),
        StandardScaler(withMean=True, withStd=False, inputCol="reduced", outputCol="centred"),
        Normalizer(inputCol="centred", outputCol="direction"),
        KMeans(k=n_themes, seed=seed, solver="row", featuresCol="direction", predictionCol="theme"),
    ]
    return Pipeline(stages=steps).fit(docs).transform(docs).select("doc_id", "theme")


def theme_terms(themes: DataFrame, doc_terms: DataFrame, term_stems: DataFrame, k: int = 10) -> DataFrame:
    """``(theme, rank, term_id, stem, n_docs)``: the terms that set each theme apart.

    A term ranks by its share of the theme's documents times the logarithm of
    how much larger that is than its share of all documents.  ``stem`` is the
    alphabetically first one of the dictionary, null where the term is missing.
    """
    in_theme = doc_terms.select("doc_id", "term_id").distinct().join(themes, "doc_id")
    found = in_theme.groupBy("theme", "term_id").agg(F.count(F.lit(1)).alias("n_docs"))
    everywhere = found.groupBy("term_id").agg(F.sum("n_docs").alias("n_all"))
    sizes = themes.groupBy("theme").agg(F.count(F.lit(1)).alias("size"))
    total = themes.select(F.count(F.lit(1))).scalar()
    share = F.col("n_docs") / F.col("size")
    scored = (
        found.join(everywhere, "term_id")
        .join(sizes, "theme")
        .select("theme", "term_id", "n_docs", (share * F.log(share * total / F.col("n_all"))).alias("score"))
    )
    best = top_k_per_group(scored, ["theme"], [F.desc("score"), F.asc("term_id")], k, spread_cols=["term_id"])
    stems = term_stems.groupBy("term_id").agg(F.min("stem").alias("stem"))
    return best.join(stems, "term_id", "left").select("theme", F.col("rank").cast("int").alias("rank"), "term_id", "stem", "n_docs")
