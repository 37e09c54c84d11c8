"""Category classification of documents from their term vectors.

One-vs-rest multinomial Naive Bayes, written as joins and aggregates.  For
category ``c`` the log-odds of a document ``d`` with term weights ``w(d,t)``
are

    log P(c)/P(not c) + sum_t w(d,t) * [log P(t|c) - log P(t|not c)]

with additive smoothing ``alpha``.  For a term never seen with ``c`` the
bracket depends on ``t`` only through the term's overall weight, so the sum
splits into a per-document part, a per-category part and a correction over
the terms the document shares with ``c``.  Only those shared
(term, category) pairs are ever joined: candidates are the categories that
share a term with the document, and the fan-out is bounded per term by the
number of categories, as in the relevance job.  A category is predicted
when its posterior ``sigmoid(log-odds)`` is at least 0.5 or when it is among
the document's ``m`` best candidates, ``m`` being the mean number of
categories per training document (documents usually carry several).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.checkpoints import store

ALPHA = 0.01
BLOCK_DOCUMENTS = 4096


def first_vectors(doc_terms: DataFrame) -> DataFrame:
    """``(doc_id, term_id, w)`` from the first vector line of each document (by file, then line)."""
    line_key = F.struct("file", "line_no")
    return (
        doc_terms.withColumn("_first", F.min(line_key).over(Window.partitionBy("doc_id")))
        .where(line_key == F.col("_first"))
        .groupBy("doc_id", "term_id")
        .agg(F.sum(F.coalesce(F.col("weight"), F.lit(0.0))).alias("w"))
    )


def held_out(doc_id: Column) -> Column:
    """Documents whose id, read as an integer, is divisible by 5 are held out."""
    n = F.regexp_extract(doc_id, r"^[0-9]+$", 0)
    return F.coalesce(F.nullif(n, F.lit("")).try_cast("decimal(38,0)") % 5 == 0, F.lit(False))


def labelled_documents(doc_terms: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """``(doc_id, terms, categories)``: one row per document with both, ``terms`` being an array of ``(term_id, w)``."""
    terms = first_vectors(doc_terms).groupBy("doc_id").agg(F.collect_list(F.struct("term_id", "w")).alias("terms"))
    return terms.join(doc_categories.groupBy("doc_id").agg(F.collect_set("category").alias("categories")), "doc_id")


def train_naive_bayes(documents: DataFrame, alpha: float = ALPHA) -> dict:
    """Model tables from training documents ``(doc_id, terms, categories)``.

    ``terms`` holds for every term what one unit of its weight adds to the
    log-odds of each category it was seen with, and under the null category
    what it adds to those of all categories.
    """
    with_all = F.concat("categories", F.array(F.lit(None).cast("string")))
    sums = store(
        documents.select(F.explode(with_all).alias("category"), "terms")
        .select("category", F.inline("terms"))
        .groupBy("term_id", "category")
        .agg(F.sum("w").alias("n_tc")),
        "term-sums",
    )
    n_docs, n_labels = documents.agg(F.count(F.lit(1)), F.sum(F.size("categories"))).first()
    vocab, n_total = sums.where("category IS NULL").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_tc"), F.lit(0.0))).first()
    a = F.lit(alpha)
    av = a * vocab
    docs_per_cat = documents.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("d_c"))
    weight_per_cat = sums.where("category IS NOT NULL").groupBy("category").agg(F.sum("n_tc").alias("n_c"))
    cats = docs_per_cat.join(weight_per_cat, "category").select(
        "category",
        (F.log(F.col("d_c")) - F.log(n_docs - F.col("d_c") + F.lit(1e-9))).alias("prior"),
        (F.log(n_total - F.col("n_c") + av) - F.log(F.col("n_c") + av)).alias("k_c"),
    )
    unseen = F.log(a) - F.log(F.col("n_t") + a)

    def delta(seen: Column) -> Column:
        own = F.log(seen["n_tc"] + a) - F.log(F.greatest(F.col("n_t") - seen["n_tc"], F.lit(0.0)) + a) - unseen
        return F.struct(seen["category"].alias("category"), F.when(seen["category"].isNull(), unseen).otherwise(own).alias("delta"))

    terms = sums.groupBy("term_id").agg(
        F.max(F.when(F.col("category").isNull(), F.col("n_tc"))).alias("n_t"), F.collect_list(F.struct("category", "n_tc")).alias("_seen")
    )
    return {
        "terms": terms.select("term_id", F.transform("_seen", delta).alias("deltas")),
        "categories": store(cats, "category-weights"),
        "labels_per_doc": max(1, round((n_labels or 0) / max(n_docs, 1))),
    }


def predict(model: dict, documents: DataFrame) -> DataFrame:
    """``(doc_id, category, score)`` for predicted categories of documents ``(doc_id, terms)``.

    Documents are dealt into blocks, and each block gets the model rows of its
    terms once.  All scores of a document are then summed and ranked in the
    task that holds its block; (document, category) pairs are never shuffled.
    """
    blocks = max(-(-documents.count() // BLOCK_DOCUMENTS), documents.sparkSession.sparkContext.defaultParallelism)
    entries = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("_block"), "doc_id", F.inline("terms"))
    wanted = entries.groupBy("term_id").agg(F.collect_set("_block").alias("_blocks"))
    weights = model["terms"].join(wanted, "term_id").select(F.explode("_blocks").alias("_block"), "term_id", "deltas")
    met = (
        entries.select("_block", "term_id", F.struct("doc_id", "w").alias("_entry"))
        .unionByName(weights, allowMissingColumns=True)
        .repartition("_block")
        .groupBy("_block", "term_id")
        .agg(F.collect_list("_entry").alias("_entries"), F.first("deltas", ignorenulls=True).alias("deltas"))
    )
    # a term that training never saw still counts in the document's weight
    unknown = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(0.0).alias("delta")))
    sums = (
        met.select("_block", F.inline("_entries"), F.coalesce("deltas", unknown).alias("deltas"))
        .select("_block", "doc_id", "w", F.inline("deltas"))
        .groupBy("_block", "doc_id", "category")
        .agg(F.sum(F.col("w") * F.col("delta")).alias("s"), F.sum("w").alias("w_d"))
    )
    document = Window.partitionBy("_block", "doc_id")
    scored = (
        sums.withColumns({c: F.max(F.when(F.col("category").isNull(), F.col(of))).over(document) for c, of in (("h_d", "s"), ("w_d", "w_d"))})
        .join(model["categories"], "category")
        .select("_block", "doc_id", "category", F.expr("1 / (1 + exp(-(prior + h_d + w_d * k_c + s)))").alias("score"))
    )
    return (
        scored.withColumn("_rank", F.row_number().over(document.orderBy(F.desc("score"), F.asc("category"))))
        .where((F.col("score") >= 0.5) | (F.col("_rank") <= model["labels_per_doc"]))
        .select("doc_id", "category", "score")
    )


def category_classifier(doc_terms: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """Train on documents not held out, predict categories of held-out documents.

    ``doc_terms`` carries ``(file, line_no, doc_id, term_id, weight)`` and
    ``doc_categories`` ``(doc_id, category)``.  Only documents with both a
    vector and a category take part; held-out labels are never read.
    """
    documents = store(labelled_documents(doc_terms, doc_categories), "labelled-documents")
    model = train_naive_bayes(documents.where(~held_out(F.col("doc_id"))))
    return predict(model, documents.where(held_out(F.col("doc_id"))).select("doc_id", "terms"))


def micro_f1(predicted: DataFrame, truth: DataFrame) -> float:
    """Micro-averaged F1 of predicted versus true ``(doc_id, category)`` pairs."""
    p = predicted.select("doc_id", "category").distinct()
    t = truth.select("doc_id", "category").distinct()
    tp = p.join(t, ["doc_id", "category"]).count()
    n_p, n_t = p.count(), t.count()
    return 0.0 if tp == 0 else 2 * tp / (n_p + n_t)
