"""How the categories of documents hang together: rules between them, and nested groups."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.checkpoints import materialize

PAIRS_PER_TASK = 1 << 18


def category_rules(doc_categories: DataFrame, min_docs: int = 5, min_share: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """``(if_categories, then_category, n_if, n_both, confidence, lift)``: categories that a document very likely has too.

    ``n_if`` counts the documents with all of ``if_categories``, which are
    sorted and joined by a space; ``n_both`` those that have ``then_category``
    as well, at least ``min_docs`` and ``min_share`` of all documents.
    ``lift`` compares the confidence with the category's overall share.
    """
    docs = doc_categories.groupBy("doc_id").agg(F.collect_set("category").alias("items")).select("items")
    total = docs.count()
    needed = max(min_docs, min_share * total)
    # a little less than needed, as the share is turned into a number of documents again; exact counts decide below
    share = min(1.0, max(0.0, (needed - 0.5) / max(1, total)))
    frequent = FPGrowth(itemsCol="items", minSupport=share).fit(docs).freqItemsets
    frequent = materialize(frequent.where(F.col("freq") >= needed).select(F.sort_array("items").alias("items"), "freq"))
    rules = frequent.where(F.size("items") > 1).select("items", F.col("freq").alias("n_both"), F.explode("items").alias("then_category"))
    rules = rules.withColumn("_if", F.array_remove("items", F.col("then_category")))
    counted = rules.join(frequent.select(F.col("items").alias("_if"), F.col("freq").alias("n_if")), "_if")
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("then_category"), F.col("freq").alias("_n_then"))
    confidence = F.col("n_both") / F.col("n_if")
    return (
        counted.join(single, "then_category")
        .select(
            F.array_join("_if", " ").alias("if_categories"),
            "then_category",
            "n_if",
            "n_both",
            confidence.alias("confidence"),
            (confidence / (F.col("_n_then") / F.lit(total))).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
    )


def _joins(pairs: pa.Table) -> pa.Table:
    """The pairs that join two groups when taken from the strongest on, with the size of the joined group."""
    ordered = pairs.sort_by([("jaccard", "descending"), ("category_a", "ascending"), ("category_b", "ascending")])
    group: dict[str, str] = {}
    size: dict[str, int] = {}

    def top(category: str) -> str:
        path = []
        while (above := group.setdefault(category, category)) != category:
            path.append(category)
            category = above
        for below in path:
            group[below] = category
        return category

    taken, sizes = [], []
    for k, (a, b) in enumerate(zip(ordered["category_a"].to_pylist(), ordered["category_b"].to_pylist(), strict=True)):
        a, b = sorted((top(a), top(b)), key=lambda c: size.get(c, 1))
        if a != b:
            group[a] = b
            size[b] = size.get(a, 1) + size.get(b, 1)
            taken.append(k)
            sizes.append(size[b])
    kept = ordered.select(["category_a", "category_b", "jaccard"]).take(pa.array(taken, pa.int64()))
    return kept.append_column("group_size", pa.array(sizes, pa.int64()))


def category_hierarchy(pairs: DataFrame) -> DataFrame:
    """``(category_a, category_b, jaccard, group_size)``: the joins that nest categories in ever larger groups.

    Pairs are taken by falling ``jaccard``, then by name; one inside a group
    joins nothing.  The joins form a maximum spanning forest.  A pair that
    joins nothing among a part of the pairs joins nothing among all, so parts
    are thinned out in parallel until one task can order what is left: fewer
    joins than there are categories.
    """
    result = "category_a string, category_b string, jaccard double, group_size long"
    left = materialize(pairs.select("category_a", "category_b", "jaccard"))
    categories = left.select(F.explode(F.array("category_a", "category_b")).alias("c")).distinct().count()
    per_task = max(PAIRS_PER_TASK, 4 * categories)  # so each pass leaves a quarter at most
    while (size := left.count()) > per_task:
        part = F.pmod(F.xxhash64("category_a", "category_b"), F.lit(-(-size // per_task)))
        left = materialize(left.groupBy(part).applyInArrow(_joins, result).drop("group_size"))
    return left.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_joins, result)
