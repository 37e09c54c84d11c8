"""Terms that occur in much the same documents, found through MinHash signatures.

Terms whose signatures agree in a few places become candidates, and only
candidates are counted exactly.  Terms with the same set of documents, such as
all those that one document alone has, are handled as one set and told apart
again at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.metrics import jaccard, union_size
from tessera.operators.approx import minhash_signatures
from tessera.operators.ranking import top_k_per_group
from tessera.sources.checkpoints import store

PART_DOCUMENTS = 1 << 18


def _document_sets(entries: DataFrame) -> DataFrame:
    """``(term_id, set_id, n)``: ``set_id`` is the smallest of the terms with the same ``n`` documents."""
    digests = [F.bit_xor(F.xxhash64(F.lit(i), "doc_id")).alias(f"x{i}") for i in range(2)]
    terms = entries.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"), *digests)
    same = ["n", "x0", "x1"]
    return terms.join(terms.groupBy(same).agg(F.min("term_id").alias("set_id")), same).select("term_id", "set_id", "n")


def _shared_documents(pairs: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """``(set_id, other_id, n_both)``: how many documents both sets of a pair have.

    Documents get numbers inside parts of about ``PART_DOCUMENTS``.  A pair takes the
    list of its smaller set to the larger one, part by part, as frequent terms
    in many pairs would otherwise be sent along once for each document.
    """
    ids = documents.select("doc_id").distinct()
    parts = 1 + ids.count() // PART_DOCUMENTS
    numbered = ids.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    numbered = numbered.withColumn("no", F.row_number().over(Window.partitionBy("part").orderBy("doc_id")))
    lists = documents.join(numbered, "doc_id").groupBy("set_id", "part").agg(F.sort_array(F.collect_list("no")).alias("docs"))
    lists = store(lists, "document-lists")

    sizes = sets.select(F.col("set_id").alias("other_id"), F.col("n").alias("n_other"))
    larger_last = F.when(F.col("n") <= F.col("n_other"), F.struct("set_id", "other_id")).otherwise(
        F.struct(F.col("other_id").alias("set_id"), F.col("set_id").alias("other_id"))
    )
    ordered = pairs.join(sets, "set_id").join(sizes, "other_id").select(larger_last.alias("pair")).select("pair.*")
    others = lists.select(F.col("set_id").alias("other_id"), "part", F.col("docs").alias("other_docs"))
    shared = ordered.join(lists, "set_id").join(others, ["other_id", "part"])
    counted = shared.select("set_id", "other_id", F.size(F.array_intersect("docs", "other_docs")).cast("long").alias("n"))
    return counted.groupBy("set_id", "other_id").agg(F.sum("n").alias("n_both")).where("n_both > 0")


def approx_term_neighbours(doc_terms: DataFrame, k: int = 5, n_hashes: int = 64, least_agreeing: int = 6) -> DataFrame:
    """``(term_id, rank, other_term_id, n_both, jaccard)``: up to ``k`` terms with the most similar document sets.

    Counts and indices are exact; only which neighbours are found is not.  A
    pair with a Jaccard index of 0.2 is missed less than once in a hundred times,
    more similar ones less often and weaker ones more often.  Two terms can
    only meet at a document that has both, so the work follows the length of
    the documents, not the square of the vocabulary.
    """
    entries = store(doc_terms.select("doc_id", "term_id").distinct(), "term-documents")
    terms = store(_document_sets(entries), "document-sets")
    sets = terms.where("term_id = set_id").select("set_id", "n")
    documents = entries.join(sets, F.col("term_id") == F.col("set_id")).select("doc_id", "set_id")

    places = minhash_signatures(documents, "set_id", "doc_id", n_hashes)
    others = places.withColumnRenamed("set_id", "other_id")
    agreeing = places.join(others, ["hash_no", "min_hash"]).where("set_id < other_id").groupBy("set_id", "other_id").count()
    candidates = agreeing.where(F.col("count") >= least_agreeing).select("set_id", "other_id")
    both = _shared_documents(candidates, documents, sets)
    both = store(both, "shared-documents")
    links = both.unionByName(both.select(F.col("other_id").alias("set_id"), F.col("set_id").alias("other_id"), "n_both"))
    links = links.unionByName(sets.select("set_id", F.col("set_id").alias("other_id"), F.col("n").alias("n_both")))
    scored = (
        links.join(sets, "set_id")
        .join(sets.select(F.col("set_id").alias("other_id"), F.col("n").alias("n_other")), "other_id")
        .select("set_id", "other_id", "n_both", jaccard(F.col("n_both"), union_size(F.col("n"), F.col("n_other"), F.col("n_both"))).alias("jaccard"))
    )
    # a term's best k lie in the best k other sets or its own, and among the first k + 1 terms of each
    by_score = [F.desc("jaccard"), F.desc("n_both")]
    best_sets = top_k_per_group(scored, ["set_id"], [*by_score, F.asc("other_id")], k + 1, spread_cols=["other_id"]).drop("rank")
    first_terms = top_k_per_group(terms, ["set_id"], [F.asc("term_id")], k + 1).select(
        F.col("set_id").alias("other_id"), F.col("term_id").alias("other_term_id")
    )
    found = terms.select("term_id", "set_id").join(best_sets.join(first_terms, "other_id"), "set_id").where("term_id != other_term_id")
    ranked = top_k_per_group(found, ["term_id"], [*by_score, F.asc("other_term_id")], k, spread_cols=["other_term_id"])
    return ranked.select("term_id", F.col("rank").cast("int").alias("rank"), "other_term_id", "n_both", "jaccard")
