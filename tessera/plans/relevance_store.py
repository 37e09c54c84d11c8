"""Stored relevance counts that grow batch by batch.

Every batch adds its own share of three counts: vector entries per term,
assignment rows per category, and combinations of both per pair.  A reader sums
the shares of all committed batches.  Nothing stored is ever rewritten, so the
cost of a merge follows the batch and the documents that it touches.  Counts
follow the row-count rules of the classic job (nothing deduplicated).

Documents may come back in later batches.  Their earlier terms and categories
are kept by hash of the document id, and a merge reads only the hash buckets
that its own documents fall in.

Layout under the store folder, with one ``batch=<id>`` folder in each table::

    document_terms/       doc_id, term_id, n     (by bucket)
    document_categories/  doc_id, category, n    (by bucket)
    terms/  categories/  pairs/                  the batch's share of the counts
    stems/                term_id, stem
    commits/              file                   written last

A batch counts once its commit exists.  A merge that stops midway changes no
result; the next one replaces what it left under the same batch id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.metrics import jaccard, union_size
from tessera.operators import parse
from tessera.sources.files import path_exists
from tessera.sources.lines import read_lines_unnumbered

BUCKETS = 64
SCHEMAS = {
    "document_terms": "doc_id string, term_id string, n long, bucket int",
    "document_categories": "doc_id string, category string, n long, bucket int",
    "terms": "term_id string, n_term long",
    "categories": "category string, n_category long",
    "pairs": "term_id string, category string, n_both long",
    "stems": "term_id string, stem string",
    "commits": "file string",
}


def _folder(store: str, table: str, batch: str | None = None) -> str:
    return f"{store.rstrip('/')}/{table}" + (f"/batch={batch}" if batch else "")


def committed(spark: SparkSession, store: str) -> DataFrame:
    """``(file, batch)`` of all committed batches; ``file`` is null where a batch did not come from named files."""
    schema = SCHEMAS["commits"] + ", batch string"
    if not path_exists(spark, _folder(store, "commits")):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_folder(store, "commits"))


def _stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Rows that committed batches wrote to a table."""
    if not path_exists(spark, _folder(store, table)):
        return spark.createDataFrame([], SCHEMAS[table])
    rows = spark.read.schema(SCHEMAS[table] + ", batch string").parquet(_folder(store, table))
    return rows.join(committed(spark, store).select("batch").distinct(), "batch", "left_semi").drop("batch")


def read_counts(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The current ``terms``, ``categories`` or ``pairs`` counts."""
    rows = _stored(spark, store, table)
    *keys, value = rows.columns
    return rows.groupBy(*keys).agg(F.sum(value).alias(value))


def merge_batch(
    spark: SparkSession,
    store: str,
    batch: str,
    doc_terms: DataFrame,
    doc_categories: DataFrame,
    term_stems: DataFrame | None = None,
    files: list[str] | None = None,
) -> None:
    """Merge one batch of parsed rows into the store; a batch id already committed is skipped.

    ``doc_terms`` is ``(doc_id, term_id)`` per vector entry and
    ``doc_categories`` is ``(doc_id, category)`` per assignment row.
    """
    if path_exists(spark, f"{_folder(store, 'commits', batch)}/_SUCCESS"):
        return

    def by_document(rows: DataFrame, column: str, table: str) -> DataFrame:
        counts = rows.groupBy("doc_id", column).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int"))
        path = _folder(store, table, batch)
        # a bucket gets as many files as its size needs
        counts.repartitionByRange("bucket", "doc_id").write.mode("overwrite").partitionBy("bucket").parquet(path)
        return spark.read.schema(SCHEMAS[table]).parquet(path)

    terms = by_document(doc_terms, "term_id", "document_terms")
    categories = by_document(doc_categories, "category", "document_categories")

    def earlier(table: str, new: DataFrame) -> DataFrame:
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        return _stored(spark, store, table).where(F.col("bucket").isin(touched))

    def combined(t: DataFrame, c: DataFrame) -> DataFrame:
        entries, assignments = t.select("doc_id", "term_id", F.col("n").alias("n_t")), c.select("doc_id", "category", F.col("n").alias("n_c"))
        return entries.join(assignments, "doc_id").select("term_id", "category", (F.col("n_t") * F.col("n_c")).alias("n_both"))

    pairs = (
        combined(terms, categories)
        .unionByName(combined(terms, earlier("document_categories", terms)))
        .unionByName(combined(earlier("document_terms", categories), categories))
    )
    shares = {
        "terms": terms.groupBy("term_id").agg(F.sum("n").alias("n_term")),
        "categories": categories.groupBy("category").agg(F.sum("n").alias("n_category")),
        "pairs": pairs.groupBy("term_id", "category").agg(F.sum("n_both").alias("n_both")),
    }
    if term_stems is not None:
        shares["stems"] = term_stems.select("term_id", "stem")
    for table, rows in shares.items():
        rows.write.mode("overwrite").parquet(_folder(store, table, batch))
    spark.createDataFrame([(f,) for f in files or [None]], SCHEMAS["commits"]).write.mode("overwrite").parquet(_folder(store, "commits", batch))


def merge_files(spark: SparkSession, store: str, vector_files: list[str], topic_files: list[str]) -> str | None:
    """Merge text files not merged before (by path); returns the batch id, or None if nothing is new."""
    given = [(f, "vector") for f in vector_files] + [(f, "topic") for f in topic_files]
    new = spark.createDataFrame(given, "file string, kind string").join(committed(spark, store), "file", "left_anti").collect()
    if not new:
        return None
    files = sorted(r["file"] for r in new)
    batch = "b" + hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]

    def lines(kind: str) -> DataFrame:
        paths = sorted(r["file"] for r in new if r["kind"] == kind)
        return read_lines_unnumbered(spark, paths) if paths else spark.createDataFrame([], "file string, line string")

    merge_batch(spark, store, batch, parse.parse_vector_lines(lines("vector")), parse.parse_topic_lines(lines("topic")), files=files)
    return batch


def merged_pairs(spark: SparkSession, store: str) -> DataFrame:
    """``(term_id, category, n_both, n_term, n_category)`` over all committed batches."""
    return (
        read_counts(spark, store, "pairs")
        .join(read_counts(spark, store, "terms"), "term_id")
        .join(read_counts(spark, store, "categories"), "category")
        .select("term_id", "category", "n_both", "n_term", "n_category")
    )


def relevance_from_store(spark: SparkSession, store: str) -> DataFrame:
    """``(category, stem, jaccard)`` from the current counts and all stored dictionary rows."""
    union = union_size(F.col("n_term"), F.col("n_category"), F.col("n_both"))
    scored = merged_pairs(spark, store).withColumn("jaccard", jaccard(F.col("n_both"), union))
    return scored.join(_stored(spark, store, "stems"), "term_id").select("category", "stem", "jaccard")
