"""The text operators applied to whole tables; each takes ``(spark, folder)`` like every other query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    best_fit,
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    line_dedup,
    matrix_packing,
    passage_dedup,
    simhash,
    string_dedup,
    token_alignment,
    url_rules,
)
from tessera.llm.tokens import read_special_tokens, read_vocabulary
from tessera.sources.tables import read_table


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def vocabulary() -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of ordinary and of special tokens."""
    return read_vocabulary(vocabulary_path()), read_special_tokens(vocabulary_path())


def _share_of_ids(parts: int) -> Column:
    """Which of ``parts`` stable parts of the documents a row belongs to."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (_share_of_ids(4) == 2).alias("held_out"))
    model = language_id.learn_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return best_fit.pack_documents(docs, *vocabulary()).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items found in it; ``contaminated`` if there are any."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    hits = decontamination.contaminated(docs, items).groupBy("id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage")
    )
    return docs.select("doc_id").join(hits, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        F.col("id").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


URL_RULES = """
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    AS rules(host, path, verdict)
"""


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides about each page's address, and how."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.sql(f"SELECT * FROM {URL_RULES}")).drop("url")


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2048 token ids."""
    return matrix_packing.packed_matrices(read_table(spark, folder, "documents"), *vocabulary())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has too."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the passages of 50 words that an earlier one has too."""
    docs = read_table(spark, folder, "documents")
    kept = passage_dedup.drop_repeated_passages(docs, finish=lambda text: F.sha2(text, 256))
    return kept.withColumnsRenamed({"id": "doc_id", "text": "kept_sha256"})


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.learn_language_model(docs.where(_share_of_ids(5) != 1))
    scored = language_model.score_texts(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (_share_of_ids(5) == 1).alias("held_out"), *scored.columns[1:])


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer match in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, folder, "documents")
    return token_alignment.alignment_statistics(docs, read_vocabulary(vocabulary_path()), model).withColumnRenamed("id", "doc_id")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the strings of 400 bytes that occur more than once."""
    kept = string_dedup.drop_repeated_strings(read_table(spark, folder, "documents"), finish=lambda text: F.sha2(text, 256))
    return kept.withColumnsRenamed({"id": "doc_id", "text": "kept_sha256"})
