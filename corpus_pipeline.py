"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and decides about every document the
stage before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import best_fit, decontamination, exact_dedup, language_id, simhash
from tessera.llm.queries import vocabulary
from tessera.sources.checkpoints import new_folder
from tessera.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.3
ROW = "_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with the file and place each row is read from, so repeated and missing ids stay apart.

    These stay the same however the files are split among tasks.  ``docs``
    must be read from Parquet files directly.
    """
    return docs.withColumn(ROW, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")))


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    return numbered.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach; without labels all stay."""
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs
    # an unknown language has score 0
    return docs.where(language_id.identify(docs, model)["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of those with the same text."""
    numbered = _numbered(docs)
    rows = numbered.select(F.struct("doc_id", ROW).alias("key"), "text")
    judged = exact_dedup.exact_duplicates(rows, id_col="key")
    return _without(numbered, judged.where(~F.col("kept")).select(f"id.{ROW}"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    numbered = _numbered(docs)
    groups = simhash.simhash_groups(numbered, id_col=ROW)
    return _without(numbered, groups.where(F.col("id") != F.col("component_id")).withColumnRenamed("id", ROW))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    numbered = _numbered(docs)
    hits = decontamination.contaminated(numbered, read_table(spark, folder, "benchmark"), id_col=ROW)
    return _without(numbered, hits.withColumnRenamed("id", ROW))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return best_fit.pack_documents(docs, *vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result stays as Parquet in the shared folder."""
    docs, out = read_table(spark, folder, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
