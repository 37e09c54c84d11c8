"""Term/category relevance kept current while category, vector and dictionary files arrive.

The three input folders are read as one stream of text lines tagged with
their source.  Each micro-batch is merged into a relevance count store
(:mod:`tessera.plans.relevance_store`) under the id of the micro-batch, so a
replayed batch is recognised and not counted twice.  A document changes the
sizes of its terms and categories and with them nearly every score, so the
scores ``(category, stem, jaccard)`` are computed once, after all waiting files
are merged, into a snapshot of their own; readers keep the previous one until
it is complete.
The stream's checkpoint records which files were read, so a restarted job
continues with the files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import parse
from tessera.plans.relevance_store import committed, merge_batch, relevance_from_store
from tessera.sources.files import latest_snapshot, path_exists


def _lines(spark: SparkSession, folder: str, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.lit(source).alias("source"), F.col("value").alias("line"))


def incremental_relevance(
    spark: SparkSession,
    topics_dir: str,
    vectors_dir: str,
    stems_dir: str,
    store: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that has arrived, then return; call again to continue."""
    stream = (
        _lines(spark, topics_dir, "topic", max_files_per_trigger)
        .unionByName(_lines(spark, vectors_dir, "vector", max_files_per_trigger))
        .unionByName(_lines(spark, stems_dir, "stem", max_files_per_trigger))
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def of(source: str) -> DataFrame:
            return batch.where(F.col("source") == source).select("line")

        merge_batch(
            session,
            store,
            f"s{batch_id:09d}",
            parse.parse_vector_lines(of("vector")).select("doc_id", "term_id"),
            parse.parse_topic_lines(of("topic")).select("doc_id", "category"),
            parse.parse_stem_lines(of("stem")).select("term_id", "stem"),
        )

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    last = committed(spark, store).agg(F.max("batch")).first()[0]
    if last is not None:
        # a run that stopped before its snapshot was complete is made up for here
        snapshot = f"{output.rstrip('/')}/snapshot={last[1:]}"
        if not path_exists(spark, f"{snapshot}/_SUCCESS"):
            relevance_from_store(spark, store).write.mode("overwrite").parquet(snapshot)


def read_relevance(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete ``(category, stem, jaccard)`` table."""
    path = latest_snapshot(spark, output)
    if path is None:
        raise FileNotFoundError(f"no relevance snapshot under {output}")
    return spark.read.parquet(path)
