"""The whole relevance job over text files.

Reads category assignments, term vectors and the term dictionary as text
lines from files, folders or globs; scores every co-occurring term and
category by Jaccard index (row-count semantics); writes
``category;stem;jaccard`` lines as part files into a new output folder.
Lines that give no pair are written, with file and line number, to a
quarantine folder instead of failing the job.

Run it from the command line::

    python -m tessera.plans.relevance_job TOPICS VECTORS STEMS OUTPUT [QUARANTINE]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.formats import delimited_line, java_double_text
from tessera.operators import parse, relevance
from tessera.sources.files import refuse_existing
from tessera.sources.lines import read_lines, read_lines_unnumbered
from tessera.sources.sinks import write_lines


def relevance_lines(topic_lines: DataFrame, vector_lines: DataFrame, stem_lines: DataFrame) -> DataFrame:
    """``(line)`` = ``category;stem;jaccard`` for every scored pair and stem row."""
    scored = relevance.term_category_relevance(
        parse.parse_vector_lines(vector_lines).select("doc_id", "term_id"),
        parse.parse_topic_lines(topic_lines).select("doc_id", "category"),
        parse.parse_stem_lines(stem_lines).select("term_id", "stem"),
    )
    return scored.select(
        delimited_line(";", F.col("category"), F.col("stem"), java_double_text(F.col("jaccard"))).alias("line")
    )


def run_relevance_job(
    spark: SparkSession,
    topics_path: str | list[str],
    vectors_path: str | list[str],
    stems_path: str | list[str],
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Run the job and return the written lines, read back from ``output_path``.

    The scoring reads each input once and needs no line numbers; only the
    quarantine, by default beside the output with the ending ``-malformed``,
    numbers lines.  Both outputs refuse existing folders.
    """
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}-malformed"
    refuse_existing(spark, output_path, quarantine_path)
    lines = relevance_lines(
        read_lines_unnumbered(spark, topics_path),
        read_lines_unnumbered(spark, vectors_path),
        read_lines_unnumbered(spark, stems_path),
    )
    write_lines(lines, output_path)
    bad = parse.malformed_lines(
        read_lines(spark, topics_path), read_lines(spark, vectors_path), read_lines(spark, stems_path)
    )
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.option("lineSep", "\n").text(output_path).select(F.col("value").alias("line"))


def main(argv: list[str]) -> int:
    if len(argv) not in (4, 5):
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("term-category-relevance").getOrCreate()
    run_relevance_job(spark, *argv)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
