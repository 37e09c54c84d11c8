"""Approximate queries: sketches that keep memory bounded on very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import approx, neighbours, parse, positions
from tessera.sources.tables import read_table


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return positions.clean_positions(read_table(spark, folder, "vessel_positions"))


def approx_distinct_docs_per_term(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct documents per term id (HyperLogLog++)."""
    return approx.approx_distinct_docs_per_term(parse.parse_vector_lines(read_table(spark, folder, "vector_lines")))


def approx_distinct_vessels_per_station_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct vessels per day of month and station (HyperLogLog++)."""
    return approx.approx_distinct_vessels_per_station_day(_clean(spark, folder))


def approx_speed_quantiles_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per station."""
    return approx.approx_speed_quantiles_per_station(_clean(spark, folder))


def approx_heavy_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels with at least 1% of cleaned reports, from Misra-Gries summaries."""
    return approx.approx_heavy_vessels(_clean(spark, folder))


def approx_term_category_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Term/category Jaccard indices estimated from MinHash signatures."""
    return approx.approx_term_category_jaccard(
        parse.parse_vector_lines(read_table(spark, folder, "vector_lines")),
        parse.parse_topic_lines(read_table(spark, folder, "topic_lines")),
        parse.parse_stem_lines(read_table(spark, folder, "stem_lines")),
    )


def approx_term_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five terms most similar to each term by the documents they share, found with MinHash."""
    return neighbours.approx_term_neighbours(parse.parse_vector_lines(read_table(spark, folder, "vector_lines")))
