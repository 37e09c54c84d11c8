"""Approximate answers with bounded memory: sketches instead of exact state.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) at
  1% relative standard deviation; small sets are counted almost exactly.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna) with an accuracy of
  10 000, i.e. a rank error of at most n / 10 000.
* Heavy hitters come from Spark's frequent-items sketch, which keeps a bounded
  number of counters and is merged across tasks.
* Term/category Jaccard indices are estimated from MinHash signatures: the
  fraction of ``n_hashes`` hash functions whose minimum over the two
  document sets agree.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import day_of_month

DISTINCT_RSD = 0.01
# Sketches of 2 ** 14 registers err by about 0.8% and stay small for terms in few documents.
DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_docs_per_term(doc_terms: DataFrame) -> DataFrame:
    """``(term_id, approx_docs)``: estimated distinct documents per term."""
    return doc_terms.groupBy("term_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", DISTINCT_LG_K)).cast("double").alias("approx_docs")
    )


def approx_distinct_vessels_per_station_day(clean: DataFrame) -> DataFrame:
    """``(day, station, approx_vessels)``: estimated distinct vessel ids per day of month and station."""
    return clean.groupBy(day_of_month("timestamp").alias("day"), F.col("station")).agg(
        F.approx_count_distinct("mmsi", DISTINCT_RSD).cast("double").alias("approx_vessels")
    )


def approx_speed_quantiles_per_station(clean: DataFrame) -> DataFrame:
    """``(station, n, p50, p90, p99)`` of speed over ground per raw station text."""
    q = F.percentile_approx("speedoverground", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = (
        clean.where(F.col("speedoverground").isNotNull())
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return out.select(
        "station", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitters(keys: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """``(key, approx_count)`` for keys holding at least ``support`` of the rows of ``keys``.

    ``keys`` has one column ``key`` (nulls excluded by the caller).  One
    aggregate counts the rows and keeps the ``10 / error`` most frequent keys,
    whose counts are off by less than ``error`` times the rows.
    """
    found = keys.agg(
        F.count(F.lit(1)).alias("rows"),
        F.call_function("approx_top_k", F.col("key"), F.lit(math.ceil(2 / support)), F.lit(math.ceil(10 / error))).alias("top"),
    )
    floor = (support - error) * F.col("rows")
    return found.select("rows", F.inline("top")).where(F.col("count") >= floor).select(
        F.col("item").alias("key"), F.col("count").cast("double").alias("approx_count")
    )


def approx_heavy_vessels(clean: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """``(mmsi, approx_positions)`` for vessels with a large share of cleaned reports."""
    keys = clean.where(F.col("mmsi").isNotNull()).select(F.col("mmsi").alias("key"))
    return heavy_hitters(keys, support, error).select(
        F.col("key").alias("mmsi"), F.col("approx_count").alias("approx_positions")
    )


def minhash_signatures(members: DataFrame, set_col: str, item_col: str, n_hashes: int) -> DataFrame:
    """``(set_col, hash_no, min_hash)``: MinHash signature rows of each set.

    One hash aggregate computes all ``n_hashes`` minima per set; only the
    small signature table is exploded.
    """
    mins = [F.min(F.xxhash64(F.lit(i), F.col(item_col))).alias(f"h{i}") for i in range(n_hashes)]
    sig = members.groupBy(set_col).agg(*mins)
    return sig.select(
        set_col,
        F.posexplode(F.array(*[F.col(f"h{i}") for i in range(n_hashes)])).alias("hash_no", "min_hash"),
    )


def approx_term_category_jaccard(
    doc_terms: DataFrame, doc_categories: DataFrame, term_stems: DataFrame, n_hashes: int = 64
) -> DataFrame:
    """``(category, term_id, stem, approx_jaccard)`` from MinHash signature agreement.

    Term and category signatures are joined on equal (hash number, minimum),
    so only pairs agreeing on at least one minimum are ever formed; their
    agreement count over ``n_hashes`` estimates the set-based Jaccard index.
    """
    terms = doc_terms.select("doc_id", "term_id").distinct()
    cats = doc_categories.select("doc_id", "category").distinct()
    t_sig = minhash_signatures(terms, "term_id", "doc_id", n_hashes)
    c_sig = minhash_signatures(cats, "category", "doc_id", n_hashes)
    agree = (
        t_sig.join(c_sig, ["hash_no", "min_hash"])
        .groupBy("category", "term_id")
        .agg((F.count(F.lit(1)) / F.lit(float(n_hashes))).alias("approx_jaccard"))
    )
    stems = term_stems.select("term_id", "stem").distinct()
    return agree.join(stems, "term_id").select("category", "term_id", "stem", "approx_jaccard")
