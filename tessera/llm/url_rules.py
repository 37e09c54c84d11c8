"""Judging URLs by host and path rules with a sorted sweep.

Hosts are written with their labels reversed (``www.example.org`` becomes
``org.example.www``), so in key order everything under a rule's host and path
lies in one interval and intervals either nest or stay apart.  Rules and URLs
are sorted together.  The last rule before a URL brings its stack of enclosing
rules along, and the deepest one that still holds the URL decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.checkpoints import materialize


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty where it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _with_stacks(rules: DataFrame) -> DataFrame:
    """Each rule with all rules of its host whose path begins its own, itself included."""
    paths = rules.select("key", "path", F.explode(F.sequence(F.lit(0), F.length("path"))).alias("n"))
    begins = paths.select("key", "path", F.expr("left(path, n)").alias("outer_path"))
    outer = rules.select("key", F.col("path").alias("outer_path"), "rule", "verdict")
    held = F.struct(F.length("outer_path").alias("depth"), F.col("outer_path").alias("path"), "rule", "verdict")
    return begins.join(outer, ["key", "outer_path"]).groupBy("key", "path").agg(F.sort_array(F.collect_list(held), asc=False).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` instead of any columns of these names.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and
    all subdomains where the URL's path starts with the rule's.  The rule with
    the longest host wins, then the one with the longest path; of verdicts for
    the same host and path the alphabetically last.  Without a fitting rule,
    ``rule`` is null and ``verdict`` is ``default``.
    """
    known = (
        rules.dropna(subset=["host", "path", "verdict"])
        .select(F.array_join(_reversed_labels(ascii_lower(F.col("host"))), ".").alias("key"), "path", ascii_lower(F.col("host")).alias("host"), "verdict")
        .groupBy("key", "path", F.concat("host", "path").alias("rule"))
        .agg(F.max("verdict").alias("verdict"))
    )
    deepest = known.agg(F.max(F.size(F.split("key", r"\.")))).first()[0] or 0
    host, path = host_and_path(F.col(url_col))
    judged = pages.drop("host", "path", "rule", "verdict") if url_col not in ("host", "path") else pages
    judged = judged.withColumns({"host": host, "path": path})

    # every host once per domain above it, down to the longest host that has a rule
    places = judged.select("host", "path").distinct().withColumn("labels", _reversed_labels(F.col("host")))
    levels = F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(1, deepest)))))
    keys = places.select("host", "path", "labels", levels.alias("level")).select(
        F.array_join(F.slice("labels", 1, F.col("level")), ".").alias("key"), "path", "host", "level", F.lit(None).alias("stack")
    )
    marks = _with_stacks(known).select("key", "path", F.lit(None).alias("host"), F.lit(0).alias("level"), "stack")

    # the slices are stored, so both reads below see the same ones
    ordered = ["key", "path", "level", "host"]
    sliced = materialize(marks.unionByName(keys).repartitionByRange(*ordered).withColumn("slice", F.spark_partition_id()))
    last = F.struct("key", "stack")
    ends = sliced.where("level = 0").groupBy("slice").agg(F.max(F.struct("key", "path", "stack")).alias("end"))
    slices = sliced.select("slice").distinct().join(ends, "slice", "left")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("slice", F.last("end", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("slice").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    swept = sliced.withColumn("last", F.last(F.when(F.col("level") == 0, last), ignorenulls=True).over(so_far)).where("level > 0")
    top = swept.join(carried, "slice").select(
        "host", "path", "level", "key",
        F.coalesce("last", F.when(F.col("carried").isNotNull(), F.struct("carried.key", "carried.stack"))).alias("last"),
    )
    fitting = F.filter("last.stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = (
        top.where(F.col("last.key") == F.col("key"))
        .select("host", "path", "level", F.get(fitting, F.lit(0)).alias("rule"))
        .where("rule is not null")
        .groupBy("host", "path")
        .agg(F.max_by("rule", "level").alias("best"))
    )
    found = judged.join(best, ["host", "path"], "left")
    return found.select(
        *[judged[c] for c in judged.columns if c not in ("host", "path")],
        "host", "path", best["best"]["rule"].alias("rule"), F.coalesce(best["best"]["verdict"], F.lit(default)).alias("verdict"),
    )
