"""File and streaming jobs on made-up log records: repeated deliveries, bad batches, existing folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import read_integer, read_number
from tessera.functions.time import event_time_micros
from tessera.operators.tracks import valid_mmsi
from tessera.plans.relevance_job import run_relevance_job


def record(seq, time, mmsi="123456789"):
    return f"{seq},2024-05-14 {time},10004,{mmsi},39.1,26.5,1.0,10,20,0"


def test_relevance_job_sets_bad_lines_aside_by_default(spark, tmp_path):
    for name, text in {"topics": "C1 1 1\nC1\n", "vectors": "1 5:0.1\n", "stems": "river 5 0.1\n\n"}.items():
        (tmp_path / name).write_text(text)
    lines = run_relevance_job(spark, *(str(tmp_path / n) for n in ("topics", "vectors", "stems", "out")))
    assert [r.line for r in lines.collect()] == ["C1;river;1.0"]
    assert spark.read.parquet(str(tmp_path / "out-malformed")).count() == 2


def test_nothing_may_follow_a_value(spark):
    # white space may surround numbers, but U+0085 is not ASCII white space
    rows = [("123456789", "2024-05-14 00:00:00", "12"), ("123456789\n", "2024-05-14 00:00:00\n", "12\u0085")]
    frame = spark.createDataFrame(rows, "mmsi string, time string, n string")
    good, bad = frame.select(
        valid_mmsi(F.col("mmsi")).alias("mmsi"), event_time_micros(F.col("time")).isNotNull().alias("time"),
        read_number("n").isNotNull().alias("n"), read_integer("n").isNotNull().alias("i"),
    ).collect()
    assert all(good) and not any(bad)
