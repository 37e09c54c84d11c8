"""Hand-computed fixtures for the semantics that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from tessera.operators import parse, positions, relevance
from tessera.plans.relevance_job import relevance_lines, run_relevance_job
from tessera.sources.lines import read_lines

TOPICS = ["ECON 1 1", "MKT 1 1", "ECON 2 1", "SPORT 3 1", "MKT 4 1", "ECON 9 1"]
VECTORS_A = ["1  10:0.5 20:0.3", "2  10:0.7 30:0.0", "3  30:0.9 99:0.1"]
VECTORS_B = ["4  20:0.4", "5  10:0.2"]
STEMS = ["bank 10 1.2", "trade 20 0.8", "goal 30 2.1", "unused 40 3.0"]
EXPECTED_LINES = {
    "ECON;bank;0.5",
    "ECON;goal;0.25",
    "ECON;trade;0.25",
    "MKT;bank;0.25",
    "MKT;trade;1.0",
    "SPORT;goal;0.5",
}


def lines_df(spark, rows, file="f"):
    return spark.createDataFrame([(file, i + 1, r) for i, r in enumerate(rows)], "file string, line_no long, line string")


def scored(spark, topics, vectors, stems):
    out = relevance_lines(lines_df(spark, topics), lines_df(spark, vectors), lines_df(spark, stems))
    return sorted(r["line"] for r in out.collect())


def test_relevance_fixture(spark):
    assert set(scored(spark, TOPICS, VECTORS_A + VECTORS_B, STEMS)) == EXPECTED_LINES


def test_row_count_edge_cases(spark):
    stems = ["t 7 1"]
    assert scored(spark, ["C 1 1"], ["1 7:0.1 7:0.2"], stems) == ["C;t;2.0"]
    assert scored(spark, ["C 1 1", "C 1 1"], ["1 7:0.1 7:0.2"], stems) == ["C;t;0.0"]
    assert scored(spark, ["C 1 1"] * 3, ["1 7:0.1 7:0.2 7:0.3"], stems) == ["C;t;-3.0"]


def test_ids_are_opaque_and_whitespace_is_ascii(spark):
    assert scored(spark, ["C 007 1"], ["7 5:0.1"], ["s 5 1"]) == []
    out = scored(spark, ["C\t1 1\r"], ["1 5:0.1   \t", "", "2"], ["s 5 1"])
    assert out == ["C;s;1.0"]


def test_malformed_lines_are_quarantined(spark):
    bad = parse.malformed_lines(
        lines_df(spark, ["C 1 1", "ONLY", "   "]),
        lines_df(spark, ["1 5:0.1", "2", ""]),
        lines_df(spark, ["s 5 1", "x"]),
    )
    got = sorted((r["source"], r["line_no"], r["reason"]) for r in bad.collect())
    assert got == [
        ("stem", 2, "one_field"),
        ("topic", 2, "one_field"),
        ("topic", 3, "blank"),
        ("vector", 2, "no_terms"),
        ("vector", 3, "blank"),
    ]


def test_small_jaccard_prints_in_jvm_scientific_form(spark):
    topics = [f"C {i} 1" for i in range(19078 - 0)]
    vectors = [f"{i} 5:0.1" for i in range(11)]
    # n_term = 11, n_category = 19078, n_both = 11: union 19078, ratio 11/19078.
    assert scored(spark, topics, vectors, ["s 5 1"]) == ["C;s;5.765803543348359E-4"]


def test_relevance_job_reads_globs_and_refuses_existing_output(spark, tmp_path: Path):
    (tmp_path / "topics.qrels").write_text("\n".join(TOPICS) + "\n")
    (tmp_path / "vec").mkdir()
    (tmp_path / "vec" / "vectors_a.dat").write_text("\n".join(VECTORS_A) + "\n")
    (tmp_path / "vec" / "vectors_b.dat").write_text("\n".join(VECTORS_B) + "\n\n")
    (tmp_path / "stems.txt").write_text("\n".join(STEMS) + "\nlonely\n")
    out = tmp_path / "out"
    lines = run_relevance_job(
        spark,
        str(tmp_path / "topics.qrels"),
        str(tmp_path / "vec" / "vectors_*.dat"),
        str(tmp_path / "stems.txt"),
        str(out),
        str(tmp_path / "quarantine"),
    )
    assert {r["line"] for r in lines.collect()} == EXPECTED_LINES
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r["source"], r["file"], r["line_no"], r["reason"]) for r in quarantine) == [
        ("stem", "stems.txt", 5, "one_field"),
        ("vector", "vectors_b.dat", 3, "blank"),
    ]
    with pytest.raises(Exception):
        run_relevance_job(spark, str(tmp_path / "topics.qrels"), str(tmp_path / "vec"), str(tmp_path / "stems.txt"), str(out))


def test_line_numbers_survive_file_splits(spark, tmp_path: Path):
    rows = [f"line {i} " + "x" * (i % 7) for i in range(1, 2001)]
    (tmp_path / "big.txt").write_text("\n".join(rows) + "\n")
    (tmp_path / "small.txt").write_text("a\nb\n")
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "1024")
    try:
        df = read_lines(spark, str(tmp_path / "*.txt"))
        got = {(r["file"], r["line_no"]): r["line"] for r in df.collect()}
        assert df.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set(key, old)
    expected = {("big.txt", i + 1): r for i, r in enumerate(rows)}
    expected.update({("small.txt", 1): "a", ("small.txt", 2): "b"})
    assert got == expected


POSITIONS_CSV = """timestamp,station,mmsi,latitude,longitude,speedoverground,courseoverground,heading,status
2024-01-15 01:00:00,10003,111,37.9,23.6,10,10,350,0
2024-01-15 02:00:00,10003,111,37.9,23.6,20,90,100,0
2024-01-15 03:00:00,8006,111,37.4,24.9,6,180,180,0
2024-01-16 01:00:00,10003,222,37.9,23.6,4,360,360,5
2024-02-16 01:00:00,8006,222,37.4,24.9,8,20,-10,5
2024-01-17 01:00:00,10001,333,37.8,23.5,,45,50,15
2024-01-17 02:00:00,10001,333,37.8,23.5,400,45,60,1
2024-01-17 03:00:00,10001,333,37.8,23.5,3,45,511,15
2024-01-17 04:00:00,10001,333,37.8,23.5,3,360.1,40,15
2024-01-17 05:00:00,10001,333,37.8,23.5,3,45,n/a,15
2024-01-17 06:00:00,10001,333,37.8,23.5,3,,40,15
"""


@pytest.fixture()
def log_path(tmp_path: Path) -> Path:
    path = tmp_path / "log.csv"
    path.write_text(POSITIONS_CSV)
    return path
