"""Physical-plan checks: what each query must and must not contain."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from tessera.plans import approx, relevance, tracks, traffic
from tessera.plans.ingest import typed_positions
from tessera.sources.tables import read_table
from tests.conftest import tables

MODULES = [relevance, traffic, tracks, approx]

def plan_functions():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                yield name, fn


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_co_observed_speed_needs_no_join(spark):
    text = plan_text(traffic.co_observed_avg_speed(spark, tables("sf0.001")))
    assert "Join" not in text


def test_station_day_counts_read_only_needed_columns(spark):
    text = plan_text(traffic.positions_per_station_day(spark, tables("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        cols = {part.split(":")[0] for part in schema.split(",")}
        assert cols == {"timestamp", "station", "heading", "courseoverground"}


def test_relevance_fan_out_is_aggregated_before_any_shuffle(spark):
    text = plan_text(relevance.term_category_overlap(spark, tables("sf0.001")))
    tree = text.split("\n\n")[0]
    lines = [line.strip(" +-:") for line in tree.splitlines()]
    join_at = next(i for i, line in enumerate(lines) if "Join" in line)
    above = " ".join(lines[:join_at])
    assert "HashAggregate" in above
    assert lines[join_at - 1].startswith("HashAggregate") or lines[join_at - 1].startswith("Project")


def final_plan(df) -> str:
    """The plan as it ran, after adaptive execution has shared equal exchanges."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        tracks.vessel_sessions,
        tracks.vessel_stops,
        tracks.status_transitions,
        tracks.implied_speed_jumps,
        tracks.track_distance_per_vessel_day,
        tracks.resampled_tracks,
        tracks.late_reports,
        tracks.station_reception_gaps,
    ],
    ids=lambda q: q.__name__,
)
def test_ordered_queries_scan_the_log_once(spark, query):
    assert final_plan(query(spark, tables("sf0.001"))).count("FileScan") == 1


def test_set_based_relevance_scans_the_vectors_once(spark):
    text = final_plan(relevance.distinct_term_category_relevance(spark, tables("sf0.001")))
    assert text.count("vector_lines.parquet") == 1


def exchanges(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text(df), re.MULTILINE))


def test_reports_are_shuffled_once_to_collapse_copies(spark):
    assert exchanges(tracks.deduplicate_positions(spark, tables("sf0.001"))) == 1


def test_log_records_are_typed_and_checked_without_a_shuffle(spark):
    for part in typed_positions(read_table(spark, tables("sf0.001"), "vessel_positions")):
        assert exchanges(part) == 0
