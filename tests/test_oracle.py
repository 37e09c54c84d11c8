"""Every query with DuckDB SQL beside it must return the same rows as that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from tessera.plans import relevance, tracks, traffic
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables

SQL_DIR = Path(relevance.__file__).parent / "sql"
PLAN_MODULES = [relevance, traffic, tracks]


def plan_function(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_sql(spark, sql_file, folder):
    name = sql_file.stem
    df = plan_function(name)(spark, tables(folder))
    cols, expected = duckdb_rows(tables(folder), sql_file.read_text())
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, name)
