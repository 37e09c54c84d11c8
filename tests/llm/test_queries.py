"""The ready queries over whole tables: one row per document or page, in the promised columns."""

import zlib

import pytest

from tests.conftest import tables
from tessera.llm import queries

ANSWERS = {
    queries.exact_duplicates: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    queries.document_languages: ["doc_id", "held_out", "lang_pred", "score"],
    queries.benchmark_leaks: ["doc_id", "contaminated", "item_ids", "coverage"],
    queries.documents_without_repeated_lines: ["doc_id", "n_lines", "n_removed", "text", "copied_block"],
    queries.judged_pages: ["page_id", "host", "path", "rule", "verdict"],
}


@pytest.mark.parametrize("query", ANSWERS, ids=lambda q: q.__name__)
def test_one_row_each(spark, query):
    folder = tables("sf0.001")
    rows = query(spark, folder).collect()
    key = ANSWERS[query][0]
    table = "pages" if key == "page_id" else "documents"
    assert rows[0].__fields__ == ANSWERS[query]
    assert sorted(r[key] for r in rows) == sorted(r[key] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect())
    if query is queries.document_languages:
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    if query is queries.judged_pages:
        assert {r.rule for r in rows} <= {None, "org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/"}
