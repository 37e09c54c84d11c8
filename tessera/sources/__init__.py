"""Readers and writers: text lines, the CSV position log, Parquet tables, result files."""

from tessera.sources.tables import read_table
from tessera.sources.lines import read_lines
from tessera.sources.relevance_inputs import read_doc_categories, read_doc_terms, read_term_stems

__all__ = [
    "read_table",
    "read_lines",
    "read_doc_categories",
    "read_doc_terms",
    "read_term_stems",
]
