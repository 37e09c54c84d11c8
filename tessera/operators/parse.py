"""Parsing the three relevance inputs from numbered text lines.

Each input is a DataFrame ``(file, line_no, line)``.  Fields are runs of
non-ASCII-white-space characters; ids and stems are kept as exact text (no
case folding, leading zeros kept).

* category assignments: ``<category> <doc_id> [ignored...]``
* term vectors: ``<doc_id> <term_id>:<weight> ...``
* dictionary: ``<stem> <term_id> [idf ...]``

Lines that give no row are set aside by :func:`malformed_lines` instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import finite, read_number
from tessera.functions.text import ascii_fields

_F = "_fields"


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(_F, ascii_fields(F.col("line")))


def _position(lines: DataFrame) -> list[str]:
    """The line's location columns, when the input carries them."""
    return [c for c in ("file", "line_no") if c in lines.columns]


def parse_topic_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, doc_id, category)`` for lines with at least two fields."""
    return (
        _with_fields(lines)
        .where(F.size(_F) >= 2)
        .select(
            *_position(lines),
            F.col(_F)[1].alias("doc_id"),
            F.col(_F)[0].alias("category"),
        )
    )


def parse_stem_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, term_id, stem)`` for lines with at least two fields."""
    return (
        _with_fields(lines)
        .where(F.size(_F) >= 2)
        .select(
            *_position(lines),
            F.col(_F)[1].alias("term_id"),
            F.col(_F)[0].alias("stem"),
        )
    )


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """One row per term entry: ``(file, line_no, entry_no, doc_id, term_id, weight)``.

    ``term_id`` is the entry text before its first colon (the whole entry
    without one); ``weight`` is the text after it read as a number, or null.
    A line holding only its document id gives no row.  The explode runs
    inside the scan's task, so long vectors never move whole.
    """
    entries = (
        _with_fields(lines)
        .where(F.size(_F) >= 2)
        .select(
            *_position(lines),
            F.col(_F)[0].alias("doc_id"),
            F.posexplode(F.slice(F.col(_F), 2, F.size(F.col(_F)) - 1)).alias("_pos", "_entry"),
        )
    )
    colon = F.instr(F.col("_entry"), ":")
    weight_text = F.when(colon > 0, F.col("_entry").substr(colon + 1, F.length(F.col("_entry"))))
    return entries.select(
        *_position(lines),
        (F.col("_pos") + 1).cast("int").alias("entry_no"),
        "doc_id",
        F.substring_index(F.col("_entry"), ":", 1).alias("term_id"),
        read_number(weight_text).alias("weight"),
    ).withColumn("weight", finite("weight"))


def malformed_lines(topic_lines: DataFrame, vector_lines: DataFrame, stem_lines: DataFrame) -> DataFrame:
    """Quarantine: ``(source, file, line_no, reason)`` for lines that give no row.

    ``blank`` when a line has no field (white space only counts as blank),
    ``one_field`` for a category or dictionary line with one field, and
    ``no_terms`` for a vector line with only its document id.
    """

    def flagged(lines: DataFrame, source: str, single: str) -> DataFrame:
        n = F.greatest(F.size(ascii_fields(F.col("line"))), F.lit(0))
        return (
            lines.select("file", "line_no", n.alias("_n"))
            .where(F.col("_n") < 2)
            .select(
                F.lit(source).alias("source"),
                "file",
                "line_no",
                F.when(F.col("_n") == 0, F.lit("blank")).otherwise(F.lit(single)).alias("reason"),
            )
        )

    return (
        flagged(topic_lines, "topic", "one_field")
        .unionByName(flagged(vector_lines, "vector", "no_terms"))
        .unionByName(flagged(stem_lines, "stem", "one_field"))
    )
