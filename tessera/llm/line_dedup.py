"""Deleting later copies of repeated runs of lines.

Every document is a sequence of line numbers.  Its suffixes are ranked by their
first line, then by twice as many lines in each pass, as when a suffix array is
built by prefix doubling.  Suffixes of equal rank form an interval with a common
prefix of that many lines: all but the earliest of them start a later copy.  A
suffix that shares its rank with no other drops out, and the passes end when
none is left.

A copied run contains the copies of all its shorter parts, so the shortest runs
that count tell which lines go, and overlapping ones add up to the maximal
repeated runs.  The longer ones tell how much of a document was copied in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import row_key
from tessera.sources.checkpoints import store


def _ranked(suffixes: DataFrame, prefix: list[str]) -> DataFrame:
    """``suffixes`` that share their ``prefix`` columns with others, with its ``rank`` in their order.

    ``copied`` says whether the prefix also starts at an earlier place.
    """
    place = F.struct("id", "row", "pos")
    shared = suffixes.groupBy(*prefix).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # sorted rows are numbered through all partitions, with gaps between them
    ranks = shared.orderBy(*prefix).withColumn("new_rank", F.monotonically_increasing_id())
    kept = [c for c in suffixes.columns if c not in (*prefix, "copied")]
    return suffixes.join(ranks, prefix).select(*kept, F.col("new_rank").alias("rank"), (place > F.col("first")).alias("copied"))


def _intervals(lines: DataFrame, min_lines: int) -> Iterator[tuple[int, DataFrame]]:
    """``(n, suffixes that share their first n lines with others)`` for 1, 2, 4 ... lines, ``min_lines`` among them."""
    n, suffixes = 1, store(_ranked(lines, ["line"]), "repeated-lines")
    while not suffixes.isEmpty():
        yield n, suffixes
        step = min_lines - n if n < min_lines < 2 * n else n
        ahead = Window.partitionBy("row").orderBy("pos").rangeBetween(step, step)
        # a suffix that has dropped out leaves a gap, and what leads into it is shared by no other either
        longer = suffixes.withColumn("later", F.max("rank").over(ahead)).where("later is not null")
        n, suffixes = n + step, store(_ranked(longer, ["rank", "later"]), "repeated-lines")


def _without(lines: Column, spans: Column) -> Column:
    """``lines`` outside ``spans``: those between the end of one and the start of the next."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["start"] + s["n"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(lines)))
    return F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice(lines, a + 1, b - a)))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int | None = None) -> DataFrame:
    """``(id, n_lines, n_removed, text, copied_block)`` for every row of ``docs``.

    A line goes if it lies in a run of lines that also starts earlier: in a
    document with a smaller id, in another row of the same id, or further up
    in the same document.  Rows without an id come first.  A run is a line that
    is not blank, or any two or more lines; with ``min_lines``, any lines of at
    least that number.  Blank lines part paragraphs everywhere, so that one
    alone is no run.

    ``copied_block`` is the size of the largest block of lines that stands
    earlier in one piece, in steps of 1, 2, 4 ... times ``min_lines``: small where
    only boilerplate repeats, large where passages were copied; 0 if no line goes.

    Null text counts as empty; an empty text is one empty line.  Of rows equal in
    id and text one counts as the first.  Other columns are ignored.
    Intermediate results are stored in the shared folder.
    """
    least = min_lines or 1
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(row_key(F.col(id_col), text).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    filled = F.col("line").rlike(r"(?U)\S")
    # 16 bytes stand for a line: 64 bits would merge different lines of a very large collection
    lines = rows.select("row", "id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).select(
        "row", "id", "pos", (filled if min_lines is None else F.lit(True)).alias("counts"), F.unhex(F.md5("line")).alias("line")
    )
    copies = [
        suffixes.where("copied" if n > 1 else "copied and counts").select("row", "pos", F.lit(n).alias("size"))
        for n, suffixes in _intervals(lines, least)
        if n >= least
    ] or [lines.sparkSession.createDataFrame([], "row binary, pos int, size int")]
    # lone blank lines go with a neighbour, which takes runs of two
    shortest = copies[: 2 if min_lines is None else 1]
    removed = reduce(DataFrame.union, shortest).select("row", F.explode(F.sequence("pos", F.col("pos") + F.col("size") - 1)).alias("pos")).distinct()

    # consecutive removed lines become one span: positions and their numbers grow together
    in_order = Window.partitionBy("row").orderBy("pos")
    spans = (
        removed.withColumn("span", F.col("pos") - F.row_number().over(in_order))
        .groupBy("row", "span")
        .agg(F.min("pos").alias("start"), F.count(F.lit(1)).cast("int").alias("n"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("spans"), F.sum("n").alias("n_removed"))
    )
    blocks = reduce(DataFrame.union, copies).groupBy("row").agg(F.max("size").alias("copied_block"))

    same = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    joined = rows.withColumns({"same": same, "lines": F.split("text", "\n")}).join(spans.join(blocks, "row"), "row", "left")
    n_lines = F.size("lines")
    is_run = n_lines >= min_lines if min_lines else (n_lines > 1) | F.col("text").rlike(r"(?U)\S")
    again = (F.col("same") > 1) & is_run  # the whole text stands in an equal row
    doublings = F.length(F.bin(F.floor(n_lines / least))) - 1
    return joined.select(
        "id",
        n_lines.cast("long").alias("n_lines"),
        F.when(again, n_lines).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(again, "").when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(_without(F.col("lines"), F.col("spans")), "\n")).alias("text"),
        F.when(again, least * F.pow(F.lit(2), doublings)).otherwise(F.coalesce("copied_block", F.lit(0))).cast("long").alias("copied_block"),
    )
