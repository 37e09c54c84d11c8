"""Exact duplicates: salted groups of equal texts, merged in three steps.

Copies are first combined inside each input partition, then within a salted
group, then across the salts.  Every step groups by the whole text, packed
with a deterministic compressor, so equal digests alone never merge two texts
and a text that fills a third of the table reaches the last step as one row
per salt.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from tessera.llm.text import as_bytes


@F.arrow_udf(StructType().add("sha256", StringType()).add("packed", BinaryType()))
def _content(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=3, write_checksum=False).compress
    digests, packed = [], []
    for text in as_bytes(texts):
        text = text.lower()
        digests.append(hashlib.sha256(text).hexdigest())
        packed.append(pack(text))
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.string()), pa.array(packed, pa.binary())], ["sha256", "packed"]
    )


@F.arrow_udf(StringType())
def _digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.lower()).hexdigest() for text in as_bytes(texts)], pa.string())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The row with the largest id stays.  Rows without an id lose
    against any other and have a null ``keep_id`` only if the whole group
    lacks ids.  Of repeated rows with the same id and text one stays.  Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    local = rows.select("id", _content("text").alias("c"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    # the first aggregation combines copies inside each partition before it shuffles
    salted = local.groupBy("c.sha256", "c.packed", "salt").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    winners = salted.groupBy("sha256", "packed").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    members = rows.select("id", _digest("text").alias("sha256")).groupBy("id", "sha256").agg(F.count(F.lit(1)).alias("n"))
    return (
        members.join(winners.select("sha256", "keep_id", "group_size"), "sha256")
        .select("*", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
        .select(
            "id",
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.col("sha256").alias("text_sha256"),
        )
    )
