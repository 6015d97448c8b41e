"""Picking documents by very many ids without shuffling all texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_WORDS = 1 << 17  # rows of the bit map that sorts out texts without candidates


def perhaps_among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is in ``ids`` (column node), and a few more; their texts aren't shuffled.

    Every id sets a bit in one of ID_WORDS numbers, so what is broadcast has a
    fixed bound. With very many ids more of the others pass.
    """
    def place(name: str) -> tuple[Column, Column]:
        h = F.xxhash64(name)
        return h.bitwiseAND(F.lit(ID_WORDS - 1)), F.shiftrightunsigned(h, 58).cast("int")

    word, bit = place("node")
    bits = ids.select(word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.call_function("shiftleft", "one", "bit")).alias("bits"))
    word, bit = place("doc_id")
    return documents.join(F.broadcast(bits), word == F.col("word")).where(
        F.getbit("bits", bit) == 1).select(documents.columns)
