"""Blocked Bloom filters as small tables: a way to leave rows where they are before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.tables import column_name

#: A filter has this many blocks of four 64-bit words, 4 MB in all, however many keys it holds.
#: It rules out less as it fills up, and the exact joins behind it then see more rows.
BLOCKS = 1 << 17
WORDS = 4


def _bits(key: Column) -> tuple[Column, list[Column]]:
    """The block of a 64-bit hash, and one bit in each of the block's words."""
    return F.shiftrightunsigned(key, 47), [F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]


def bloom_filter(keys: DataFrame) -> DataFrame:
    """(block, words) of the 64-bit hashes in column ``key``: at most ``BLOCKS`` rows."""
    block, bits = _bits(F.col("key"))
    words = [F.call_function("shiftleft", F.expr("1L"), b).alias(f"word{i}") for i, b in enumerate(bits)]
    merged = keys.select(block.alias("block"), *words).groupBy("block").agg(*(F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)))
    return merged.select("block", F.array(*(f"word{i}" for i in range(WORDS))).alias("words"))


def with_possible(rows: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false where ``key`` is surely not in ``keys``, or null."""
    at, words = column_name(rows, "block", [name]), column_name(rows, "words", [name])
    block, bits = _bits(key)
    table = F.broadcast(bloom_filter(keys).withColumnsRenamed({"block": at, "words": words}))
    found = F.lit(True)
    for i, bit in enumerate(bits):
        found = found & (F.call_function("shiftright", F.col(words)[i], bit).bitwiseAND(F.lit(1)) == 1)
    return rows.withColumn(at, block).join(table, at, "left").withColumn(name, F.coalesce(found, F.lit(False))).drop(at, words)
