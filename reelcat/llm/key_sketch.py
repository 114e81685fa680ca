"""Telling rows that surely lack a partner from those that may have one, before a join.

A join with many keys shuffles all rows of both sides. If the rows hold whole
texts and few of them have a partner, a sketch of the keys spares the others the
way: each key sets one of ``BITS`` bits, and rows whose bit is not set match none.
The sketch has at most 4 MB for any number of keys. The more keys, the more rows
pass it by chance, so the join itself must follow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def _bit(key: str | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def sketch_of(keys: DataFrame, key: str) -> DataFrame:
    """The bits that the values of one column set, nulls included, as rows of 4 KB."""
    bit = _bit(key)
    return keys.groupBy(F.bitmap_bucket_number(bit).alias("sketch_row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("sketch_bits"))


def split_by_sketch(rows: DataFrame, key: str, sketch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among the keys of the sketch, and those whose key is not."""
    place = F.bitmap_bit_position(_bit(f"row.{key}"))
    byte = F.conv(F.hex(F.substring("sketch_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.call_function("getbit", byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = (rows.select(F.struct("*").alias("row")).withColumn("sketch_row", F.bitmap_bucket_number(_bit(f"row.{key}")))
              .join(F.broadcast(sketch), "sketch_row", "left"))
    return marked.where(is_set).select("row.*"), marked.where(~is_set).select("row.*")
