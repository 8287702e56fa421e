"""A compact filter of wanted ids, to drop most other rows before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap, as Spark's bitmap functions make them, and bits for each wanted id.
BITMAP_BITS, BITS_PER_ID = 32768, 16
#: Most bitmaps of a filter; all together take 32 MB, which bounds what is broadcast.
MOST_BITMAPS = 8192


def _place(doc_id: Column, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(bitmaps * BITMAP_BITS))


def probably_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``wanted`` (doc_id), and a few others.

    Of the other rows about one in 16 passes while at most 16 million ids are wanted. With
    more ids more rows pass, but never is a wanted one lost, so an exact join must follow.
    ``wanted`` is read twice and should be a saved table.
    """
    bitmaps = min(MOST_BITMAPS, wanted.count() * BITS_PER_ID // BITMAP_BITS + 1)
    place = _place(F.col("doc_id"), bitmaps)
    marks = wanted.select(F.call_function("div", place, F.lit(BITMAP_BITS)).alias("_part"), (place % BITMAP_BITS).alias("bit")) \
        .groupBy("_part").agg(F.bitmap_construct_agg("bit").alias("_marks"))
    bit = place % BITMAP_BITS
    byte = F.conv(F.hex(F.substring(F.col("_marks"), F.call_function("div", bit, F.lit(8)).cast("int") + 1, F.lit(1))), 16, 10)
    hit = F.call_function("shiftright", byte.cast("int"), (bit % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    return rows.withColumn("_part", F.call_function("div", place, F.lit(BITMAP_BITS))) \
        .join(F.broadcast(marks), "_part").where(hit).select(rows.columns)
