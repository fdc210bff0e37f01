"""Marks of ids in a bitmap of fixed size, to thin out a table before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bitmaps of 32,768 bits (4 KiB) each: 16 MiB, however many ids are marked.
BITMAPS, BITS = 4096, 32768


def rows_with_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``ids``.

    No row whose id is in ``ids`` is lost, so an inner join with ``ids`` gives
    the same result as before, but shuffles less.  Rows that share a mark with
    such an id stay too: one in a hundred at a million ids, most at a billion.
    Rows with a null id may stay or go.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITMAPS * BITS))
    bitmap, bit = F.floor(place / BITS), place % BITS
    marks = ids.select(bitmap.alias("_bitmap"), bit.alias("_bit")).groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bitmap", bitmap).join(F.broadcast(marks), "_bitmap")
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)
