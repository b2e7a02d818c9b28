"""A filter of fixed size that tells which whole numbers may belong to a set.

It is used before a join, to leave out most rows that cannot match.  Its size does
not depend on the data: a very large set fills it, and then it lets every row
through.  The join after it decides alone, so results never depend on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_BUCKET_BYTES = 4096


def build_filter(numbers: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """Bitmap with a bit for each value of ``column`` modulo ``bits`` (a power of two)."""
    bit = F.pmod(F.col(column), F.lit(bits)) + 1
    found = (numbers.where(F.col(column).isNotNull())
             .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap")))
    out = np.zeros(max(bits // 8, _BUCKET_BYTES), np.uint8)
    for bucket, bitmap in found.collect():
        start = (bucket - 1) * _BUCKET_BYTES
        out[start:start + _BUCKET_BYTES] = np.frombuffer(bitmap, np.uint8)
    return out


def may_contain(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``numbers`` may belong to the set; true for all that do."""
    bit = numbers.astype(np.int64) & np.int64(8 * len(bitmap) - 1)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
