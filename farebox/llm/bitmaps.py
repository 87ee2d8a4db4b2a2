"""Sets of small numbers as bitmaps that Spark builds and every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bits of a bitmap (64 MB), whatever the size of the data.
MOST_BITS = 29
_PIECE_BITS = 15


def bits_for(rows: int, share: int) -> int:
    """Exponent of a bitmap's size for ``share`` bits a row, from 2**16 to 2**MOST_BITS bits."""
    return min(max(int(rows * share).bit_length(), 16), MOST_BITS)


def bitmap(df: DataFrame, number: Column, bits: int) -> np.ndarray:
    """A bitmap of 2**bits bits in which the bit of every value of ``number`` (below 2**bits) is set.

    Spark builds it in pieces of 4 KB, so the driver gets 2**bits / 8 bytes at most.
    """
    bit = number + 1  # pieces are numbered from 1
    pieces = (df.groupBy(F.bitmap_bucket_number(bit).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bytes")))
    out = np.zeros((max(1, 2 ** (bits - _PIECE_BITS)), 2 ** (_PIECE_BITS - 3)), np.uint8)
    for piece, held in pieces.toLocalIterator():
        out[piece - 1] = np.frombuffer(held, np.uint8)
    return out.reshape(-1)


def is_set(held: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether the bit of each number is set."""
    return (held[numbers >> 3] >> (numbers & 7).astype(np.uint8)) & 1 == 1
