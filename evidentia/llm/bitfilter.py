"""A bit map of fixed size over 64-bit fingerprints, to send to every task.

It may take a value for a member that is none, never the reverse. Its size
doesn't grow with the data: as it fills up, it only filters less.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def bit_filter(values: DataFrame, column: str) -> Broadcast:
    """Broadcast map of the low bits of a long column."""
    slot = F.col(column).bitwiseAND((1 << BITS) - 1) + 1
    parts = values.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for part, body in parts.collect():
        bits[(part - 1) * len(body) : part * len(body)] = np.frombuffer(body, np.uint8)
    return values.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: Broadcast, values: np.ndarray) -> np.ndarray:
    """Which of the fingerprints may be in the map."""
    slot = values & np.uint64((1 << BITS) - 1)
    return (bits.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
