"""A set of hashes kept in a fixed number of bits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashBits:
    """Tells which hashes may be in the set: it never misses one, and rarely adds one."""

    def __init__(self, hashes: DataFrame, bits: int):
        """Spark combines the bits of the column ``hash``; the driver gets at most one row per 64 bits."""
        bucket = F.shiftrightunsigned("hash", 64 - bits)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bucket % 64).cast("int"))
        masks = (hashes.select(F.shiftright(bucket, 6).alias("place"), mask.alias("mask"))
                 .groupBy("place").agg(F.bit_or("mask").alias("mask")).toArrow())
        self.shift = np.uint64(64 - bits)
        self.words = np.zeros(1 << bits - 6, dtype=np.uint64)
        self.words[masks.column("place").to_numpy()] = masks.column("mask").to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bucket = hashes >> self.shift
        return (self.words[bucket >> np.uint64(6)] >> (bucket & np.uint64(63)) & np.uint64(1)).astype(bool)
