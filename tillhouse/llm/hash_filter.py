"""A fixed-size bitmap of hashes that is safe to broadcast regardless of how many hashes it contains."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftrightunsigned


@dataclass(frozen=True)
class HashFilter:
    """A single-hash Bloom filter. It has no false negatives; the false positive rate is the fraction of bits set."""

    table: Broadcast

    @classmethod
    def build(cls, df: DataFrame, column: str, size_bytes: int) -> "HashFilter":
        """Build the filter, aggregating bits on the executors so at most ``size_bytes / 8`` rows are collected."""
        bitmap = np.zeros(size_bytes // 8, np.int64)
        word_index = (shiftrightunsigned(column, 6) % len(bitmap)).alias("cell")
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(column, lit(64)).cast("int")
        )
        bitmap_words = (
            df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
        )
        bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64)))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bitmap = self.table.value
        return (
            (bitmap[((hashes >> 6) % len(bitmap)).view(np.int64)] >> (hashes & 63)) & 1
        ).astype(bool)
