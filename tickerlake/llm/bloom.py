"""A size-bounded Bloom filter for pruning non-matching hashes before a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

MAX_BITS = 1 << 28
# At this member count, the largest filter has a false positive rate of about 1 in 7.
USEFUL_MEMBERS = MAX_BITS // 4

_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """Membership filter with no false negatives. False positives rise past a few million items."""

    cells: np.ndarray

    @classmethod
    def of(
        cls, rows: DataFrame, hash_column: str, bits_per_member: int = 128
    ) -> "BloomFilter":
        """Build a filter from uniformly distributed 64-bit hashes, aggregating bits in Spark."""
        num_bits = min(
            MAX_BITS, 64 << (rows.count() * bits_per_member // 64).bit_length()
        )
        bit_indices = (
            shiftrightunsigned(hash_column, shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
        nonzero_cells = (
            rows.select(explode(array(*bit_indices)).alias("bit"))
            .groupBy(shiftright("bit", 6).cast("int").alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_indices = (hashes[candidates] >> shift).view(np.int64) & (
                len(self.cells) * 64 - 1
            )
            candidates = candidates[
                (self.cells[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ]
        return candidates

    def may_hold(self, hashes: Column) -> Column:
        """Check whether each hash may be in the filter. Only the hash column is sent to Python."""

        def probe(batch: pa.Array) -> pa.Array:
            is_candidate = np.zeros(len(batch), bool)
            is_candidate[self.find(batch.to_numpy().view(np.uint64))] = True
            return pa.array(is_candidate)

        return arrow_udf(probe, "boolean")(hashes)
