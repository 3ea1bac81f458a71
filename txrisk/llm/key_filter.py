"""A blocked Bloom filter over 64-bit hashes, used to drop non-matching keys before a shuffle.

The filter has no false negatives. Its size is capped, so the false positive rate rises for very
large key sets, which affects performance but not correctness.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SLOTS = 1 << 22

_KEYS_PER_SLOT = 5

# The six key bits at each of these offsets select one bit in the key's slot.
_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyFilter":
        """Build a filter from the `key` column of a materialized DataFrame."""
        slots = np.zeros(min(df.count() // _KEYS_PER_SLOT + 1, MAX_SLOTS), np.int64)
        bits = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), _bit_position(key, shift)
            )
            for shift in _SHIFTS
        )
        by_slot = df.groupBy(F.pmod(key, F.lit(len(slots))).cast("int").alias("slot"))
        slot_masks = by_slot.agg(
            F.bit_or(reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)).alias("mask")
        ).toArrow()
        slots[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
        return cls(slots)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = self.slots[keys % len(self.slots)]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _SHIFTS:
            all_bits_set &= masks >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)


def _bit_position(key: str, shift: int) -> Column:
    return F.shiftright(key, shift).bitwiseAND(63).cast("int")
