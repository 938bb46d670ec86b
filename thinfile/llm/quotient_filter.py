"""A counting quotient filter: a compact multiset of 64-bit fingerprints that supports lossless merging.

Based on Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017), but with the counters in a
separate array parallel to the slots. The leading bits of a fingerprint (its quotient) index its home slot and are not
stored. Remainders with the same quotient form a sorted run that starts at the home slot or the next free slot.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from thinfile.llm.arrays import run_start_mask

SCHEMA = "quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary"

_MAX_LOAD_FACTOR = 0.95


def _remainder_bytes(quotient_bits: int) -> int:
    return 8 - quotient_bits // 8


@dataclass(frozen=True)
class QuotientFilter:
    """A serialized filter with an occupied bit per quotient and a run-end bit, remainder and count per slot."""

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> "QuotientFilter":
        """Build the smallest filter that holds the unsigned fingerprints, summing the counts of duplicates."""
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        fingerprints = fingerprints[order][starts]
        counts = np.add.reduceat(counts[order], starts)

        bits = max(1, int(len(starts) / _MAX_LOAD_FACTOR).bit_length())
        quotients = (fingerprints >> (64 - bits)).view(np.int64)
        ranks = np.arange(len(starts))
        slots = np.maximum.accumulate(quotients - ranks) + ranks
        num_slots = slots.max(initial=0) + 1
        occupied = np.zeros(1 << bits, bool)
        run_ends = np.zeros(num_slots, bool)
        remainders = np.zeros(num_slots, "<u8")
        counters = np.zeros(num_slots, "<i8")
        occupied[quotients] = True
        run_ends[slots] = np.roll(run_start_mask(quotients), -1)
        remainders[slots], counters[slots] = fingerprints << bits >> bits, counts
        packed = remainders.view(np.uint8).reshape(num_slots, 8)[
            :, : _remainder_bytes(bits)
        ]
        return cls(
            bits,
            *(
                arr.tobytes()
                for arr in (
                    np.packbits(occupied),
                    np.packbits(run_ends),
                    packed,
                    counters,
                )
            )
        )

    @classmethod
    def merged(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters of any size, summing their counts.

        Each filter's entries are already sorted, so the stable sort only has to merge them.
        """
        fingerprints, counts = zip(*(qf.entries() for qf in filters))
        return cls.of(np.concatenate(fingerprints), np.concatenate(counts))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the fingerprints, in ascending order, and their counts. The k-th run maps to the k-th occupied bit."""
        counts = np.frombuffer(self.counts, "<i8")
        run_ends = np.unpackbits(
            np.frombuffer(self.run_ends, np.uint8), count=len(counts)
        )
        remainders = np.zeros((len(counts), 8), np.uint8)
        packed = np.frombuffer(self.remainders, np.uint8).reshape(len(counts), -1)
        remainders[:, : packed.shape[1]] = packed
        is_used = counts > 0
        run_idx = (np.cumsum(run_ends, dtype=np.int64) - run_ends)[is_used]
        quotients = np.flatnonzero(
            np.unpackbits(np.frombuffer(self.occupied, np.uint8))
        )[run_idx].view(np.uint64)
        return (quotients << (64 - self.quotient_bits)) | remainders.view("<u8")[
            is_used, 0
        ], counts[is_used]
