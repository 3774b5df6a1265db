"""A counting quotient filter that is built and read in bulk.

The rank-and-select layout follows Pandey et al., "A General-Purpose Counting Filter" (2017).
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hiremarts.llm.arrays import changes, lengths_to_offsets, sum_by_key

_HEADER = struct.Struct("<BBQ")
_MAX_LOAD = 0.95


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints, each ``bits`` bits wide.

    A fingerprint's high bits (the quotient) index its home slot, and only the remainder is stored. Remainders with
    the same quotient form a sorted run at or after that slot. The n-th set bit in ``occupied`` gives the quotient of
    the run ending at the n-th set bit in ``run_ends``. A remainder with a count above 1 is followed by a counter slot.
    """

    bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(
        cls, bits: int, fingerprints: np.ndarray, counts: np.ndarray | None = None
    ) -> CountingQuotientFilter:
        """Build the smallest filter that fits the unsigned ``fingerprints`` and their ``counts`` (1 by default)."""
        distinct, counts = sum_by_key(
            fingerprints, np.ones_like(fingerprints) if counts is None else counts
        )
        has_counter = counts > 1
        packed_offsets = lengths_to_offsets(1 + has_counter)
        quotient_bits = min(
            bits, max(1, int(packed_offsets[-1] / _MAX_LOAD).bit_length())
        )
        remainder_bits = bits - quotient_bits
        quotients = (distinct >> np.uint64(remainder_bits)).astype(np.int64)
        slot_indices = packed_offsets[:-1] + np.maximum.accumulate(
            quotients - packed_offsets[:-1]
        )

        size = max(1 << quotient_bits, int(slot_indices.max(initial=0)) + 2)
        slots, (occupied, run_ends, counters) = np.zeros(size, np.uint64), np.zeros(
            (3, size), bool
        )
        slots[slot_indices] = distinct & np.uint64((1 << remainder_bits) - 1)
        slots[slot_indices[has_counter] + 1] = counts[has_counter]
        counters[slot_indices[has_counter] + 1] = True
        occupied[quotients] = True
        run_ends[(slot_indices + has_counter)[np.roll(changes(quotients), -1)]] = True
        return cls(bits, remainder_bits, slots, occupied, run_ends, counters)

    @classmethod
    def merged(
        cls, filters: Sequence[CountingQuotientFilter]
    ) -> CountingQuotientFilter:
        """Losslessly combine filters of any size by merging their sorted fingerprints and summing the counts."""
        (bits,) = {cqf.bits for cqf in filters}
        fingerprints, counts = zip(*(cqf.items() for cqf in filters))
        return cls.of(bits, np.concatenate(fingerprints), np.concatenate(counts))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_indices = np.cumsum(self.run_ends) - self.run_ends
        slot_indices = np.flatnonzero(
            (np.cumsum(self.occupied) > run_indices) & ~self.counters
        )
        quotients = np.flatnonzero(self.occupied)[run_indices[slot_indices]].astype(
            np.uint64
        )
        counts = np.where(
            self.counters[slot_indices + 1], self.slots[slot_indices + 1], np.uint64(1)
        )
        return (
            quotients << np.uint64(self.remainder_bits) | self.slots[slot_indices],
            counts,
        )

    def to_bytes(self) -> bytes:
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        return (
            _HEADER.pack(self.bits, self.remainder_bits, len(self.slots))
            + self.slots.tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        bits, remainder_bits, size = _HEADER.unpack_from(data)
        slots = np.frombuffer(data, np.uint64, size, _HEADER.size)
        flags = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=_HEADER.size + slots.nbytes),
            count=3 * size,
        )
        return cls(bits, remainder_bits, slots, *flags.view(bool).reshape(3, size))
