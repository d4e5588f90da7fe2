"""A counting quotient filter using the rank-and-select layout of Pandey et al. (2017), with bulk build and merge."""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_LOAD = 0.9
# Remainder bits, quotient bits, bytes per count and number of slots.
_HEADER = "<BBBQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints. The high bits (quotient) select the home slot; the low bits (remainder) are stored.

    Remainders with the same quotient form a sorted run of slots, starting at their home slot or shifted right by
    earlier runs. The n-th set bit in ``occupied`` corresponds to the n-th set bit in ``run_ends``, so every fingerprint
    can be fully reconstructed. A count of zero marks an empty slot.
    """

    remainder_bits: int
    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "CountingQuotientFilter":
        """Build a filter from unsigned 64-bit fingerprints that use only their lowest ``bits`` bits."""
        return cls.of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "CountingQuotientFilter":
        """Build a filter from distinct, ascending fingerprints, with just enough home slots for the load factor."""
        quotient_bits = min(bits, int(len(fingerprints) / _MAX_LOAD).bit_length())
        remainder_bits = bits - quotient_bits
        home_slots = (fingerprints >> remainder_bits).astype(np.int64)
        ranks = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(home_slots - ranks) + ranks
        num_slots = slots.max(initial=-1) + 1

        occupied = np.zeros(2**quotient_bits, bool)
        run_ends = np.zeros(num_slots, bool)
        remainders = np.zeros(num_slots, np.min_scalar_type(2**remainder_bits - 1))
        slot_counts = np.zeros(num_slots, np.min_scalar_type(counts.max(initial=0)))
        occupied[home_slots], run_ends[slots] = (
            True,
            np.diff(home_slots, append=-1) != 0,
        )
        remainders[slots], slot_counts[slots] = (
            fingerprints & np.uint64(2**remainder_bits - 1),
            counts,
        )
        return cls(
            remainder_bits, quotient_bits, occupied, run_ends, remainders, slot_counts
        )

    @classmethod
    def merged(
        cls, filters: Sequence["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge filters losslessly, summing their counts. Sizes may differ, but fingerprint widths must match."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # Each filter's items are already sorted, so the stable sort only has to merge sorted runs.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = fingerprints[1:] != fingerprints[:-1]
        totals = np.add.reduceat(counts[order], np.flatnonzero(is_first))
        return cls.of_sorted(fingerprints[is_first], totals, filters[0].bits)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        remainder_bits, quotient_bits, count_bytes, num_slots = struct.unpack_from(
            _HEADER, data
        )
        offset = struct.calcsize(_HEADER)
        num_quotients = 2**quotient_bits
        remainders = np.frombuffer(
            data, np.min_scalar_type(2**remainder_bits - 1), num_slots, offset
        )
        counts = np.frombuffer(
            data, f"u{count_bytes}", num_slots, offset + remainders.nbytes
        )
        flags = np.unpackbits(
            np.frombuffer(
                data, np.uint8, -1, offset + remainders.nbytes + counts.nbytes
            )
        ).view(bool)
        return cls(
            remainder_bits,
            quotient_bits,
            flags[:num_quotients],
            flags[num_quotients : num_quotients + num_slots],
            remainders,
            counts,
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER,
            self.remainder_bits,
            self.quotient_bits,
            self.counts.itemsize,
            len(self.counts),
        )
        flags = np.packbits(np.concatenate([self.occupied, self.run_ends]))
        return (
            header + self.remainders.tobytes() + self.counts.tobytes() + flags.tobytes()
        )

    @property
    def bits(self) -> int:
        return self.quotient_bits + self.remainder_bits

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slots = np.flatnonzero(self.counts)
        is_run_end = self.run_ends[slots]
        quotients = np.flatnonzero(self.occupied)[
            np.cumsum(is_run_end) - is_run_end
        ].astype(np.uint64)
        return quotients << self.remainder_bits | self.remainders[slots], self.counts[
            slots
        ].astype(np.int64)

    def sections(self, section_bits: int) -> dict[int, "CountingQuotientFilter"]:
        """Partition fingerprints by their top ``section_bits`` bits, mapping each prefix to a filter of the low bits."""
        fingerprints, counts = self.items()
        bits = self.bits - section_bits
        prefixes, starts = np.unique(fingerprints >> bits, return_index=True)
        partitions = zip(
            np.split(fingerprints & np.uint64(2**bits - 1), starts[1:]),
            np.split(counts, starts[1:]),
        )
        return {
            prefix: self.of_sorted(*partition, bits)
            for prefix, partition in zip(prefixes.tolist(), partitions)
        }
