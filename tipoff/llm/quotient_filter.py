"""Lossless counting quotient filters, used as the wire format for n-gram counts.

An n-gram's word ids are packed into 64-bit limbs and passed through an invertible hash to produce
its *fingerprint*. The leading bits select a shard, the next bits form the quotient, and the rest are
stored as the remainder, so the n-gram can be recovered. Quotients are not stored but derived from
two bit vectors. See Pandey et al., "A General-Purpose Counting Filter", SIGMOD 2017.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple, Self

import numpy as np

from tipoff.llm.parts import mixed

# SplitMix64 multipliers. They are odd, so they are invertible modulo any power of two.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & np.uint64((1 << bits) - 1)


@dataclass(frozen=True)
class NgramCodec:
    """An invertible mapping from n-grams (`n_words` ids of `id_bits` bits each) to fingerprints."""

    n_words: int
    id_bits: int

    @property
    def _words_by_limb(self) -> list[tuple[int, ...]]:
        return list(batched(range(self.n_words), 64 // self.id_bits))

    @property
    def limb_bits(self) -> list[int]:
        """The bit width of each fingerprint limb."""
        return [len(positions) * self.id_bits for positions in self._words_by_limb]

    def _salt(self, tail_limbs: Sequence[np.ndarray]) -> np.ndarray | int:
        return reduce(mixed, [*tail_limbs, 0]) >> 64 - self.limb_bits[0]

    def fingerprints(self, word_ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams, given as one id array per position, as fingerprints with one row per limb."""
        head, *tail = (
            sum(
                word_ids[pos].astype(np.uint64) << i * self.id_bits
                for i, pos in enumerate(positions)
            )
            for positions in self._words_by_limb
        )
        bits = self.limb_bits[0]
        head ^= self._salt(tail)
        for multiplier in _MULTIPLIERS:
            head = _low_bits((head ^ head >> (bits + 1) // 2) * multiplier, bits)
        return np.stack([head, *tail])

    def n_grams(self, fingerprints: np.ndarray) -> np.ndarray:
        """Decode fingerprints into one row of word ids per n-gram."""
        (head, *tail), bits = fingerprints, self.limb_bits[0]
        for multiplier in reversed(_MULTIPLIERS):
            head = _low_bits(head * pow(multiplier, -1, 1 << bits), bits)
            head ^= head >> (bits + 1) // 2
        word_ids = [
            _low_bits(limb >> i * self.id_bits, self.id_bits)
            for limb, positions in zip(
                [head ^ self._salt(tail), *tail], self._words_by_limb
            )
            for i in range(len(positions))
        ]
        return np.stack(word_ids, axis=1).astype(np.int64)


class FingerprintCounts(NamedTuple):
    """Distinct fingerprints in ascending order, one per column, and their counts."""

    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(
        cls, fingerprints: np.ndarray, counts: np.ndarray, sort: str = "quicksort"
    ) -> Self:
        """Group by fingerprint and sum the counts."""
        order = fingerprints[0].argsort(kind=sort)
        if len(fingerprints) > 1:
            # The first limb is a hash of all limbs, so sorting by it leaves few ties to break.
            is_tied = np.diff(fingerprints[0][order]) == 0
            tied = np.flatnonzero(np.append(is_tied, False) | np.append(False, is_tied))
            order[tied] = order[tied][np.lexsort(fingerprints[::-1, order[tied]])]
        sorted_fingerprints = fingerprints.take(order, axis=1)
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = (
            sorted_fingerprints[:, 1:] != sorted_fingerprints[:, :-1]
        ).any(axis=0)
        starts = np.flatnonzero(is_group_start)
        return cls(
            sorted_fingerprints.take(starts, axis=1),
            np.add.reduceat(counts[order], starts),
        )

    @classmethod
    def merged(cls, partial_counts: Iterable[Self]) -> Self:
        """Merge partial counts. The stable sort detects the sorted runs and only has to merge them."""
        fingerprints, counts = zip(*partial_counts)
        return cls.summed(
            np.hstack(fingerprints), np.concatenate(counts), sort="stable"
        )


def _quotient_bits(size: int, available_bits: int) -> int:
    return min(size.bit_length(), available_bits)


def _pack_uints(values: np.ndarray, bits: int) -> bytes:
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : (bits + 7) // 8]
        .tobytes()
    )


def _unpack_uints(data: bytes, size: int) -> np.ndarray:
    width = len(data) // max(size, 1)
    padded = np.zeros((size, 8), np.uint8)
    padded[:, :width] = np.frombuffer(data, np.uint8).reshape(size, width)
    return padded.view("<u8").reshape(-1)


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))


class QuotientFilter(NamedTuple):
    """Fingerprints whose leading `shard_bits` bits equal `shard`, stored in `size` contiguous slots.

    `occupied` has one bit per quotient, and `run_ends` marks the last slot of each quotient's run.
    `remainders` stores the slots limb by limb. Only slots flagged in `repeated` have a counter.
    """

    shard: int
    shard_bits: int
    size: int
    occupied: bytes
    run_ends: bytes
    remainders: list[bytes]
    repeated: bytes
    counters: bytes

    @classmethod
    def per_shard(
        cls, counts: FingerprintCounts, codec: NgramCodec, shard_bits: int
    ) -> Iterator[Self]:
        """Encode the counts as one filter per non-empty shard."""
        shard_bits = min(shard_bits, codec.limb_bits[0])
        available_bits = codec.limb_bits[0] - shard_bits
        shards = (counts.fingerprints[0] >> available_bits).astype(np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(shards, prepend=-1)), len(shards)]
        ):
            head, *tail = counts.fingerprints[:, start:stop]
            size = len(head)
            slot_counts = counts.counts[start:stop]
            remainder_bits = available_bits - _quotient_bits(size, available_bits)
            quotients = (_low_bits(head, available_bits) >> remainder_bits).astype(
                np.int64
            )
            occupied = np.zeros(1 << available_bits - remainder_bits, bool)
            occupied[quotients] = True
            remainders = [_low_bits(head, remainder_bits), *tail]
            yield cls(
                int(shards[start]),
                shard_bits,
                size,
                np.packbits(occupied).tobytes(),
                np.packbits(np.diff(quotients, append=-1) != 0).tobytes(),
                list(
                    map(_pack_uints, remainders, [remainder_bits, *codec.limb_bits[1:]])
                ),
                np.packbits(slot_counts > 1).tobytes(),
                _pack_uints(
                    slot_counts[slot_counts > 1], int(slot_counts.max()).bit_length()
                ),
            )

    def counts(self, codec: NgramCodec) -> FingerprintCounts:
        """Decode all fingerprints and counts in the filter."""
        available_bits = codec.limb_bits[0] - self.shard_bits
        run_lengths = np.diff(_set_bit_positions(self.run_ends), prepend=-1)
        quotients = np.repeat(
            _set_bit_positions(self.occupied).astype(np.uint64), run_lengths
        )
        limbs = np.stack(
            [_unpack_uints(packed_limb, self.size) for packed_limb in self.remainders]
        )
        limbs[0] |= quotients << available_bits - _quotient_bits(
            self.size, available_bits
        )
        limbs[0] |= np.uint64(self.shard << available_bits)
        slot_counts = np.ones(self.size, np.int64)
        repeated_slots = _set_bit_positions(self.repeated)
        slot_counts[repeated_slots] = _unpack_uints(self.counters, len(repeated_slots))
        return FingerprintCounts(limbs, slot_counts)
