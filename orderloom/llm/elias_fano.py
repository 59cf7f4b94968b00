"""Elias-Fano encoding of non-decreasing integer sequences, with vectorised search.

The low ``width`` bits of each value are bit-packed. The high bits are stored in unary: value i
sets bit ``(value >> width) + i`` of a bit vector. This takes about 2 + log2(mean gap) bits per value.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MAX_WIDTH = 56
"""Maximum low-bit width, chosen so that one unaligned 64-bit read can fetch a value's low bits."""

_VALUES_PER_BATCH = 2**16
_SET_BIT_POSITIONS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
).astype(np.uint8)


def _select(
    words: np.ndarray, prefix_counts: np.ndarray, ranks: np.ndarray, invert: bool
) -> np.ndarray:
    """Return the positions of the 1 bits (0 bits if ``invert``) with the given ranks."""
    word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
    word = ~words[word_idx] if invert else words[word_idx]
    rank = (ranks - prefix_counts[word_idx]).astype(np.uint8)
    bit_offset = np.zeros(len(word_idx), np.uint8)
    for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
        low_popcount = np.bitwise_count(word.astype(dtype))
        in_upper_half = (low_popcount <= rank).view(np.uint8)
        word = (word >> (in_upper_half * half_width)).astype(dtype)
        rank -= in_upper_half * low_popcount
        bit_offset += in_upper_half * half_width
    return 64 * word_idx + (bit_offset + _SET_BIT_POSITIONS[word, rank])


@dataclass(frozen=True)
class EliasFano:
    """A view over 64-bit ``words`` laid out as: width, number of low words, low words, high words."""

    words: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode ``values``, which must be non-empty, non-negative and non-decreasing."""
        width = min(int(values[-1] // len(values) // 2).bit_length(), _MAX_WIDTH)
        low_words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        high_bits = np.zeros(
            64 * (((values[-1] >> width) + len(values)) // 64 + 2), bool
        )
        for start in range(0, len(values), _VALUES_PER_BATCH):
            batch = values[start : start + _VALUES_PER_BATCH].astype(np.uint64)
            indices = np.arange(start, start + len(batch), dtype=np.uint64)
            bit_offsets = indices * width
            lows = batch & ((1 << width) - 1)
            np.add.at(low_words, bit_offsets >> 6, lows << (bit_offsets & 63))
            np.add.at(
                low_words,
                (bit_offsets >> 6) + 1,
                lows >> 1 >> (63 - (bit_offsets & 63)),
            )
            high_bits[(batch >> width) + indices] = True
        high_words = np.packbits(high_bits, bitorder="little").view("<u8")
        return cls(
            np.concatenate(
                [np.array([width, len(low_words)], np.uint64), low_words, high_words]
            )
        )

    @property
    def _width(self) -> int:
        return int(self.words[0])

    @property
    def _high(self) -> np.ndarray:
        return self.words[2 + int(self.words[1]) :]

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self._high), dtype=np.int64)]
        )

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        unaligned_words = np.ndarray(
            8 * int(self.words[1]) - 7, "<i8", self.words, offset=16, strides=(1,)
        )
        return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        highs = _select(self._high, self._ones_before, indices, invert=False) - indices
        return (highs << self._width) | self._lows(indices)

    def _count_below(self, highs: np.ndarray) -> np.ndarray:
        """Count the values whose high bits are less than each of ``highs``."""
        ranks = np.clip(highs - 1, 0, self._zeros_before[-1] - 1)
        return np.where(
            highs > 0,
            _select(self._high, self._zeros_before, ranks, invert=True) - ranks,
            0,
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        highs = targets >> self._width
        lows = targets & ((1 << self._width) - 1)
        first = self._count_below(highs)
        end = self._count_below(highs + 1)
        active = np.flatnonzero(first < end)
        lower = first[active]
        count = (end - first)[active]
        target_lows = lows[active]
        while len(active):
            half = count >> 1
            is_below = self._lows(lower + half) < target_lows
            first[active] = lower = lower + is_below * (half + 1)
            count = (count - is_below) >> 1
            pending = np.flatnonzero(count > 0)
            active = active[pending]
            lower = lower[pending]
            count = count[pending]
            target_lows = target_lows[pending]
        return first, (first < end) & (self._lows(first) == lows)
