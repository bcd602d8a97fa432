"""Counting quotient filters: exact counts of phrases in little space, which merge like sorted lists.

A phrase of word ids is one whole number. An invertible permutation spreads these numbers evenly, so their leading bits
(the quotient) need not be stored: entries lie in order, and each quotient only says how many entries it has. The rest of
the number (the remainder) is stored in full, which makes the counts exact and lets every phrase be recovered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEYS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9), np.uint64(0xD6E8FEB86659FD93))


def _scrambled(values: np.ndarray, key: np.uint64, bits: int) -> np.ndarray:
    mixed = (values + key) * _KEYS[0]
    mixed ^= mixed >> np.uint64(29)
    return (mixed * key) >> np.uint64(64 - bits)


@dataclass(frozen=True)
class Layout:
    """Widths in bits of a phrase's two halves, for phrases of ``words`` ids of ``id_bits`` (32 at most) each."""

    words: int
    id_bits: int

    @property
    def high(self) -> int:
        return self.id_bits * (self.words // 2 + self.words % 2)

    @property
    def low(self) -> int:
        return self.id_bits * (self.words // 2)

    def permuted(self, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of the permuted numbers of phrases, given one array of ids per place."""
        cut = self.words - self.words // 2
        high, low = (np.zeros(len(columns[0]), np.uint64) for _ in range(2))
        for place, column in enumerate(columns):
            half = high if place < cut else low
            half <<= np.uint64(self.id_bits)
            half |= column.astype(np.uint64)
        for step, key in enumerate(_KEYS):
            if step % 2:
                low ^= _scrambled(high, key, self.low)
            else:
                high ^= _scrambled(low, key, self.high)
        return high, low

    def phrases(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The word ids, one row per phrase, of permuted numbers."""
        high, low = high.copy(), low.copy()
        for step, key in reversed(list(enumerate(_KEYS))):
            if step % 2:
                low ^= _scrambled(high, key, self.low)
            else:
                high ^= _scrambled(low, key, self.high)
        cut, mask = self.words - self.words // 2, np.uint64((1 << self.id_bits) - 1)
        halves = [(high, cut - 1 - place) for place in range(cut)] + [(low, self.words - cut - 1 - place) for place in range(self.words - cut)]
        return np.stack([(half >> np.uint64(self.id_bits * shift)) & mask for half, shift in halves], axis=1).astype(np.int64)


def counted(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None, low_bits: int, high_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers in rising order without repeats, and how often each occurs."""
    if high_bits + low_bits <= 64:
        whole = (high << np.uint64(low_bits)) | low
        if counts is None:
            whole.sort()
        else:
            order = np.argsort(whole)
            whole, counts = whole[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], whole[1:] != whole[:-1]])[: len(whole)])
        high, low = whole >> np.uint64(low_bits), whole & np.uint64((1 << low_bits) - 1)
    else:
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        counts = None if counts is None else counts[order]
        starts = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[: len(high)])
    totals = np.diff(np.append(starts, len(high))) if counts is None else np.add.reduceat(counts, starts) if len(starts) else counts
    return high[starts], low[starts], totals.astype(np.int64)


def _narrow(values: np.ndarray, bits: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)]).tobytes()


def _wide(data: memoryview, size: int, bits: int) -> tuple[np.ndarray, memoryview]:
    width = -(-bits // 8)
    values = np.zeros((size, 8), np.uint8)
    values[:, :width] = np.frombuffer(data[: size * width], np.uint8).reshape(size, width)
    return values.view("<u8").reshape(-1), data[size * width :]


def _columns(rest: int, low: int) -> list[int]:
    """Widths in bits of the stored columns for the two parts of a remainder, which share one column if it can hold both."""
    return [rest + low] if rest + low <= 64 else [rest, low]


def write_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, layout: Layout, part_bits: int) -> bytes:
    """A filter of sorted numbers that share their ``part_bits`` leading bits.

    It has about one quotient for eight entries. Most phrases occur once, so a bit says which do; other counts are stored.
    """
    free = layout.high - part_bits
    quotient_bits = min(free, max(0, len(high).bit_length() - 3))
    rest = free - quotient_bits
    quotients = ((high & np.uint64((1 << free) - 1)) >> np.uint64(rest)).astype(np.int64)
    runs = np.bincount(quotients, minlength=1 << quotient_bits)
    run_bits, count_bits = (max(8, int(numbers.max()).bit_length()) for numbers in (runs, counts))
    high = high & np.uint64((1 << rest) - 1)
    columns = _columns(rest, layout.low)
    parts = [(high << np.uint64(layout.low)) | low] if len(columns) == 1 else [high, low]
    head = np.array([len(high), quotient_bits, run_bits, count_bits], "<u8").tobytes()
    body = [_narrow(part, bits) for part, bits in zip(parts, columns, strict=True)]
    return b"".join([head, _narrow(runs, run_bits), *body, np.packbits(counts > 1).tobytes(), _narrow(counts[counts > 1], count_bits)])


def read_filter(data: bytes, layout: Layout, part: int, part_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers and counts of a filter written for the given leading bits."""
    size, quotient_bits, run_bits, count_bits = np.frombuffer(data[:32], "<u8").tolist()
    rest = layout.high - part_bits - quotient_bits
    runs, left = _wide(memoryview(data)[32:], 1 << quotient_bits, run_bits)
    parts = []
    for bits in _columns(rest, layout.low):
        values, left = _wide(left, size, bits)
        parts.append(values)
    high, low = parts if len(parts) == 2 else (parts[0] >> np.uint64(layout.low), parts[0] & np.uint64((1 << layout.low) - 1))
    often = np.unpackbits(np.frombuffer(left[: -(-size // 8)], np.uint8), count=size).astype(bool)
    counts = np.ones(size, np.int64)
    counts[often] = _wide(left[-(-size // 8) :], int(often.sum()), count_bits)[0].astype(np.int64)
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), runs.astype(np.int64))
    return high | ((quotients | np.uint64(part << quotient_bits)) << np.uint64(rest)), low, counts
