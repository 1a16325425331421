"""Hashes of many overlapping stretches of bytes at once, and anchors shared by equal stretches.

A stretch's hash is the difference of two entries of a running polynomial sum, so any number of
stretches of a buffer, of any lengths, is hashed in a few NumPy passes. Equal stretches have equal
hashes wherever they stand. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
POSITION_BITS = 20
MAX_UNITS = 1 << POSITION_BITS
"""Most units (bytes or words) of one buffer that anchors can be found in."""

_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, grown as longer buffers come."""
    if len(_powers["up"]) < size:
        size = max(size, 1 << 16)
        for name, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class StretchHasher:
    """Hashes stretches ``[start, end)`` of one buffer."""

    def __init__(self, buffer: np.ndarray):
        up, self._down = _power_tables(len(buffer) + 1)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[buffer] * up[: len(buffer)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def fixed(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position that has as many."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (in place)."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` grams, the position of its first least gram.

    Equal runs pick the same gram at the same place within them, so two documents that share a long
    stretch share an anchor. ``grams`` holds at most ``MAX_UNITS`` hashes.
    """
    if len(grams) < width:
        return np.empty(0, np.int64)
    low = np.uint64(MAX_UNITS - 1)
    keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    return (sliding_minimum(keyed, width) & low).astype(np.int64)
