"""64-bit hashes of words and word windows, computed for a whole text at once.

A word is a run of bytes other than ASCII white space. The hash of any span is
a difference of running sums (a polynomial in a fixed odd base modulo 2**64),
so hashing all windows of a text costs the same whatever their length. Values
do not depend on the process or machine.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if "power" not in _tables or len(_tables["power"]) < n:
        size = max(1 << 16, 1 << n.bit_length())
        for name, base in (("power", BASE), ("inverse", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["power"], _tables["inverse"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words of ``data``."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    power, inverse = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes, spans: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """One hash per word of ``data``."""
    starts, ends = spans or word_spans(data)
    return _span_hashes(_BYTES[np.frombuffer(data, np.uint8)], starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; empty when there are fewer."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return _span_hashes(hashes, starts, starts + size)
