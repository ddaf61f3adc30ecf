"""Vectorised hashes of word and byte windows over many texts at once.

Texts are laid end to end in one byte buffer with a separator between them.
A running polynomial sum over the buffer gives the hash of any span as a
difference of two sums, so hashing every window costs a few array
operations, whatever the window's length. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

#: Texts are processed in runs of about this many bytes, which bounds the arrays.
RUN_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def _powers(base: int, n: int) -> np.ndarray:
    kept = _POWERS.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, RUN_BYTES + (1 << 16)), base, dtype=np.uint64)
        steps[0] = 1
        kept = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return kept[:n]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums of ``values``, one longer than the input."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``[start, end)``: equal contents have equal hashes."""
    inverse = _powers(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of the window of ``width`` values at every position."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((sums[width:] - sums[:n]) * _powers(_BASE_INVERSE, n))


def runs(texts: list[bytes], limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``limit`` bytes, one text at least."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One buffer with a line break before, between and after texts, and where each begins."""
    buffer = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.ones(len(texts) + 1, dtype=np.int64)
    np.cumsum(lengths + 1, out=begins[1:])
    begins[1:] += 1
    return buffer, begins


def byte_sums(buffer: np.ndarray) -> np.ndarray:
    return running_sums(_BYTE_VALUES[buffer])


def char_class(inside: bytes | None = None, outside: bytes | None = None) -> np.ndarray:
    """A table of 256 flags: the bytes ``inside``, or all but those ``outside``."""
    flags = np.full(256, inside is None)
    flags[np.frombuffer(inside if inside is not None else outside, dtype=np.uint8)] = inside is not None
    return flags


#: Words are runs of anything but a space and the control characters tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
NOT_BLANK = char_class(outside=BLANKS)

#: Upper-case ASCII letters map to lower case; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words(texts: list[bytes], word_bytes: np.ndarray = NOT_BLANK, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` in order, and each text's first word (one more at the end)."""
    buffer, begins = lay_out(texts)
    if lower:
        buffer = LOWER[buffer]
    inside = word_bytes[buffer]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(byte_sums(buffer), starts, ends), np.searchsorted(starts, begins)


def phrase_hashes(word_hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases of ``width`` words within one text, and where they start."""
    hashes = window_hashes(running_sums(word_hashes), width)
    fits = np.zeros(len(word_hashes) + 1, dtype=np.int32)
    long_enough = np.diff(first_word) >= width
    np.add.at(fits, first_word[:-1][long_enough], 1)
    np.add.at(fits, first_word[1:][long_enough] - width + 1, -1)
    places = np.flatnonzero(np.cumsum(fits[:-1]))
    return hashes[places], places
