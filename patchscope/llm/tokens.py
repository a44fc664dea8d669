"""Token codes and content-defined anchors of one text, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_STEP, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64, kept for the next text."""
    global _powers, _inverses
    if len(_powers) < size:
        size = 1 << (size - 1).bit_length()
        steps = np.full(size, _STEP, np.uint64)
        inverses = np.full(size, _INVERSE, np.uint64)
        steps[0] = inverses[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(inverses)
    return _powers, _inverses


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order says nothing about the text."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words: runs without space, tab, line feed and the like."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for every word of a text given as bytes; equal words have equal codes."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of every ``count`` neighbours."""
    span = 1
    while span * 2 <= count:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = count - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _byte_gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for every gram of bytes; smaller for those whose smallest eight bytes, by hash, stand in the middle.

    Such grams never stand close together, so that windows share anchors with
    more of their neighbours and less text is shuffled. The hashes have 55 bits,
    as their anchors take a large part of the shuffles.
    """
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    eights = mixed(np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,)) * np.uint64(_STEP))
    middle = eights[(size - 8) // 2 :][:count]
    last = eights[size - 8 :]
    total = mixed((eights[:count] * np.uint64(_STEP) + middle) * np.uint64(_STEP) + last) >> np.uint64(9)
    return total | ((middle != _smallest(eights, size - 7)).astype(np.uint64) << np.uint64(63))


def gram_hashes(codes: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """A hash for every short gram, and the gram's length: 20 bytes, or the window if it is shorter, or 4 words."""
    if codes.dtype == np.uint8:
        size = min(20, window)
        return _byte_gram_hashes(codes, size), size
    size = 4
    count = max(0, len(codes) - size + 1)
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total = mixed(total + codes[at : at + count] * np.uint64(_STEP))
    return total, size


def window_anchors(codes: np.ndarray, window: int) -> np.ndarray:
    """For every window of that many tokens, the smallest gram hash inside it.

    Equal windows have equal anchors wherever they stand, and neighbouring
    windows mostly share theirs. Anchors have at most 48 bits, which keeps
    shuffles small; two that are equal by chance only cost a comparison.
    """
    hashes, size = gram_hashes(codes, window)
    hashes = hashes >> np.uint64(16)
    reach = window - size + 1
    return _smallest(hashes, reach) if len(hashes) >= reach else np.zeros(0, np.uint64)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(values)]])
