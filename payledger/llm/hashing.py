"""64-bit hashes of words and of windows over numbers, on whole arrays at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair."""
    out = left * _FIRST
    out += right
    out ^= out >> np.uint64(32)
    out *= _SECOND
    out ^= out >> np.uint64(29)
    return out


def word_hashes(words: pa.Array) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def window_hashes(items: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, the hash of every window of so many items; entry i is the window that begins at i."""
    parts: list[tuple[np.ndarray, int] | None] = [None] * len(sizes)
    width, power = 1, items
    while True:
        for at, size in enumerate(sizes):
            if size & width:
                before = parts[at]
                if before is None:
                    parts[at] = power, width
                else:
                    done, length = before
                    n = max(0, min(len(done), len(power) - length))
                    parts[at] = mixed_pair(done[:n], power[length : length + n]), length + width
        if 2 * width > max(sizes):
            return [p[0] for p in parts]
        n = max(0, len(power) - width)
        power = mixed_pair(power[:n], power[width : width + n])
        width *= 2
