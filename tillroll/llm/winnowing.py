"""Fingerprint documents by winnowing, for finding shared passages and rating likeness.

Every run of neighbouring k-grams keeps its smallest hash, the rightmost of equal ones, with
its position. Two texts that share ``window + k - 1`` bytes have a fingerprint in common.
"""

from __future__ import annotations

import numpy as np

K = 16
WINDOW = 48


def fingerprint(text: bytes, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and byte positions of the k-grams kept from UTF-8 ``text``.

    ``k`` is a power of two. A text shorter than k, or than a window, keeps one hash of what it
    has; an empty one keeps none.
    """
    raw = np.frombuffer(text, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    # Polynomial hashes of 1, 2, 4 ... k bytes from each position, each from two of the last.
    grams, base, size = raw.astype(np.uint64) + np.uint64(1), 0x100000001B3, 1
    while size < k and size < len(grams):
        grams = grams[:-size] * np.uint64(base) + grams[size:]
        base, size = base * base % 2**64, 2 * size
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    # Hash above, distance from the end below: the least value is the rightmost least hash.
    at = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(2**32 - 1)
    least, span = (grams & ~low) | (low - at), 1
    window = min(window, len(grams))
    while span < window:
        step = min(span, window - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    kept = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return (kept >> np.uint64(32)).astype(np.uint32), (low - (kept & low)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes of all hashes of two fingerprints: 1 for equal ones, 0 for nothing shared."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0
