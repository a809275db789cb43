"""Words, word shingles and circulant MinHash signatures of one text, as numpy helpers for tasks.

A word is a run of characters other than space and the control characters
tab to carriage return; only A-Z are folded to lower case.
"""

from __future__ import annotations

import numpy as np
import xxhash

_FOLD = bytes.maketrans(
    bytes(range(ord("A"), ord("Z") + 1)) + b"\t\n\v\f\r",
    bytes(range(ord("a"), ord("z") + 1)) + b"     ",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The text's words in order, lower-cased; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


def _mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per run of ``width`` consecutive words; none when there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return _mix64(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, one without words has none."""
    tokens = words(text)
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    if len(tokens) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens), seed=1)], dtype=np.uint64)
    return np.unique(gram_hashes(word_hashes(tokens), width))


def circulant_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: ``size`` minima from two permutations of a 2^32 universe.

    The first permutation scatters the shingles.  The second orders the
    universe; coordinate k uses it shifted circularly by k places.
    """
    scattered = (_mix64(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(1, size + 1, dtype=np.uint32)[:, None]
    best = np.full(size, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(scattered), 4096):
        x = scattered[None, start : start + 4096] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(best, x.min(axis=1), out=best)
    return best


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; keys of different bands don't meet."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    total = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(rows):
        total = _mix64(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
    return total
