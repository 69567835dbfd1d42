"""Words, word hashes and word windows of a text, as numpy arrays inside a task."""

from __future__ import annotations

import numpy as np
import xxhash

# Words kept with their hash between documents; beyond this the cache starts afresh.
CACHED_WORDS = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """The runs of characters other than space and \\t \\n \\v \\f \\r, as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    if len(_hashes) > CACHED_WORDS:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    out = values ^ (values >> _SHIFT)
    out *= _MIX1
    out ^= out >> _SHIFT
    out *= _MIX2
    out ^= out >> _SHIFT
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of `width` words in order; a shorter text is one window."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= _ODD
        out += hashes[i : i + n]
    return mix(out)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct window hashes of a text, A-Z lower-cased; empty without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    out = np.sort(window_hashes(word_hashes(words), width))
    return out[np.concatenate([[True], out[1:] != out[:-1]])] if len(out) else out
