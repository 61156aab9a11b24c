"""Words of Arrow text columns as hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = 0x9E3779B97F4A7C15
_CHUNK = 1 << 17
_BYTES_AT_ONCE = 2 << 20
#: Powers of an odd number and of its inverse, modulo 2**64.
_POWERS, _INVERSE = (np.array([1] + [base] * _CHUNK, np.uint64).cumprod(dtype=np.uint64) for base in (_ODD, pow(_ODD, -1, 1 << 64)))


def text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Slices of text columns that hold a few megabytes, or one row."""
    sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    ends, begin = np.cumsum(sizes), 0
    while begin < len(sizes):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + _BYTES_AT_ONCE, "right")))
        yield slice(begin, end)
        begin = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a space, and the offset at which each ends; null is empty."""
    texts = [t.encode() if t else b"" for t in texts.to_pylist()]
    return np.frombuffer(b" ".join(texts) + b" ", np.uint8), np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of bytes other than ASCII white space, and the number of words up to the end of each text.

    Prefix sums of bytes times powers give the hash of any stretch of bytes as a difference.
    """
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    begin, end = edges[::2], edges[1::2]
    hashes = np.zeros(len(begin), np.uint64)
    for at in range(0, len(data), _CHUNK):
        part = data[at:at + _CHUNK].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[:len(part)], out=sums[1:])
        # A word that goes on in the next chunk adds up a share from each, told apart by the length before it.
        first, last = np.searchsorted(end, at, "right"), np.searchsorted(begin, at + len(part), "left")
        a, b = np.maximum(begin[first:last] - at, 0), np.minimum(end[first:last] - at, len(part))
        share = (sums[b] - sums[a]) * _INVERSE[a]
        ahead = np.maximum(at - begin[first:last], 0)
        hashes[first:last] += share * _POWERS[np.minimum(ahead, _CHUNK)]
    return mixed(hashes), np.searchsorted(begin, ends, "left")
