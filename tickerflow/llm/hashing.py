"""Vectorised hashing of the words and shingles of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
KEPT_POWERS = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(2)
def _first_powers(base: np.uint64) -> np.ndarray:
    return _powers(base, KEPT_POWERS)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1 on; not to be written to."""
    return _first_powers(base)[:n] if n <= KEPT_POWERS else _powers(base, n)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of UTF-8 texts, A-Z read as a-z, and where each text's words begin.

    Words are runs without ASCII white space. The second array has one entry more
    than there are texts.
    """
    raw = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    raw = raw + (((raw >= 65) & (raw <= 90)) * np.uint8(32))
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(raw))[starts])
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, borders)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's runs of ``size`` words; a shorter text is one run."""
    hashes, first = word_hashes(texts)
    factors = [mix(np.array([k + 1], np.uint64))[0] | np.uint64(1) for k in range(size)]
    n = max(len(hashes) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        runs += hashes[k:k + n] * factor
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            out.append(mix(np.array([sum(int(h) * int(f) for h, f in zip(hashes[a:b], factors)) + b - a & (1 << 64) - 1],
                                    np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
