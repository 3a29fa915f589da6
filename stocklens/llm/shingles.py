"""Shingle sets of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

BATCH_BYTES = 400_000
_random = np.random.default_rng(7)
BYTE = _random.integers(1, 1 << 63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)
BYTE[65:91] = BYTE[97:123]  # A-Z count as a-z
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, "u8")
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin."""
    data = np.frombuffer(b" ".join(texts) + b" ", "u1")
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    inside = ~BLANK[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    first, last = edges[::2], edges[1::2]
    # A word's hash is a difference of running sums, moved to the start of the text.
    sums = np.concatenate([np.zeros(1, "u8"), np.add.accumulate(
        BYTE[data] * _powers(BASE, len(data)))])
    words = mix((sums[last] - sums[first]) * _powers(INVERSE, len(data) + 1)[first])
    return words, np.searchsorted(first, starts)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Ascending distinct hashes of the runs of ``size`` words of each text.

    A text of fewer words is one shingle, one without words has none. Words are
    runs of characters other than ASCII white space, A-Z read as a-z.
    """
    out, group, held = [], [], 0
    for i, text in enumerate(texts):
        group.append(text.encode("utf-8", "surrogatepass"))
        held += len(group[-1])
        if held > BATCH_BYTES or i + 1 == len(texts):
            words, at = word_hashes(group)
            runs = np.zeros(max(0, len(words) - size + 1), "u8")
            for k in range(size):
                runs = mix(runs + words[k:k + len(runs)] + np.uint64(k + 1))
            for a, b in zip(at[:-1], at[1:]):
                if b - a >= size:
                    out.append(np.unique(runs[a:b - size + 1]))
                elif b > a:
                    whole = np.full(1, b - a, "u8")
                    for w in words[a:b]:
                        whole = mix(whole * np.uint64(3) + w)
                    out.append(whole)
                else:
                    out.append(np.zeros(0, "u8"))
            group, held = [], 0
    return out
