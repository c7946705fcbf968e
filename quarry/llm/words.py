"""Words and word shingles of whole texts as 64-bit hashes, computed on arrays.

A text is lower-cased (A-Z only) and cut at ASCII white space. Each word gets a
polynomial hash modulo 2^64, taken from prefix sums over the bytes, so a worker
hashes tens of megabytes a second without a Python step per word. Texts are worked on
in slices of about a megabyte, cut between words, so memory does not follow the length
of the longest text (but for a single word longer than that).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, kept for the next slice."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def _slice_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data`` (bytes), whose ends are word ends too."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    turns = np.diff(inside)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    lengths = (ends - starts).astype(np.uint64)
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts] + lengths)


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, number of words of each text). NULL counts as empty."""
    hashes, counts = [], np.zeros(len(texts), dtype=np.int64)
    held, size, first = [], 0, 0

    def flush(upto: int) -> None:
        nonlocal held, size, first
        if held:
            starts, h = _slice_words(np.frombuffer(b"\n".join(held), dtype=np.uint8))
            bounds = np.cumsum([0] + [len(x) + 1 for x in held])
            counts[first:first + len(held)] += np.diff(np.searchsorted(starts, bounds))
            hashes.append(h)
        held, size, first = [], 0, upto

    for i, text in enumerate(texts):
        text = text or b""
        if size + len(text) > SLICE:
            flush(i)
        while len(text) > SLICE:
            cut = max(text.rfind(c, 0, SLICE) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if cut < 0:
                cut = min((x for x in (text.find(c, SLICE) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
                           if x >= 0), default=len(text))
            held = [text[:cut]]
            flush(i)
            text = text[cut + 1:]
        held.append(text)
        size += len(text) + 1
    flush(len(texts))
    return np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64), counts


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``n``-word shingles; a shorter text is one shingle, one without
    words has none."""
    if not len(words):
        return words
    k = min(n, len(words))
    h = np.full(len(words) - k + 1, k, dtype=np.uint64)
    for i in range(k):
        h = mix(h * np.uint64(_BASE) + words[i:len(words) - k + 1 + i])
    return np.unique(h)


def shingle_sets(texts: Sequence[bytes | None], n: int) -> list[np.ndarray]:
    """``shingle_hashes`` of each text."""
    words, counts = word_hashes(texts)
    if not len(words):
        return [words] * len(texts)
    ends = np.cumsum(counts)
    every = np.full(max(len(words) - n + 1, 0), n, dtype=np.uint64)
    for i in range(n):
        every = mix(every * np.uint64(_BASE) + words[i:i + len(every)])
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count < n:
            sets.append(shingle_hashes(words[end - count:end], n))
            continue
        own = np.sort(every[end - count:end - n + 1])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
    return sets


def slices(sizes: Sequence[int], most: int) -> list[slice]:
    """Consecutive runs whose sizes add up to at most ``most`` (or a single larger one)."""
    out, first, total = [], 0, 0
    for i, size in enumerate(sizes):
        if total + size > most and i > first:
            out.append(slice(first, i))
            first, total = i, 0
        total += size
    return out + [slice(first, len(sizes))] if len(sizes) else out
