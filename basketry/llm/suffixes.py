"""Suffix arrays by induced sorting, on numpy arrays.

A suffix is smaller or larger than the one after it. The leftmost smaller ones
are sorted first, by recursively ranked names of the strings between them; the
order of all others follows from theirs in two passes over the bytes' buckets.
Each bucket is filled by whole arrays, so a pass costs a few array operations
per distinct byte and not a step per suffix.
"""

from __future__ import annotations

import numpy as np

_PADDING = 256


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _fill(text: np.ndarray, places: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Appends places to the buckets of their bytes, in their order."""
    own = text[places]
    places, ends = places[np.argsort(own, kind="stable")], np.cumsum(np.bincount(own, minlength=256))
    begin = 0
    for byte, end in enumerate(ends.tolist()):
        if end > begin:
            buckets[byte].append(places[begin:end])
            begin = end


def _spread(text: np.ndarray, byte: int, entered: list[np.ndarray]) -> np.ndarray:
    """A bucket's suffixes: those that entered it, then those that precede them with the same byte."""
    waves, now = [], _joined(entered)
    while len(now):
        waves.append(now)
        before = now[now > 0] - 1
        now = before[text[before] == byte]
    return _joined(waves)


def induce(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the given order of the leftmost smaller ones."""
    rising, falling, seeds = ([[] for _ in range(256)] for _ in range(3))
    _fill(text, leftmost, seeds)
    rising[text[-1]].append(np.array([len(text) - 1]))
    larger, smaller = [], []
    for byte in range(256):
        larger.append(_spread(text, byte, rising[byte]))
        before = _joined([larger[byte], *seeds[byte]])
        before = before[before > 0] - 1
        _fill(text, before[text[before] > byte], rising)
    for byte in range(255, -1, -1):
        smaller.append(_spread(text, byte, falling[byte]))
        before = np.concatenate([smaller[-1], larger[byte][::-1]])
        before = before[before > 0] - 1
        _fill(text, before[text[before] < byte], falling)
    return np.concatenate([part for byte in range(256) for part in (larger[byte], smaller[255 - byte][::-1])])


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number; zeros follow the text."""
    words = np.append(text, np.zeros(_PADDING + 8, np.uint8)).astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words


def common_prefixes(words: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes are equal from two places on; exact up to ``most``, at least that beyond it."""
    found, active, done = np.zeros(len(left), np.int64), np.arange(len(left)), 0
    while len(active):
        differ = words[left[active] + done] ^ words[right[active] + done]
        ended = differ != 0
        equal = sum((differ[ended] >> np.uint64(64 - 8 * count) == 0).astype(np.int64) for count in range(1, 8))
        found[active[ended]] = done + equal
        active, done = active[~ended], done + 8
        found[active] = done
        active = active[most[active] > done]
    return found


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of a non-empty uint8 array, sorted by at least the first ``depth`` bytes that follow them."""
    last = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[last] < text[last + 1], False)
    leftmost = last[rises[1:] & ~rises[:-1]] + 1
    if len(leftmost) < 2:
        return induce(text, leftmost)
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    order = number[induce(text, leftmost)]
    order = order[order >= 0]
    # Strings between leftmost smaller suffixes get names by rank; equal ones share a name.
    sizes = np.append(np.diff(leftmost) + 1, len(text))
    above, own = order[:-1], order[1:]
    alike = np.flatnonzero(sizes[above] == sizes[own])
    pairs = leftmost[above[alike]], leftmost[own[alike]]
    same = np.zeros(len(own), bool)
    same[alike] = common_prefixes(eight_bytes(text), *pairs, sizes[own[alike]]) >= sizes[own[alike]]
    names = np.empty(len(order), np.int64)
    names[order] = np.append(0, np.cumsum(~same))
    # Names of neighbours are named in turn until they tell all suffixes apart or span the depth.
    span = 1
    while span < len(names) and names.max() + 1 < len(names) and (leftmost[span:] - leftmost[:-span]).min() < depth:
        after = np.append(names[span:] + 1, np.zeros(span, np.int64))
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        span *= 2
    return induce(text, leftmost[np.argsort(names, kind="stable")])


def repeats_previous(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For every place of ``text``: are its first ``depth`` bytes those of the suffix before it in ``order``?

    Prefix lengths are taken in text order, where they fall by one from place
    to place as long as the neighbours move along; only where they stop doing
    so are bytes compared. ``depth`` is at most 200.
    """
    size = len(text)
    above = np.full(size, size)
    above[order[1:]] = order[:-1]
    moved = (above[1:] == above[:-1] + 1) & (text[:-1] == text[np.minimum(above[1:], size) - 1])
    heads = np.flatnonzero(np.append(True, ~moved))
    runs = np.diff(np.append(heads, size))
    common = common_prefixes(eight_bytes(text), heads, above[heads], runs + depth)
    common[above[heads] == size] = 0
    return np.repeat(common + heads, runs) - np.arange(size) >= depth
