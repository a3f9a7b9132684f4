"""Suffix arrays of byte strings by induced sorting, with permuted common prefixes.

Suffixes are classified as smaller (S) or larger (L) than their right neighbour.
Only the leftmost S suffixes are sorted, by naming the substrings between them and
sorting the string of names; all other suffixes are then induced from their order
in two sweeps over the first characters. A sweep handles one bucket of equal first
characters at a time as array operations. That is slow with many different
characters, so strings of over 2,048 names are sorted by prefix doubling instead.
"""

from __future__ import annotations

import numpy as np

WIDE_ALPHABET = 2048  # from here on, one sweep per character costs more than doubling


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (non-negative integers) in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    if int(text.max()) >= WIDE_ALPHABET or n < 64:
        return _by_doubling(text)
    text = text.astype(np.uint16 if int(text.max()) > 255 else np.uint8)
    small = _smaller(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        rough = _induce(text, small, lms[np.argsort(text[lms], kind="stable")])
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        names = _names(text, lms, rough[is_lms[rough]])
        lms = lms[suffix_array(names)]
    return _induce(text, small, lms)


def _smaller(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one that starts a position later."""
    step = np.sign(np.diff(text.astype(np.int32)))
    step = np.append(step, -1)  # the last suffix is larger than the empty one
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _names(text: np.ndarray, lms: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Rank of each leftmost-S substring, equal substrings sharing a rank, in text order."""
    end = np.append(lms[1:], len(text) - 1)
    length = np.zeros(len(text), np.int64)
    length[lms] = end - lms + 1
    length[lms[-1]] = len(text) + 1  # ends in the empty suffix, so it equals no other
    a, b = ranked[:-1], ranked[1:]
    same = length[a] == length[b]
    offset, live = 0, np.flatnonzero(same)
    while len(live):
        equal = text[a[live] + offset] == text[b[live] + offset]
        same[live[~equal]] = False
        offset += 1
        live = live[equal]
        live = live[length[a[live]] > offset]
    name = np.zeros(len(text), np.int64)
    name[ranked] = np.concatenate([[0], np.cumsum(~same)])
    return name[lms]


def _place(text, small, want_small, found, sa, edge) -> None:
    """Put the left neighbours of ``found`` of one type at their buckets' open edge."""
    left = found[found > 0] - 1
    left = left[small[left] == want_small]
    if not len(left):
        return
    first = text[left]
    order = np.argsort(first, kind="stable")
    left, first = left[order], first[order].astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    size = np.diff(np.append(start, len(first)))
    rank = np.arange(len(first)) - np.repeat(start, size)
    if want_small:
        sa[edge[first] - 1 - rank] = left
        edge[first[start]] -= size
    else:
        sa[edge[first] + rank] = left
        edge[first[start]] += size


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order."""
    n, sigma = len(text), int(text.max()) + 1
    tail = np.cumsum(np.bincount(text, minlength=sigma))
    head = np.concatenate([[0], tail[:-1]])
    sa = np.full(n, -1, np.int64)
    lms_at = np.searchsorted(text[lms], np.arange(sigma + 1))
    edge = head.copy()
    _place(text, small, False, np.array([n]), sa, edge)
    used = np.flatnonzero(tail > head)
    for c in used:  # larger suffixes, left to right
        done = head[c]
        while done < edge[c]:
            done, found = edge[c], sa[done : edge[c]]
            _place(text, small, False, found, sa, edge)
        _place(text, small, False, lms[lms_at[c] : lms_at[c + 1]], sa, edge)
    larger = edge
    edge = tail.copy()
    for c in used[::-1]:  # smaller suffixes, right to left
        done = tail[c]
        while done > edge[c]:
            done, found = edge[c], sa[edge[c] : done][::-1]
            _place(text, small, True, found, sa, edge)
        _place(text, small, True, sa[head[c] : larger[c]][::-1], sa, edge)
    return sa


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Suffix order by ranking ever longer prefixes, sorting only what is still tied."""
    n = len(text)
    bits = max(1, int(text.max() + 1).bit_length())
    reach = 63 // bits
    key = np.zeros(n, np.int64)
    for i in range(min(reach, n)):  # as many characters as fit one integer; 0: past the end
        key[: n - i] += (text[i:].astype(np.int64) + 1) << (bits * (reach - 1 - i))
    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    tied, key = np.arange(n), key[order]
    while True:
        first = np.concatenate([[True], key[1:] != key[:-1]])
        at = np.flatnonzero(first)
        rank[order[tied]] = np.repeat(tied[at], np.diff(np.append(at, len(key))))
        alone = first & np.append(first[1:], True)
        tied = tied[~alone]
        if not len(tied):
            return order
        suffix = order[tied]
        after = suffix + reach
        key = rank[suffix] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        new = np.argsort(key)
        order[tied], key = suffix[new], key[new]
        reach *= 2


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """For each position of ``text``, the prefix its suffix shares with the next smaller one.

    Where the characters to the left agree, the value is the left position's less
    one; only the other positions are compared, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    alone = np.ones(n, bool)
    both = np.flatnonzero(before[1:] > 0) + 1
    alone[both] = text[both - 1] != text[before[both] - 1]
    start = np.flatnonzero(alone)
    other = before[start]
    shared = np.zeros(len(start), np.int64)
    padded = np.concatenate([text.astype(np.uint8), np.zeros(16, np.uint8)])
    words = np.ndarray((n + 8,), np.dtype("<u8"), padded, strides=(1,))
    live = np.flatnonzero(other >= 0)
    while len(live):
        a, b = start[live] + shared[live], other[live] + shared[live]
        inside = np.maximum(a, b) < n
        live, a, b = live[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)) // 8)
        shared[live] += equal.astype(np.int64)
        live = live[differ == 0]
    shared = np.minimum(shared, n - np.maximum(start, other))
    last = np.searchsorted(start, np.arange(n), side="right") - 1
    return shared[last] - (np.arange(n) - start[last])
