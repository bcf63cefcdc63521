"""Suffix sorting in two stages, to a given depth.

A suffix that is smaller than its successor is sorted directly. Every other
suffix is its first byte followed by a smaller suffix, so scanning the finished
buckets from left to right yields those in order without comparing them.
"""

from __future__ import annotations

import numpy as np


def packed_words(data: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros past the end."""
    word = np.concatenate([data, np.zeros(depth + 8, dtype=np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        word[:-width] = (word[:-width] << np.uint64(8 * width)) | word[width:]
    return word


def _is_descending(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is greater than its successor: the next different byte is smaller."""
    starts = np.flatnonzero(np.concatenate([[True], data[1:] != data[:-1]]))
    value = data[starts]
    falls = np.concatenate([value[:-1] > value[1:], [False]])
    return np.repeat(falls, np.diff(np.concatenate([starts, [len(data)]])))


def _sorted_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by their next ``depth`` bytes; each pass looks only at what is still tied."""
    at = at[np.argsort(words[at])]
    tied = np.arange(len(at))
    fresh = np.concatenate([[True], words[at[1:]] != words[at[:-1]]])
    for shift in range(8, depth, 8):
        alone = fresh & np.concatenate([fresh[1:], [True]])
        group = np.cumsum(fresh)[~alone]
        tied = tied[~alone]
        if not len(tied):
            break
        own = at[tied]
        word = words[own + shift]
        order = np.lexsort((word, group))
        at[tied] = own[order]
        word = word[order]
        fresh = np.concatenate([[True], (word[1:] != word[:-1]) | (group[1:] != group[:-1])])
    return at


def suffix_array(data: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All positions, ordered by at least the ``depth`` bytes that follow.

    The data should end with a byte larger than any other; suffixes that reach
    the end within ``depth`` bytes have no defined order among each other.
    """
    if not len(data):
        return np.empty(0, dtype=np.int64)
    direct = _sorted_directly(np.flatnonzero(~_is_descending(data)), words, depth)
    cuts = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        layer = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, dtype=np.int64)
        bucket = []
        while len(layer):
            bucket.append(layer)
            layer = layer[layer > 0] - 1
            layer = layer[data[layer] == byte]
        bucket.append(direct[cuts[byte] : cuts[byte + 1]])
        bucket = np.concatenate(bucket)
        induced[byte] = []
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        if len(before):
            first = data[before]
            order = np.argsort(first, kind="stable")
            ends = np.cumsum(np.bincount(first, minlength=256))
            for value in np.unique(first):
                induced[value].append(before[order[ends[value - 1] : ends[value]]])
    return np.concatenate(out)


def shares_prefix(words: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each position but the first in an order of suffixes, whether ``length`` bytes equal the one before."""
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for shift in range(0, length, 8):
        unused = np.uint64(8 * max(0, shift + 8 - length))
        word = words[order + shift] >> unused
        same &= word[1:] == word[:-1]
    return same
