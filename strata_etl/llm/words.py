"""Words and word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes that are hashed together; each takes some 40 bytes of memory meanwhile.
PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
    """Runs of whole words, each with the index of the text it starts in; a text ends with a byte 255."""
    joined = b"".join((t or "").encode("utf-8", "surrogatepass").lower() + b" \xff " for t in texts)
    at = 0
    while at < len(joined):
        end = min(len(joined), at + PIECE_BYTES)
        while end < len(joined) and joined[end] not in b" \t\n\v\f\r":
            end += 1
        yield at, joined[at:end]
        at = end


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """For each text, the hashes of its words in order.

    Words are runs of characters other than space, tab and line ends, with A-Z
    in lower case. A null text has no words.
    """
    hashes, marks = [], []
    for _, piece in _pieces(texts):
        data = np.frombuffer(piece, dtype=np.uint8)
        inside = np.concatenate([[False], ~_is_space(data), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        lengths = ends - starts
        powers = np.full(lengths.max(), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        # Only bytes of words remain, so each word is one stretch of the array.
        letters = data[inside[1:-1]].astype(np.uint64) + np.uint64(1)
        first = np.cumsum(lengths) - lengths
        offset = np.arange(len(letters)) - np.repeat(first, lengths)
        hashes.append(mix(np.add.reduceat(letters * powers[offset], first) + lengths.astype(np.uint64)))
        # The byte 255 is in no UTF-8 text.
        marks.append((lengths == 1) & (data[starts] == 255))
    if not hashes:
        return []
    words, mark = np.concatenate(hashes), np.concatenate(marks)
    ends = np.flatnonzero(mark)
    return [words[a:b] for a, b in zip([0, *(ends[:-1] + 1)], ends)]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer, none if it has none."""
    size = min(size, len(words))
    if not size:
        return words
    runs = words[: len(words) - size + 1]
    for shift in range(1, size):
        runs = mix(runs * _BASE + words[shift : len(words) - size + 1 + shift])
    return np.unique(runs)
