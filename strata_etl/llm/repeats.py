"""Removal of passages that an earlier document already holds, found with suffix arrays.

Two documents that share a string of ``WINDOW`` bytes also share its anchor, the
run of ``ANCHOR`` bytes in it with the smallest hash. Only passages around
anchors that recur in other documents can repeat, and equal strings always meet
under their anchor. So chunks of documents first ask which of their anchors
recur; then they send the passages around those, each distinct one once, to the
anchor's bucket, where a suffix array with adjacent common prefixes shows which
strings start in a smaller document; at last each document drops what is
covered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata_etl.llm.chunks import by_bucket, in_chunks
from strata_etl.llm.suffixes import packed_words, shares_prefix, suffix_array
from strata_etl.llm.words import mix

WINDOW = 50
ANCHOR = 24
# Windows that can share an anchor, which is also how many bits an answer has.
SPREAD = WINDOW - ANCHOR + 1
# A passage: its bytes, zeros up to this width, and in the last byte its number of windows.
ROW = 80
PASSAGE = np.dtype(f"S{ROW}")
SLICE_BYTES = 1 << 19
_PLACE = np.uint64((1 << 21) - 1)
# Windows of a part of a long text; each position of a part fits in the bits of a place.
PART_WINDOWS = int(_PLACE) - WINDOW
_BASE = 0x9E3779B97F4A7C15
# An anchor that more chunks hold than this is common. Its windows go each to
# their own bucket, so that one phrase in many documents does not fill a task.
COMMON_CHUNKS = 1_000
_WEIGHTS = mix(np.arange(1, ROW // 8 + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class Runs:
    """Neighbouring windows with the same anchor: document, first window, number of windows, anchor hash."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    eight = data.astype(np.uint64) + np.uint64(1)
    width, base = 1, _BASE
    while width < ANCHOR // 3:
        eight = eight[:-width] * np.uint64(base) + eight[width:]
        width, base = 2 * width, base * base % (1 << 64)
    base = np.uint64(base)
    return mix((eight[:-16] * base + eight[8:-8]) * base + eight[16:])


def _slice_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of the runs in documents that follow each other."""
    if len(data) < WINDOW:
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=np.uint64),)
    hashes = _anchor_hashes(data)
    # The smallest hash wins, and of equal ones the leftmost.
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < SPREAD:
        shift = min(width, SPREAD - width)
        least = np.minimum(least[:-shift], least[shift:])
        width += shift
    valid = np.zeros(len(least) + 2, dtype=bool)
    valid[1:-1] = True
    crossing = (ends[:-1, None] - np.arange(1, WINDOW)).ravel()
    valid[crossing[(crossing >= 0) & (crossing < len(least))] + 1] = False
    place = (least & _PLACE).astype(np.int64)
    same = np.concatenate([[False], place[1:] == place[:-1], [False]])
    first = np.flatnonzero(valid[1:-1] & ~(valid[:-2] & same[:-1]))
    last = np.flatnonzero(valid[1:-1] & ~(valid[2:] & same[1:]))
    return first, last - first + 1, hashes[place[first]]


def find_runs(texts: list[np.ndarray]) -> Runs:
    """The runs of all texts, with starts counted from the start of the joined texts."""
    starts, windows, anchors = [], [], []
    total, held = 0, []
    for text in [*texts, None]:
        if held and (text is None or sum(map(len, held)) + len(text) > SLICE_BYTES):
            data = np.concatenate(held)
            # A longer text is read in parts that overlap by less than a window.
            for at in range(0, max(1, len(data) - WINDOW + 1), PART_WINDOWS):
                part = data[at : at + PART_WINDOWS + WINDOW - 1]
                ends = np.cumsum([len(t) for t in held]) if at == 0 else np.array([len(part)])
                start, count, anchor = _slice_runs(part, ends)
                starts.append(start + total + at)
                windows.append(count)
                anchors.append(anchor)
            total += len(data)
            held = []
        if text is not None:
            held.append(text)
    start = np.concatenate(starts) if starts else np.empty(0, dtype=np.int64)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.searchsorted(ends, start, side="right")
    return Runs(owner, start, *(np.concatenate(x) if x else np.empty(0, dtype=np.int64) for x in (windows, anchors)))


class Chunk:
    """The documents of one chunk in a fixed order, with their runs."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values(["doc_id", "text"], kind="stable").reset_index(drop=True)
        self.texts = [np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in self.rows["text"]]
        self.ids = self.rows["doc_id"].to_numpy(dtype=np.int64)
        self.runs = find_runs(self.texts)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct anchors, and whether several documents of the chunk hold them."""
        anchor, document = self.runs.anchor, self.ids[self.runs.owner]
        order = np.argsort(anchor, kind="stable")
        anchor, document = anchor[order], document[order]
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(anchor) else []
        if not len(anchor):
            return anchor, np.empty(0, dtype=bool)
        return anchor[first], np.minimum.reduceat(document, first) != np.maximum.reduceat(document, first)

    def passages(self, recurring: np.ndarray, common: np.ndarray):
        """The distinct passages around recurring anchors, and where each occurs.

        Returns the passages, a key that equal ones share in all chunks, the
        smallest document of each, and for each occurrence the passage, document
        and start.
        """
        at = np.flatnonzero(np.isin(self.runs.anchor, recurring))
        start, windows, owner, key = (x[at] for x in (self.runs.start, self.runs.windows, self.runs.owner, self.runs.anchor))
        split = np.isin(key, common)
        repeats = np.where(split, windows, 1)
        offset = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        start, owner, key = np.repeat(start, repeats) + offset, np.repeat(owner, repeats), np.repeat(key, repeats)
        windows, split = np.repeat(np.where(split, 1, windows), repeats), np.repeat(split, repeats)
        joined = np.concatenate([*self.texts, np.zeros(ROW, dtype=np.uint8)])
        table = np.lib.stride_tricks.sliding_window_view(joined, ROW)[start]
        table[np.arange(ROW) >= (windows + WINDOW - 1)[:, None]] = 0
        table[:, -1] = windows
        key = np.where(split, mix((table.view(np.uint64) * _WEIGHTS).sum(axis=1)), key)
        distinct, first, which = np.unique(table.view(PASSAGE)[:, 0], return_index=True, return_inverse=True)
        document = self.ids[owner]
        lowest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(lowest, which, document)
        return distinct, key[first], lowest, which, document, start


def _buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)


def _asked(chunk: Chunk, n_buckets: int):
    anchors, shared = chunk.anchors()
    for bucket, part in by_bucket(_buckets(anchors, n_buckets)):
        yield bucket, anchors[part], shared[part]


def _recurring(messages: pd.DataFrame, common_chunks: int) -> pd.DataFrame:
    """Which of the anchors that each chunk sent to a bucket occur in other documents too, and which are common."""
    sent = [np.frombuffer(m, np.uint32) for m in messages["anchors"]]
    joined = np.concatenate(sent)
    _, which, count = np.unique(joined >> np.uint32(1), return_inverse=True, return_counts=True)
    shared = np.bincount(which, weights=joined & np.uint32(1)) > 0
    recurs, common = ((count > 1) | shared)[which], (count > common_chunks)[which]
    cuts = np.cumsum([len(s) for s in sent])[:-1]
    return pd.DataFrame(
        {
            "chunk": messages["chunk"],
            "bucket": messages["bucket"],
            "recurs": [np.packbits(x).tobytes() for x in np.split(recurs, cuts)],
            "common": [np.packbits(x).tobytes() if x.any() else b"" for x in np.split(common, cuts)],
        }
    )


def _flagged(chunk: Chunk, answers: pd.DataFrame, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The recurring and the common anchors of a chunk, from the buckets' answers."""
    found = {b: (r, c) for b, r, c in zip(answers["bucket"], answers["recurs"], answers["common"])}
    recurring, common = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for bucket, anchors, _ in _asked(chunk, n_buckets):
        for bits, out in zip(found[bucket], (recurring, common)):
            if bits:
                out.append(anchors[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(anchors)).astype(bool)])
    return np.concatenate(recurring), np.concatenate(common)


def covered_windows(passages: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """For each distinct passage, which of its windows start in a smaller document than its own smallest."""
    table = passages.view(np.uint8).reshape(-1, ROW)
    windows = table[:, -1].astype(np.int64)
    sizes = windows + WINDOW
    # Passages follow each other, parted by a byte that no text holds.
    table = table.copy()
    table[np.arange(len(table)), sizes - 1] = 255
    data = table[np.arange(ROW) < sizes[:, None]]
    first = np.cumsum(sizes) - sizes
    words = packed_words(data, WINDOW)
    order = suffix_array(data, words, WINDOW)
    owner = np.repeat(np.arange(len(table)), sizes)[order]
    offset = order - first[owner]
    whole = offset < windows[owner]
    order, owner, offset = order[whole], owner[whole], offset[whole]
    groups = np.flatnonzero(np.concatenate([[True], ~shares_prefix(words, order, WINDOW)]))
    least = np.repeat(np.minimum.reduceat(lowest[owner], groups), np.diff(np.concatenate([groups, [len(order)]])))
    covered = np.zeros((len(table), SPREAD), dtype=bool)
    covered[owner, offset] = least < lowest[owner]
    return covered


def _compared(messages: pd.DataFrame) -> pd.DataFrame:
    """For each passage that each chunk sent, the covered windows of its smallest document there, as bits."""
    sent = [np.frombuffer(zstandard.decompress(m), PASSAGE) for m in messages["passages"]]
    ids = np.concatenate([np.frombuffer(m, np.int64) for m in messages["ids"]])
    distinct, which = np.unique(np.concatenate(sent), return_inverse=True)
    lowest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(lowest, which, ids)
    bits = covered_windows(distinct, lowest) @ (1 << np.arange(SPREAD)).astype(np.uint32)
    bits = np.where(ids > lowest[which], (1 << SPREAD) - 1, bits[which]).astype(np.uint32)
    cuts = np.cumsum([len(s) for s in sent])[:-1]
    return pd.DataFrame(
        {
            "chunk": messages["chunk"],
            "bucket": messages["bucket"],
            "covered": [x.tobytes() for x in np.split(bits, cuts)],
        }
    )


def _removed(chunk: Chunk, answers: pd.DataFrame, flags: pd.DataFrame, n_buckets: int) -> np.ndarray:
    """Of the joined bytes of a chunk, those to remove."""
    total = sum(map(len, chunk.texts))
    passages, keys, lowest, which, document, start = chunk.passages(*_flagged(chunk, flags, n_buckets))
    bits = np.zeros(len(passages), dtype=np.uint32)
    found = dict(zip(answers["bucket"], answers["covered"]))
    for bucket, part in by_bucket(_buckets(keys, n_buckets)):
        bits[part] = np.frombuffer(found[bucket], np.uint32)
    windows = passages.view(np.uint8).reshape(-1, ROW)[:, -1]
    bits = np.where(document > lowest[which], np.uint32((1 << SPREAD) - 1), bits[which])
    edge = np.zeros(total + 1, dtype=np.int64)
    for offset in range(SPREAD):
        hit = start[((bits >> np.uint32(offset)) & np.uint32(1)).astype(bool) & (windows[which] > offset)] + offset
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + WINDOW, -1)
    return np.cumsum(edge[:-1]) > 0


def remove_repeats(documents: DataFrame, common_chunks: int = COMMON_CHUNKS) -> DataFrame:
    """Every document without the bytes that a smaller document's strings cover.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes. A byte goes if it lies in a string of
    ``WINDOW`` bytes that also starts in a document with a smaller id; strings
    are compared as the texts came in, never across documents. A null text is
    empty. Rows that repeat an id count as one document, and a null id as larger
    than any other.
    """
    last = 2**63 - 1
    rows = documents.select(F.coalesce("doc_id", F.lit(last)).alias("doc_id"), "text")
    chunks, n_buckets = in_chunks(rows)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [
            (bucket, rows["chunk"].iat[0], ((anchors.astype(np.uint32) << np.uint32(1)) | shared).tobytes())
            for bucket, anchors, shared in _asked(Chunk(rows), n_buckets)
        ]
        return pd.DataFrame(sent, columns=["bucket", "chunk", "anchors"])

    def send(rows: pd.DataFrame, flags: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(rows)
        passages, keys, lowest, *_ = chunk.passages(*_flagged(chunk, flags, n_buckets))
        sent = [
            (bucket, rows["chunk"].iat[0], zstandard.compress(passages[part].tobytes()), lowest[part].tobytes())
            for bucket, part in by_bucket(_buckets(keys, n_buckets))
        ]
        return pd.DataFrame(sent, columns=["bucket", "chunk", "passages", "ids"])

    def cut(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(rows)
        is_flag = answers["covered"].isna()
        gone = _removed(chunk, answers[~is_flag], answers[is_flag], n_buckets)
        out, at = [], 0
        for doc_id, text in zip(chunk.ids, chunk.texts):
            own = gone[at : at + len(text)]
            at += len(text)
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            out.append((doc_id, len(text), int(own.sum()), spans, text[~own].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    flags = (
        chunks.groupBy("chunk")
        .applyInPandas(ask, "bucket long, chunk long, anchors binary")
        .groupBy("bucket")
        .applyInPandas(
            lambda m: _recurring(m, common_chunks), "chunk long, bucket long, recurs binary, common binary"
        )
        .checkpoint()
    )
    covered = (
        chunks.groupBy("chunk")
        .cogroup(flags.groupBy("chunk"))
        .applyInPandas(send, "bucket long, chunk long, passages binary, ids binary")
        .groupBy("bucket")
        .applyInPandas(_compared, "chunk long, bucket long, covered binary")
    )
    answers = flags.unionByName(covered, allowMissingColumns=True)
    result = (
        chunks.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(last)))
