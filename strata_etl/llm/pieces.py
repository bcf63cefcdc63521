"""SentencePiece unigram tokenization: streaming encoder, decoder and piece counter.

Both searches use the vocabulary of a SentencePiece model file and the rules of
its unigram tokenizer: the best-scoring segmentation wins, and of equal scores
the one whose last piece starts first. A model without unigram scores (BPE)
gets log probabilities from its merge ranks by Zipf's law. Characters outside
the vocabulary become byte pieces, or the unknown piece if there are none.
"""

from __future__ import annotations

import functools
import math
import os
import re
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Scores are multiples of this, so that sums are exact and equal scores tie.
SCORE_STEP = 1 / 1024
# BPE pieces of several characters that no merge may produce have scores below this.
NEVER = -1e8
# Segments whose result a worker remembers before it forgets the rare ones.
REMEMBERED = 200_000
# Characters of text and new segments that are solved together.
GROUP_CHARS = 1 << 21
GROUP_SEGMENTS = 10_000


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def rank_score(rank: float) -> float:
    """Log probability of the piece with this merge rank under Zipf's law over some 30,000 ranks."""
    return -math.log((rank + 2.7) * 10)


class Vocabulary:
    """Pieces, their scores and an automaton that finds all pieces in a text."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        spec = pb.ModelProto.FromString(model)
        kinds = pb.ModelProto.SentencePiece
        unigram = spec.trainer_spec.model_type == pb.TrainerSpec.UNIGRAM
        self.dummy_prefix = spec.normalizer_spec.add_dummy_prefix
        self.automaton = ahocorasick.Automaton()
        self.texts: list[str] = []
        self.lengths = np.zeros(len(spec.pieces), dtype=np.int64)
        self.scores = np.zeros(len(spec.pieces))
        self.unknown = 0
        self.byte_ids: dict[int, int] = {}
        self.singles: set[str] = set()
        lowest, self.longest = 0.0, 1
        for i, piece in enumerate(spec.pieces):
            text = piece.piece
            self.texts.append("" if piece.type == kinds.CONTROL else text.replace(SPACE, " "))
            if piece.type == kinds.UNKNOWN:
                self.unknown = i
                self.texts[i] = " ⁇ "
            elif piece.type == kinds.BYTE:
                self.byte_ids[int(text[1:-1], 16)] = i
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED) and (
                piece.score > NEVER or len(text) == 1
            ):
                score = piece.score if unigram else rank_score(-piece.score)
                score = round(score / SCORE_STEP) * SCORE_STEP
                lowest = min(lowest, score)
                self.longest = max(self.longest, len(text))
                self.automaton.add_word(text, i)
                self.lengths[i], self.scores[i] = len(text), score
                if len(text) == 1:
                    self.singles.add(text)
        self.automaton.make_automaton()
        self.unknown_score = lowest - UNKNOWN_PENALTY
        inner_space = any(SPACE in t.lstrip(SPACE) for t in self.automaton.keys())
        # Where no piece holds a space after another character, every path has a
        # boundary before each word, and around each line end that is no piece:
        # such segments can be solved on their own.
        ends = "".join(c for c in "\t\n\r" if c not in self.singles)
        word = f"[^{SPACE}{ends}]"
        self.segment = re.compile(".+" if inner_space else f"{SPACE}+{word}*|{word}+|.", re.DOTALL)
        self.usual_characters = {c for c in self.singles if ord(c) < Automaton.LETTERS or c == SPACE}
        usual = ((t, i) for t, i in self.automaton.items() if self.usual_characters.issuperset(t))
        self.usual = Automaton(sorted(usual))
        # What a piece adds to the decoded text.
        self.bytes = [t.encode("utf-8") for t in self.texts]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.details = [*zip(self.lengths.tolist(), self.scores.tolist(), range(len(self.texts)))]

    def segments(self, text: str) -> list[str]:
        if not text:
            return []
        text = text.replace(" ", SPACE)
        return self.segment.findall(SPACE + text if self.dummy_prefix else text)

    def matches(self, segment: str):
        """``(last position, (length, score, id))`` of all pieces, by last position and then by start.

        Characters outside the vocabulary have the id -1.
        """
        outside = (1, self.unknown_score, -1)
        at = 0
        for last, i in self.automaton.iter(segment):
            for at in range(at, last):
                if segment[at] not in self.singles:
                    yield at, outside
            at = last
            yield last, self.details[i]
        for at in range(at, len(segment)):
            if segment[at] not in self.singles:
                yield at, outside

    def unknown_ids(self, character: str) -> list[int]:
        if not self.byte_ids:
            return [self.unknown]
        return [self.byte_ids[b] for b in character.encode("utf-8", "surrogatepass")]


@functools.lru_cache(maxsize=2)
def load(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode_segment(vocabulary: Vocabulary, segment: str) -> list[int]:
    """Ids of the best path, found while reading the segment once.

    Only boundaries that a later piece can still start from are live. Whenever
    the paths of all live boundaries meet in one boundary, the ids before it
    are committed and everything before it is forgotten.
    """
    ids: list[int] = []
    # Of each boundary still held: the best score, and start and id of the last piece on its best path.
    score, start, piece = [0.0], [0], [-1]
    base = 0  # position of the first boundary held
    held, limit = 1, 4 * vocabulary.longest

    def path(boundary: int) -> list[int]:
        ends = []
        while boundary:
            ends.append(boundary)
            boundary = start[boundary]
        out = []
        for end in reversed(ends):
            out += (piece[end],) if piece[end] >= 0 else vocabulary.unknown_ids(segment[base + end - 1])
        return out

    for last, (length, value, i) in vocabulary.matches(segment):
        end = last + 1 - base
        if end == held:
            if held > limit:
                live = set(range(end - vocabulary.longest, end))
                while len(live) > 1:
                    latest = max(live)
                    live.remove(latest)
                    live.add(start[latest])
                common = live.pop()
                ids += path(common)
                del score[:common], start[:common], piece[:common]
                start = [max(0, s - common) for s in start]
                base, end, held = base + common, end - common, held - common
                limit = held + 3 * vocabulary.longest
            score.append(score[end - length] + value)
            start.append(end - length)
            piece.append(i)
            held += 1
        elif (total := score[end - length] + value) > score[end]:
            score[end], start[end], piece[end] = total, end - length, i
    return ids + path(held - 1)


class Automaton:
    """An Aho-Corasick automaton as arrays, which reads many short segments side by side.

    It covers the pieces made of characters below ``LETTERS`` and of the space
    mark. ``steps`` holds the next state for each state and character; the pieces
    that end in a state lie together in ``found``, longest first.
    """

    LETTERS = 0xFF

    def __init__(self, texts: list[tuple[str, int]]):
        width = self.LETTERS + 1
        children: list[dict[int, int]] = [{}]
        own: list[list[int]] = [[]]
        for text, piece in texts:
            state = 0
            for code in self.codes(text):
                if code not in children[state]:
                    children[state][code] = len(children)
                    children.append({})
                    own.append([])
                state = children[state][code]
            own[state].append(piece)
        # The largest array of a worker, so its numbers are as short as the number of states allows.
        steps = np.zeros((len(children), width), dtype=np.min_scalar_type(len(children)))
        queue, fail = [0], {0: 0}
        for state in queue:
            if state:
                steps[state] = steps[fail[state]]
                own[state] += own[fail[state]]
            for code, child in children[state].items():
                fail[child] = int(steps[state, code]) if state else 0
                steps[state, code] = child
                queue.append(child)
        self.steps = steps.ravel()
        self.count = np.array([len(o) for o in own])
        self.first = np.cumsum(self.count) - self.count
        self.found = np.array([p for o in own for p in o], dtype=np.int64)

    @classmethod
    def codes(cls, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        return np.where(codes == ord(SPACE), cls.LETTERS, codes).astype(np.int32)

    def matches(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last position and id of every piece in the segments, which must be ordered by falling length."""
        states = np.zeros(len(codes), dtype=np.int32)
        state = np.zeros(len(starts), dtype=np.int32)
        reading = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        for step, left in enumerate(reading):
            at = starts[:left] + step
            state = self.steps[state[:left] * (self.LETTERS + 1) + codes[at]].astype(np.int32)
            states[at] = state
        count = self.count[states]
        last = np.repeat(np.arange(len(codes)), count)
        within = np.arange(len(last)) - np.repeat(np.cumsum(count) - count, count)
        return last, self.found[self.first[states[last]] + within]


def best_paths(vocabulary: Vocabulary, segments: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Score and piece count of the best path of each segment, solved side by side.

    The automaton lists the matches of all segments. They are then taken by
    distance from their segment's start, longest first, so that each step extends
    the paths of all segments at once. The third result holds, for each position
    of the joined segments, the last piece on the best path to it and that
    piece's length, and the position where each segment ends.

    Segments must be ordered by falling length and consist of the automaton's
    characters that are pieces.
    """
    lengths = np.fromiter(map(len, segments), dtype=np.int64, count=len(segments))
    ends = np.cumsum(lengths + 1) - 1
    codes = Automaton.codes("\0".join(segments))
    last, piece = vocabulary.usual.matches(codes, ends - lengths, lengths)
    length = vocabulary.lengths[piece]
    distance = last + 1 - np.repeat(ends - lengths, lengths + 1)[last]
    step = (distance * (vocabulary.longest + 1) + vocabulary.longest - length).astype(np.uint16)
    order = np.argsort(step, kind="stable")
    end, piece, length, step = last[order] + 1, piece[order], length[order], step[order]
    value = vocabulary.scores[piece]
    score = np.full(ends[-1] + 1, -np.inf)
    score[ends - lengths] = 0
    count, back, back_length = (np.zeros(len(score), dtype=np.int32) for _ in range(3))
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), len(step)]
    for a, b in zip(cuts, cuts[1:]):
        to, size = end[a:b], length[a]
        total = score[to - size] + value[a:b]
        better = total > score[to]
        to = to[better]
        score[to] = total[better]
        count[to] = count[to - size] + 1
        back[to] = piece[a:b][better]
        back_length[to] = size
    return score[ends], count[ends], [back, back_length, ends]


def _paths(count: np.ndarray, back: np.ndarray, back_length: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids of each segment as packed integers, read from the ends of all segments backwards."""
    stop = np.cumsum(count)
    ids = np.empty(stop[-1], dtype=np.int32)
    at, slot, left = ends.copy(), stop - 1, count.copy()
    while len(at):
        ids[slot] = back[at]
        going = left > 1
        at, slot, left = (at - back_length[at])[going], slot[going] - 1, left[going] - 1
    packed = ids.tobytes()
    return [packed[4 * a : 4 * b] for a, b in zip((stop - count).tolist(), stop.tolist())]


class Solver:
    """Best paths of texts, remembering those of frequent segments across batches and tasks."""

    def __init__(self, vocabulary: Vocabulary, keep_ids: bool):
        self.vocabulary = vocabulary
        self.keep_ids = keep_ids
        self.known: dict = {}

    def solve(self, texts: list[str | None]):
        """For each text, what is known of each of its segments: the packed ids, or the count and score."""
        at = 0
        while at < len(texts):
            group, size = [], 0
            # Every segment is held once, however often the texts repeat it.
            present: dict[str, str] = {}
            while at < len(texts) and size < GROUP_CHARS:
                group.append([present.setdefault(s, s) for s in self.vocabulary.segments(texts[at] or "")])
                size += len(texts[at] or "")
                at += 1
            if len(self.known) > REMEMBERED:
                self.known = {s: self.known[s] for s in present if s in self.known}
            self._learn([s for s in present if s not in self.known])
            for segments in group:
                yield [self.known[s] for s in segments]

    def _learn(self, segments: list[str]) -> None:
        vocabulary = self.vocabulary
        usual = [s for s in segments if len(s) <= 4 * vocabulary.longest and vocabulary.usual_characters.issuperset(s)]
        usual.sort(key=len, reverse=True)
        for at in range(0, len(usual), GROUP_SEGMENTS):
            part = usual[at : at + GROUP_SEGMENTS]
            score, count, back = best_paths(vocabulary, part)
            self.known.update(zip(part, _paths(count, *back) if self.keep_ids else zip(count.tolist(), score.tolist())))
        for segment in set(segments).difference(usual) if len(usual) < len(segments) else ():
            if self.keep_ids:
                self.known[segment] = np.array(encode_segment(vocabulary, segment), dtype=np.int32).tobytes()
            else:
                self.known[segment] = count_segment(vocabulary, segment)


def count_segment(vocabulary: Vocabulary, segment: str) -> tuple[int, float]:
    """Number of pieces and score of the best path, without keeping the path."""
    score, count = [0.0], [0]
    held = 1
    for last, (length, value, i) in vocabulary.matches(segment):
        before = last + 1 - length
        total = score[before] + value
        if last + 1 == held:
            score.append(total)
            held += 1
        elif total > score[-1]:
            score[-1] = total
            count.pop()
        else:
            continue
        count.append(count[before] + (1 if i >= 0 else len(vocabulary.unknown_ids(segment[last]))))
    return count[-1], score[-1]


def decode_ids(vocabulary: Vocabulary, ids) -> str:
    """The text that the ids stand for; runs of byte pieces are read as UTF-8."""
    text = b"".join(map(vocabulary.bytes.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if vocabulary.dummy_prefix and text.startswith(" ") else text


def encode(text: Column, model_path: str | None = None) -> Column:
    """Array of piece ids per text; empty for a null or empty text."""
    model = Path(model_path or default_model_path()).read_bytes()

    @F.pandas_udf("array<int>")
    def to_ids(texts: pd.Series) -> pd.Series:
        found = solver(model, True).solve(texts.tolist())
        return pd.Series([np.frombuffer(b"".join(f), dtype=np.int32) for f in found], index=texts.index)

    return to_ids(text)


def decode(ids: Column, model_path: str | None = None) -> Column:
    """The text of an array of piece ids; null for a null array.

    Each id is looked up in a constant list of the pieces' bytes, without Python.
    """
    vocabulary = load(Path(model_path or default_model_path()).read_bytes())
    parts = F.split(F.lit(" ".join(b.hex() for b in vocabulary.bytes)), " ")
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: parts[i]), ""))
    # Byte pieces may form anything; what is no UTF-8 becomes replacement characters.
    text = F.make_valid_utf8(joined.cast("string"))
    return F.regexp_replace(text, "^ ", "") if vocabulary.dummy_prefix else text


def count(text: Column, model_path: str | None = None) -> Column:
    """Struct ``(n_pieces, score)`` per text, both 0 for a null or empty text."""
    model = Path(model_path or default_model_path()).read_bytes()

    @F.pandas_udf("n_pieces long, score double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        found = solver(model, False).solve(texts.tolist())
        rows = [(sum(n for n, _ in f), math.fsum(s for _, s in f)) for f in found]
        return pd.DataFrame(rows, columns=["n_pieces", "score"], index=texts.index)

    return measure(text)


@functools.lru_cache(maxsize=2)
def solver(model: bytes, keep_ids: bool) -> Solver:
    return Solver(load(model), keep_ids)
