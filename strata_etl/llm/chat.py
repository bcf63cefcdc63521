"""Conversations as token sequences with a loss mask, and back.

A template marks turns with control strings::

    <s>[SYS]rules[/SYS][INST]question[/INST]answer</s>[ROLE]tool[/ROLE]result</s>

Each control string is one reserved id. Segments between them are encoded on
their own, so no text can ever produce a reserved id. A control string inside a
text gets a backslash after its first character (one more if it has some
already), so that the formatted text can be read back too.

The loss mask covers each assistant text and the ``</s>`` that ends it: the
difference of segment starts and ends, summed up along the sequence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from strata_etl.llm import attention, subwords

START, END = "<s>", "</s>"
ROLE_OPEN, ROLE_CLOSE = "[ROLE]", "[/ROLE]"
ASSISTANT = "assistant"
# Control strings around the text of a turn, by role. Other roles are named before their text.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), ASSISTANT: (None, END)}
# In the order of their ids, which follow those of the vocabulary.
CONTROLS = [START, END, "[SYS]", "[/SYS]", "[INST]", "[/INST]", ROLE_OPEN, ROLE_CLOSE]

# A conversation with more characters goes on in further rows, each of whole turns.
ROW_CHARS = 1 << 20

# First character, backslashes, rest. Controls begin with the only such character they hold, so matches never overlap.
_CONTROL = re.compile("|".join(rf"(?:(?<={re.escape(c[0])})(\\*)(?={re.escape(c[1:])}))" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?:(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])}))" for c in CONTROLS))

FORMATTED = "conv_id long, part int, n_turns int, text string, ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """The text without control strings; :func:`unescape` gives it back."""
    return _CONTROL.sub(lambda m: m.group() + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


class Template:
    """Assembles turns into ids and reads them back."""

    def __init__(self, ranks: bytes):
        self.tokens = attention.tokenizer(ranks)
        self.first = self.tokens.n_vocab
        self.ids = {control: self.first + n for n, control in enumerate(CONTROLS)}

    def turn(self, role: str, text: str) -> list[tuple[str, bool, bool]]:
        """Segments of one turn: string, whether it is a control, whether it is under the loss."""
        opening, closing = MARKS.get(role, (None, END))
        learned = role == ASSISTANT
        segments = [(opening, True, False)] if opening else []
        if role not in MARKS:
            segments = [(ROLE_OPEN, True, False), (escape(role), False, False), (ROLE_CLOSE, True, False)]
        return [*segments, (escape(text), False, learned), (closing, True, learned)]

    def assemble(self, segments: list[tuple[str, bool, bool]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the segments in a row, and their loss mask."""
        encoded = [[self.ids[s]] if control else subwords.encode(self.tokens, s) for s, control, _ in segments]
        ends = np.cumsum([len(ids) for ids in encoded])
        starts = np.concatenate([[0], ends[:-1]])
        learned = np.array([loss for *_, loss in segments])
        steps = np.zeros(ends[-1] + 1, dtype=np.int32)
        np.add.at(steps, starts[learned], 1)
        np.add.at(steps, ends[learned], -1)
        return np.fromiter((i for ids in encoded for i in ids), np.int32, ends[-1]), np.cumsum(steps[:-1]) > 0

    def read(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, str | None]]:
        """Role, text and text under the loss mask (null if none is) of every turn."""
        role, at = ASSISTANT, 0
        for stop in np.flatnonzero(ids >= self.first):
            control, own = CONTROLS[ids[stop] - self.first], ids[at:stop]
            if control == ROLE_CLOSE:
                role = self._text(own)
            elif control in (END, "[/SYS]", "[/INST]"):
                under = mask[at:stop]
                learned = self._text(own[under]) if mask[stop] or under.any() else None
                yield role, self._text(own), learned
                role = ASSISTANT
            elif control in ("[SYS]", "[INST]"):
                role = "system" if control == "[SYS]" else "user"
            at = stop + 1

    def _text(self, ids: np.ndarray) -> str:
        return unescape(self.tokens.decode_bytes(ids.tolist()).decode("utf-8"))


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"conv_id": "Int64"})


def _ranks(path: str | None) -> bytes:
    return Path(path or attention.default_ranks_path()).read_bytes()


def format_conversations(turns: DataFrame, ranks_path: str | None = None, row_chars: int = ROW_CHARS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``part``, ``n_turns``, ``text``, ``ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    rows are ordered by turn (null first), equal turns by role and text, and
    repeated rows stay. A null role or text counts as empty. A conversation
    longer than ``row_chars`` characters continues in rows with the next ``part``; a turn is
    never cut. Rows of a conversation leave in one partition, in order.
    """
    ranks = _ranks(ranks_path)

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = Template(ranks)
        name, part, held, n_turns, size = None, 0, [], 0, 0

        def row() -> tuple:
            return name, part, n_turns, "".join(s for s, *_ in held), *template.assemble(held)

        for batch in batches:
            done = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv = None if pd.isna(conv) else int(conv)
                other = conv != name
                if held and (other or size >= row_chars):
                    done.append(row())
                    part, held, n_turns, size = part + 1, [], 0, 0
                if other or (not held and part == 0):
                    name, part, held = conv, 0, [(START, True, False)]
                segments = template.turn(role or "", text or "")
                held += segments
                n_turns += 1
                size += sum(len(s) for s, *_ in segments)
            if done:
                yield _frame(done, FORMATTED)
        if held:
            yield _frame([row()], FORMATTED)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(assemble, FORMATTED)


READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def digest_conversations(formatted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Turn every formatted conversation back into its turns and return their digests, one row each.

    ``turns_sha256`` covers role, line end, text and line end of every turn,
    ``loss_sha256`` and ``loss_chars`` the text under the loss mask; both are read
    from the ids. ``formatted`` is the result of :func:`format_conversations`, whose
    order within partitions it relies on.
    """
    ranks = _ranks(ranks_path)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = Template(ranks)
        current = None

        def finished() -> tuple:
            name, n_turns, turns, chars, loss, formatted_chars = current
            return name, n_turns, turns.hexdigest(), chars, loss.hexdigest(), formatted_chars

        for batch in batches:
            done = []
            for conv, part, text, ids, mask in zip(*(batch[c] for c in ("conv_id", "part", "text", "ids", "loss_mask"))):
                if part == 0:
                    if current:
                        done.append(finished())
                    current = [None if pd.isna(conv) else int(conv), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, learned in template.read(ids, mask):
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                    if learned is not None:
                        current[3] += len(learned)
                        current[4].update(learned.encode())
                current[5] += len(text)
            if done:
                yield _frame(done, READ_BACK)
        if current:
            yield _frame([finished()], READ_BACK)

    return formatted.mapInPandas(digest, READ_BACK)
