"""Texts of any shape as ids of a byte-level tokenizer."""

from __future__ import annotations

import re
from collections.abc import Iterator

# The tokenizer's split pattern backtracks through a run of white space, which
# overflows its stack when the run is very long.
LONGEST_SPACE = 4_096
_LONG_SPACE = re.compile(rf"\s{{{2 * LONGEST_SPACE},}}")


def _stretches(text: str) -> Iterator[str]:
    """The text in order, cut only inside very long runs of white space.

    The last stretch of a run keeps at least ``LONGEST_SPACE`` characters before
    the next word, so the ids of all other text stay as they are.
    """
    at = 0
    for run in _LONG_SPACE.finditer(text):
        for cut in range(run.start() + LONGEST_SPACE, run.end() - LONGEST_SPACE + 1, LONGEST_SPACE):
            yield text[at:cut]
            at = cut
    yield text[at:]


def encode(tokens, text: str) -> list[int]:
    """Ids of ``text`` under a ``tiktoken`` encoding; every text decodes to itself."""
    if len(text) < 2 * LONGEST_SPACE:
        return tokens.encode_ordinary(text)
    return [i for stretch in _stretches(text) for i in tokens.encode_ordinary(stretch)]
