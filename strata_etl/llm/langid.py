"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside the scan's tasks and sums them with
Spark; the resulting matrix of log probabilities (languages x ``BUCKETS``) is
broadcast, and batches of texts are scored with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
# Texts are scored in slices of about this many characters, so that the
# temporary arrays of a task stay small however long a text is.
SLICE_CHARS = 1 << 20
UNDETERMINED = "und"
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@dataclass
class LanguageModel:
    """Log probabilities: ``prior`` per language, ``grams`` per language and n-gram bucket."""

    languages: list[str]
    prior: np.ndarray
    grams: np.ndarray


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of the texts in slices: (code points, start of each piece, its text's index).

    Pieces are separated by a zero, which n-grams never span.
    """
    pieces: list[str] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        text = text.lower()
        for at in range(0, len(text), SLICE_CHARS):
            piece = text[at : at + SLICE_CHARS]
            if held and held + len(piece) > SLICE_CHARS:
                yield _encoded(pieces, owners)
                pieces, owners, held = [], [], 0
            pieces.append(piece)
            owners.append(i)
            held += len(piece) + 1
    if pieces:
        yield _encoded(pieces, owners)


def _encoded(pieces: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(("\0".join(pieces) + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(p) + 1 for p in pieces])
    return codes, np.cumsum(lengths) - lengths, np.array(owners)


def _buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram at every position; ``BUCKETS`` where it meets a separator."""
    mixed = np.zeros(len(codes), dtype=np.uint32)
    outside = np.zeros(len(codes), dtype=bool)
    for order in ORDERS:
        shift = order - 1
        mixed[: len(codes) - shift] += (codes[shift:] + np.uint32(order)) * _MULTIPLIERS[shift]
        outside[: len(codes) - shift] |= codes[shift:] == 0
        outside[len(codes) - shift :] = True
        buckets = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)).astype(np.intp)
        buckets[outside] = BUCKETS
        yield buckets


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` columns; rows with a null in either teach nothing.

    All rows are counted. What reaches the driver is one count per language and
    bucket, whatever the number of rows.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(BUCKETS + 2, dtype=np.int64))
                total[-1] += len(part)
                for codes, _, _ in _slices(part["text"].tolist()):
                    for buckets in _buckets(codes):
                        total[:-1] += np.bincount(buckets, minlength=BUCKETS + 1)
        for lang, total in totals.items():
            total[BUCKETS] = 0
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": total[used]})

    counts = (
        rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + 2))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"].to_numpy(dtype=int)] = counts["n"]
    grams = np.log(table[:, :BUCKETS] + 0.5)
    grams -= np.log(np.exp(grams).sum(axis=1, keepdims=True))
    grams = np.hstack([grams, np.zeros((len(languages), 1))])
    return LanguageModel(languages, np.log(np.maximum(table[:, -1], 1) / max(table[:, -1].sum(), 1)), grams)


def score_texts(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text and its posterior probability."""
    scores = np.tile(model.prior, (len(texts), 1))
    for codes, starts, owners in _slices(texts):
        for buckets in _buckets(codes):
            for k, row in enumerate(model.grams):
                np.add.at(scores[:, k], owners, np.add.reduceat(row[buckets], starts))
    best = scores.argmax(axis=1)
    odds = np.exp(scores - scores[np.arange(len(texts)), best][:, None])
    return best, 1 / odds.sum(axis=1)


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct ``(lang, score)`` per text.

    ``lang`` is a learned language, or ``und`` with score 0 where the text is
    null, empty or has no letter, or where no language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=texts.index)
        usable = texts.map(has_letter).to_numpy(dtype=bool) & bool(known.languages)
        if usable.any():
            best, score = score_texts(known, texts[usable].tolist())
            out.loc[usable, "lang"] = np.array(known.languages, dtype=object)[best]
            out.loc[usable, "score"] = score
        return out

    return identify(text)
