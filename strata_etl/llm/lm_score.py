"""Language-model scores of whole documents beside a word-frequency baseline.

The baseline counts every word of the training documents. Chunks of documents
ask for the counts of their distinct words, one packed message per bucket of
words, so that neither a frequent word nor a word per row crosses the network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata_etl.llm import attention, subwords
from strata_etl.llm.chunks import by_bucket, in_chunks
from strata_etl.llm.words import word_hashes

# Steps of each training round over a small table, whose windows are used repeatedly.
LEAST_STEPS = 190
GROUP_IDS = 1 << 16
# Stands for the bucket in the message that holds a chunk's subword ids.
ENCODED = -1
END = np.uint64(0x5851F42D4C957F2D)


def _unpacked(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """A chunk's documents in an order that only depends on them, and which of them are for training."""
    rows = rows.sort_values(["doc_id", "text"], kind="stable").reset_index(drop=True)
    return rows.assign(text=rows["text"].str[1:]), (rows["text"].str[0] == "1").to_numpy(dtype=bool)


def _texts(ids: bytes, end: int) -> list[np.ndarray]:
    """The subword ids of each text, without the end that closes it."""
    stream = np.frombuffer(ids, np.min_scalar_type(end))
    ends = np.flatnonzero(stream == end)
    return [stream[a:b] for a, b in zip(np.append(0, ends[:-1] + 1), ends)]


def fit(spark: SparkSession, encoded: DataFrame, end: int) -> attention.AttentionModel:
    """An attention model of all training texts in ``encoded`` (``chunk``, ``ids``, ``training``).

    Frequencies and classes come from counts over all texts. The weights are
    trained on each chunk by itself and averaged after every round, so the
    training grows with the table and only counts and weights leave the tasks.
    """

    def training_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[np.ndarray]]]:
        for rows in batches:
            for chunk, ids, training in zip(rows["chunk"], rows["ids"], rows["training"]):
                texts = [t for t, own in zip(_texts(ids, end), np.frombuffer(training, bool)) if own]
                if texts:
                    yield chunk, texts

    def summed(keys_of: Callable[[np.ndarray], np.ndarray], n_keys: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys that occur in the streams of training texts, and how often."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(n_keys, dtype=np.uint32)
            for _, texts in training_texts(batches):
                stream = np.concatenate([[end], *(x for ids in texts for x in (ids, [end]))])
                np.add.at(total, keys_of(stream), np.uint32(1))
            keys = np.flatnonzero(total)
            yield pd.DataFrame({"key": keys, "times": total[keys].astype(np.int64)})

        found = encoded.mapInPandas(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
        table = found.toArrow()
        order = np.argsort(table["key"].to_numpy())
        return table["key"].to_numpy()[order], table["times"].to_numpy()[order]

    counts = np.zeros(end + 1, dtype=np.int64)
    ids, times = summed(lambda stream: stream[1:], end + 1)
    counts[ids] = times
    counts[end] += 1  # the one before the first text
    places = attention.places_of_frequent(counts)
    pairs = summed(lambda stream: attention.neighbours(stream, places), (end + 1) * attention.NEIGHBOURS)
    model = attention.untrained(counts, *pairs)
    if not len(ids):
        return model
    least_steps = LEAST_STEPS // encoded.count()
    for turn in range(attention.ROUNDS):
        current = spark.sparkContext.broadcast(model)

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for chunk, texts in training_texts(batches):
                weights, n_windows = attention.train_round(current.value, texts, turn, least_steps, seed=chunk)
                flat = np.concatenate([w.ravel() for w in weights.values()]).astype(np.float64)
                yield pd.DataFrame({"windows": [n_windows], "weights": [(flat * n_windows).tobytes()]})

        trained = encoded.mapInPandas(train, "windows long, weights binary").rdd
        n_windows, total = trained.map(lambda r: (r["windows"], np.frombuffer(r["weights"]))).treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1])
        )
        cuts = np.cumsum([w.size for w in model.weights.values()])[:-1]
        parts = np.split((total / n_windows).astype(np.float32), cuts)
        weights = {k: part.reshape(w.shape) for (k, w), part in zip(model.weights.items(), parts)}
        model = replace(model, weights=weights)
    return model


class _Words:
    """The tokens of a chunk's documents, an end after each, as distinct hashes and references to them."""

    def __init__(self, rows: pd.DataFrame):
        own = [np.append(w, END) for w in word_hashes(rows["text"].tolist())]
        self.lengths = np.array([len(w) for w in own])
        self.distinct, self.which = np.unique(np.concatenate(own), return_inverse=True)


def _buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).astype(np.int64)


def _totals(messages: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of the words that each chunk sent; the bucket's own totals stand in its first row."""
    sent = [np.frombuffer(m, np.uint64) for m in messages["words"]]
    counts = np.concatenate([np.frombuffer(m, np.uint32) for m in messages["counts"]])
    distinct, which = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(total, which, counts)
    cuts = np.cumsum([len(s) for s in sent])[:-1]
    first = np.arange(len(messages)) == 0
    return pd.DataFrame(
        {
            "chunk": messages["chunk"],
            "bucket": messages["bucket"],
            "counts": [x.tobytes() for x in np.split(total[which], cuts)],
            "tokens": np.where(first, total.sum(), 0),
            "words": np.where(first, (total > 0).sum(), 0),
        }
    )


def score_documents(
    spark: SparkSession, documents: DataFrame, is_training: Column, ranks_path: str | None = None
) -> DataFrame:
    """``doc_id``, ``is_training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens of the baseline are lower-case words and one end per document; its
    score adds log10 of their add-one smoothed frequencies in the training
    documents. ``score`` is the log10 probability that the attention model gives
    the whole text. A null text is empty. Rows without an id take part like others.
    """
    ranks = Path(ranks_path or attention.default_ranks_path()).read_bytes()
    marked = documents.select("doc_id", "text", is_training.alias("is_training"))
    end = attention.tokenizer(ranks).n_vocab
    # The mark travels as the text's first character.
    chunks, n_buckets = in_chunks(
        marked.select("doc_id", F.concat(F.col("is_training").cast("int").cast("string"), F.coalesce("text", F.lit(""))).alias("text"))
    )

    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        rows, training = _unpacked(rows)
        tokens, kind = attention.tokenizer(ranks), np.min_scalar_type(end)
        ids = b"".join(np.array([*subwords.encode(tokens, text), end], dtype=kind).tobytes() for text in rows["text"])
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "ids": [ids], "training": [training.tobytes()]})

    encoded = chunks.groupBy("chunk").applyInPandas(encode, "chunk long, ids binary, training binary").checkpoint()
    model = spark.sparkContext.broadcast(fit(spark, encoded, end))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        rows, training = _unpacked(rows)
        words = _Words(rows)
        weights = np.repeat(training, words.lengths)
        counts = np.bincount(words.which, weights=weights, minlength=len(words.distinct)).astype(np.uint32)
        sent = [
            (bucket, rows["chunk"].iat[0], words.distinct[part].tobytes(), counts[part].tobytes())
            for bucket, part in by_bucket(_buckets(words.distinct, n_buckets))
        ]
        return pd.DataFrame(sent, columns=["bucket", "chunk", "words", "counts"])

    answers = (
        chunks.groupBy("chunk")
        .applyInPandas(ask, "bucket long, chunk long, words binary, counts binary")
        .groupBy("bucket")
        .applyInPandas(_totals, "chunk long, bucket long, counts binary, tokens long, words long")
        .checkpoint()
    )
    train_tokens, vocabulary = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("words")).first())

    def finish(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows, training = _unpacked(rows)
        words = _Words(rows)
        counts = np.zeros(len(words.distinct), dtype=np.int64)
        messages = dict(zip(found["bucket"], found["counts"]))
        for bucket, part in by_bucket(_buckets(words.distinct, n_buckets)):
            counts[part] = np.frombuffer(messages[bucket], np.int64)
        first = np.cumsum(words.lengths) - words.lengths
        logs = np.add.reduceat(np.log10(counts + 1.0)[words.which], first)
        known = np.add.reduceat((counts > 0)[words.which].astype(np.int64), first)
        scores, group, held = [], [], 0
        for ids in _texts(messages[ENCODED], end):
            group.append(ids)
            held += len(ids)
            if held > GROUP_IDS:
                scores.append(attention.score(model.value, group))
                group, held = [], 0
        if group:
            scores.append(attention.score(model.value, group))
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "is_training": training,
                "n_tokens": words.lengths,
                "n_known": known,
                "train_tokens": train_tokens,
                "base_score": logs - words.lengths * np.log10(train_tokens + vocabulary + 1),
                "score": np.concatenate(scores),
            }
        )

    schema = (
        "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    replies = answers.select("chunk", "bucket", "counts").union(encoded.select("chunk", F.lit(ENCODED), "ids"))
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInPandas(finish, schema)
