"""A small causal language model over subword ids: one self-attention layer, trained and run in numpy.

The model predicts the class of the next id from the ids before it, and the id
from its class. Long texts are scored in overlapping windows: each window of
``CONTEXT`` ids scores its last ``STRIDE``, so every id is scored once and with
at least ``CONTEXT - STRIDE`` ids of context.
"""

from __future__ import annotations

import base64
import functools
import os
from dataclasses import dataclass

import numpy as np

CONTEXT = 64
STRIDE = 32
CLASSES = 128
# Frequent ids have their own vector, all others that of their class.
OWN_VECTORS = 4096
WIDTH = 16
WINDOWS_AT_ONCE = 64
WINDOWS_PER_STEP = 64
# Rounds of training; the weights that parts of the texts lead to are averaged after each.
ROUNDS = 8
# Columns of an id's profile: the frequent ids and all others, after it and before it.
NEIGHBOURS = 2 * CLASSES + 2
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=1)
def tokenizer(ranks: bytes):
    """The byte-level tokenizer of a rank file."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


@dataclass
class AttentionModel:
    """``end`` closes a text and stands before it. ``slot`` and ``group`` map ids to vectors and classes."""

    end: int
    slot: np.ndarray
    group: np.ndarray
    in_group: np.ndarray
    weights: dict[str, np.ndarray]


def windows(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs ``(n, CONTEXT)``, targets ``(n, STRIDE)`` (-1 past a text's end) and each window's text."""
    inputs, targets, owner = [], [], []
    for i, ids in enumerate(texts):
        count = -(-(len(ids) + 1) // STRIDE)
        target = np.full(count * STRIDE, -1, dtype=np.int32)
        target[: len(ids)] = ids
        target[len(ids)] = end
        before = np.full(CONTEXT - STRIDE + count * STRIDE, end, dtype=np.int32)
        before[CONTEXT - STRIDE + 1 :][: len(ids)] = ids
        inputs.append(np.lib.stride_tricks.sliding_window_view(before, CONTEXT)[::STRIDE])
        targets.append(target.reshape(-1, STRIDE))
        owner.append(np.full(count, i))
    return np.concatenate(inputs), np.concatenate(targets), np.concatenate(owner)


def _attention_bias(distance: np.ndarray) -> np.ndarray:
    """Bias by distance for each query and key; keys after the query are masked."""
    gap = np.arange(CONTEXT - STRIDE, CONTEXT)[:, None] - np.arange(CONTEXT)[None, :]
    return np.where(gap >= 0, distance[np.maximum(gap, 0)], np.float32(-1e9)).astype(np.float32)


def _gradients(w: dict[str, np.ndarray], slots: np.ndarray, groups: np.ndarray) -> dict[str, np.ndarray]:
    n = len(slots)
    flat, windowed = lambda a: a.reshape(-1, a.shape[-1]), lambda a: a.reshape(n, -1, a.shape[-1])
    x = w["vectors"][slots.ravel()]
    own = flat(windowed(x)[:, CONTEXT - STRIDE :])
    query, key, value = windowed(own @ w["query"]), windowed(x @ w["key"]), windowed(x @ w["value"])
    attention = np.matmul(query, key.transpose(0, 2, 1))
    attention += _attention_bias(w["distance"])
    np.exp(attention, out=attention)
    attention /= attention.sum(axis=-1, keepdims=True)
    hidden = own + flat(np.matmul(attention, value))
    error = hidden @ w["out"] + w["bias"]
    np.exp(error, out=error)
    groups = groups.ravel()
    scored = np.flatnonzero(groups >= 0)
    error *= ((groups >= 0) / (error.sum(axis=1) * np.float32(len(scored)))).astype(np.float32)[:, None]
    error[scored, groups[scored]] -= np.float32(1 / len(scored))
    d_hidden = error @ w["out"].T
    d_score = np.matmul(windowed(d_hidden), value.transpose(0, 2, 1))
    d_value = flat(np.matmul(attention.transpose(0, 2, 1), windowed(d_hidden)))
    d_score -= np.einsum("nqk,nqk->nq", d_score, attention)[:, :, None]
    d_score *= attention
    d_query, d_key = flat(np.matmul(d_score, key)), flat(np.matmul(d_score.transpose(0, 2, 1), query))
    d_x = d_key @ w["key"].T + d_value @ w["value"].T
    windowed(d_x)[:, CONTEXT - STRIDE :] += windowed(d_hidden + d_query @ w["query"].T)
    order = np.argsort(slots.ravel(), kind="stable")
    used, first = np.unique(slots.ravel()[order], return_index=True)
    vectors = np.zeros_like(w["vectors"])
    vectors[used] = np.add.reduceat(d_x[order], first, axis=0)
    gap = np.arange(CONTEXT - STRIDE, CONTEXT)[:, None] - np.arange(CONTEXT)[None, :]
    by_gap = np.bincount(np.maximum(gap, 0).ravel(), weights=(d_score.sum(axis=0) * (gap >= 0)).ravel(), minlength=CONTEXT)
    return {
        "vectors": vectors,
        "query": own.T @ d_query,
        "key": x.T @ d_key,
        "value": x.T @ d_value,
        "distance": by_gap.astype(np.float32),
        "out": hidden.T @ error,
        "bias": error.sum(axis=0),
    }


def places_of_frequent(counts: np.ndarray) -> np.ndarray:
    """For each id its place among the most frequent ones, ``CLASSES`` for all others."""
    places = np.full(len(counts), CLASSES)
    places[np.argsort(-counts, kind="stable")[:CLASSES]] = np.arange(min(CLASSES, len(counts)))
    return places


def neighbours(stream: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A key ``id * NEIGHBOURS + neighbour`` for the id after and the id before each id of a stream."""
    stream = stream.astype(np.int64)
    after = stream[:-1] * NEIGHBOURS + places[stream[1:]]
    before = stream[1:] * NEIGHBOURS + CLASSES + 1 + places[stream[:-1]]
    return np.concatenate([after, before])


def _classes(counts: np.ndarray, keys: np.ndarray, times: np.ndarray, generator: np.random.Generator) -> np.ndarray:
    """Group ids by how often each of their neighbours occurs (k-means)."""
    seen = np.flatnonzero(counts)
    row = np.zeros(len(counts), dtype=np.int64)
    row[seen] = np.arange(len(seen))
    profile = np.zeros((len(seen), NEIGHBOURS), dtype=np.float32)
    profile[row[keys // NEIGHBOURS], keys % NEIGHBOURS] = times
    profile = np.sqrt(profile / np.maximum(profile.sum(axis=1, keepdims=True), 1))
    weight = counts[seen].astype(float)
    centres = profile[generator.choice(len(seen), CLASSES, p=weight / weight.sum())]
    for _ in range(10):
        nearest = (profile @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for k in np.unique(nearest):
            own = nearest == k
            centres[k] = np.average(profile[own], axis=0, weights=weight[own])
    group = np.full(len(counts), CLASSES - 1)
    group[seen] = nearest
    return group


def untrained(counts: np.ndarray, keys: np.ndarray, times: np.ndarray, seed: int = 7) -> AttentionModel:
    """A model with classes and frequencies from the counts of ids and of ``neighbours``, and random weights.

    The last id is the end of a text.
    """
    generator = np.random.default_rng(seed)
    group = _classes(counts, keys, times, generator)
    slot = OWN_VECTORS + group
    slot[np.argsort(-counts, kind="stable")[:OWN_VECTORS]] = np.arange(min(OWN_VECTORS, len(counts)))
    smoothed = counts + 0.1
    in_group = np.log10(smoothed / np.bincount(group, weights=smoothed, minlength=CLASSES)[group])
    normal = lambda *shape: (generator.standard_normal(shape) * 0.1).astype(np.float32)
    weights = {
        "vectors": normal(OWN_VECTORS + CLASSES, WIDTH) * 3,
        "query": normal(WIDTH, WIDTH),
        "key": normal(WIDTH, WIDTH),
        "value": normal(WIDTH, WIDTH),
        "distance": -0.1 * np.arange(CONTEXT, dtype=np.float32),
        "out": normal(WIDTH, CLASSES),
        "bias": np.log(np.bincount(group, weights=smoothed, minlength=CLASSES) / smoothed.sum() + 1e-9).astype(np.float32),
    }
    return AttentionModel(len(counts) - 1, slot, group, in_group, weights)


def train_round(
    model: AttentionModel, texts: list[np.ndarray], turn: int, least_steps: int, seed: int
) -> tuple[dict[str, np.ndarray], int]:
    """The model's weights after one of ``ROUNDS`` rounds over the texts, and the number of windows learned from.

    The rounds share the windows of the texts out among them, so that together
    they learn from every one. Few windows are used again until ``least_steps``.
    """
    inputs, targets, _ = windows(texts, model.end)
    order = np.random.default_rng(seed).permutation(len(inputs))
    own = order[turn::ROUNDS] if len(order) >= ROUNDS else order
    steps = max(least_steps, -(-len(own) // WINDOWS_PER_STEP))
    weights = {k: v.copy() for k, v in model.weights.items()}
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step, pick in enumerate(np.resize(own, (steps, WINDOWS_PER_STEP)), 1):
        target = targets[pick]
        gradients = _gradients(weights, model.slot[inputs[pick]], np.where(target >= 0, model.group[target], -1))
        rate = 0.02 * (1 - (turn + step / (steps + 1)) / ROUNDS)
        for name, gradient in gradients.items():
            mean, square = moment[name]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            scale = np.sqrt(square / (1 - 0.99**step)) + 1e-8
            weights[name] -= (rate * mean / (1 - 0.9**step) / scale).astype(np.float32)
    return weights, len(own)


def score(model: AttentionModel, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text, its end included."""
    w = model.weights
    vectors = w["vectors"]
    # Without positions in the vectors, projections are looked up rather than computed.
    query, key, value = vectors @ w["query"], vectors @ w["key"], vectors @ w["value"]
    bias = _attention_bias(w["distance"])
    inputs, targets, owner = windows(texts, model.end)
    out = np.zeros(len(texts))
    for at in range(0, len(inputs), WINDOWS_AT_ONCE):
        slots = model.slot[inputs[at : at + WINDOWS_AT_ONCE]]
        target = targets[at : at + WINDOWS_AT_ONCE]
        own = slots[:, CONTEXT - STRIDE :]
        attention = np.matmul(query[own], key[slots].transpose(0, 2, 1))
        attention += bias
        np.exp(attention, out=attention)
        mixed = np.matmul(attention, value[slots]) / attention.sum(axis=-1, keepdims=True)
        logits = (vectors[own] + mixed).reshape(-1, WIDTH) @ w["out"] + w["bias"]
        chosen = logits[np.arange(len(logits)), model.group[target].ravel()]
        np.exp(logits, out=logits)
        log = (chosen - np.log(logits.sum(axis=-1))).reshape(target.shape) / np.log(10) + model.in_group[target]
        out += np.bincount(owner[at : at + WINDOWS_AT_ONCE], (log * (target >= 0)).sum(axis=1), len(texts))
    return out
