"""A linear-chain conditional random field over hashed features, in numpy.

Items of many sequences are handled together as one chain that restarts at each
sequence.  The chain is cut into blocks: the product of a block's transition
matrices gives the messages at its edges, after which all blocks are worked
through side by side.  The result is exact, and the number of numpy steps grows
with the square root of the number of items, not with the longest sequence.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Features:
    """Feature indices of each item: item ``i`` has ``index[offset[i]:offset[i + 1]]``, at least one."""

    index: np.ndarray
    offset: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offset) - 1), np.diff(self.offset))


@dataclass
class Model:
    """Weights (feature x label), transition scores (label x label) and scores of a first label."""

    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        """Score of each label for each item, transitions left out."""
        if len(features.offset) < 2:
            return np.empty((0, len(self.start)))
        return np.add.reduceat(self.weights[features.index], features.offset[:-1], axis=0).astype(np.float64)


def messages(model: Model, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of each item, each scaled to sum to 1; ``first`` marks where sequences begin."""
    n, k = scores.shape
    length = max(1, math.isqrt(n))
    blocks = -(-n // length)
    likely = np.ones((blocks * length, k))
    likely[:n] = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -60))
    fresh = np.ones(blocks * length, bool)
    fresh[:n] = first
    likely = np.ascontiguousarray(likely.reshape(blocks, length, k).transpose(1, 0, 2))
    fresh = fresh.reshape(blocks, length).T
    step = np.exp(model.transitions - model.transitions.max())
    start = np.exp(model.start - model.start.max())

    product = np.broadcast_to(np.eye(k), (blocks, k, k)).copy()
    for t in range(length):
        ended = product[fresh[t]].sum(2, keepdims=True)  # what the sequence before it weighs, by its entry label
        product = (product @ step) * likely[t][:, None, :]
        product[fresh[t]] = ended * (start * likely[t][fresh[t]])[:, None, :]
        product /= product.max((1, 2), keepdims=True)
    into, out = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        into[b] = into[b - 1] @ product[b - 1]
        into[b] /= into[b].sum()
    for b in range(blocks - 1, 0, -1):
        out[b - 1] = product[b] @ out[b]
        out[b - 1] /= out[b - 1].sum()

    forward, backward = np.empty_like(likely), np.empty_like(likely)
    now = into
    for t in range(length):
        now = np.where(fresh[t][:, None], start, now @ step) * likely[t]
        now /= now.sum(1, keepdims=True)
        forward[t] = now
    now = out
    backward[-1] = now
    for t in range(length - 2, -1, -1):
        now = np.where(fresh[t + 1][:, None], 1.0, (now * likely[t + 1]) @ step.T)
        now /= now.sum(1, keepdims=True)
        backward[t] = now
    return tuple(m.transpose(1, 0, 2).reshape(-1, k)[:n] for m in (forward, backward))


def posteriors(model: Model, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each label for each item, by forward-backward."""
    if not len(scores):
        return scores
    forward, backward = messages(model, scores, first)
    both = forward * backward
    return both / both.sum(1, keepdims=True)


def best_labels(model: Model, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The most probable labels of each sequence as a whole, by Viterbi."""
    n = len(scores)
    begins = np.flatnonzero(first)
    lengths = np.diff(np.append(begins, n))
    order = np.argsort(-lengths, kind="stable")  # sequences still running at a step come first
    begins, lengths = begins[order], lengths[order]
    labels, back = np.zeros(n, np.int64), np.zeros(scores.shape, np.int64)
    best = model.start + scores[begins]
    last = best.copy()
    for t in range(1, int(lengths.max(initial=0))):
        running = int(np.searchsorted(-lengths, -t))
        options = best[:running, :, None] + model.transitions
        at = begins[:running] + t
        back[at] = options.argmax(1)
        best = options.max(1) + scores[at]
        last[:running] = best
    label = last.argmax(1) if n else np.empty(0, np.int64)
    for t in range(int(lengths.max(initial=0)) - 1, -1, -1):
        running = int(np.searchsorted(-lengths, -t))
        at = begins[:running] + t
        labels[at] = label[:running]
        if t:
            label[:running] = back[at, label[:running]]
    return labels


def untrained(size: int, n_labels: int) -> Model:
    """A model that finds all labels equally likely."""
    return Model(np.zeros((size, n_labels), np.float32), np.zeros((n_labels, n_labels)), np.zeros(n_labels))


def fit(features: Features, labels: np.ndarray, first: np.ndarray, size: int, n_labels: int,
        rounds: int = 25, rate: float = 0.5, decay: float = 1e-4) -> Model:
    """Maximum likelihood with a small quadratic penalty, by full-batch adaptive gradient steps."""
    model = untrained(size, n_labels)
    improve(model, squares(model), features, np.arange(len(labels)), labels, first, rounds, rate, decay)
    return model


def squares(model: Model) -> list[np.ndarray]:
    """Sums of squared slopes, which shorten later steps; all 0 before the first one."""
    return [np.zeros_like(a, np.float64) for a in (model.weights, model.transitions, model.start)]


def improve(model: Model, seen: list[np.ndarray], features: Features, item: np.ndarray, labels: np.ndarray, first: np.ndarray,
            rounds: int, rate: float = 0.5, decay: float = 1e-4) -> None:
    """Take ``rounds`` steps of :func:`fit` on these items, changing ``model`` and ``seen``.

    ``item`` tells which entry of ``features`` each item has, so that equal items share one.
    """
    size, n_labels = model.weights.shape
    truth = np.eye(n_labels)[labels]
    inner = np.flatnonzero(~first)
    owner = features.owner
    moves = truth[inner - 1].T @ truth[inner]
    for _ in range(rounds):
        scores = model.scores(features)[item]
        forward, backward = messages(model, scores, first)
        chance = forward * backward
        chance /= chance.sum(1, keepdims=True)
        right = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -60)) * backward
        pairs = forward[inner - 1][:, :, None] * np.exp(model.transitions - model.transitions.max()) * right[inner][:, None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        miss = truth - chance
        missed = np.stack([np.bincount(item, miss[:, k], len(features.offset) - 1) for k in range(n_labels)], 1)
        slopes = [np.stack([np.bincount(features.index, missed[owner, k], size) for k in range(n_labels)], 1),
                  moves - pairs.sum(0), miss[first].sum(0)]
        for value, slope, total in zip((model.weights, model.transitions, model.start), slopes, seen):
            slope = slope / len(labels) - decay * value
            total += slope * slope
            value += rate * slope / np.sqrt(total + 1e-12)
