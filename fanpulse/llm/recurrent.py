"""A small gated recurrent language model in numpy.

Words fall into groups.  The output first chooses a group and then, inside a
`closed` group, the word: two short softmax layers instead of one over the
whole vocabulary.  All other words belong to `open` groups, within which the
caller knows their frequencies.  Texts lie one after another in parallel
streams; the state runs through a whole text, window after window, and starts
anew with the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WIDTH = 16      # numbers in the state
GROUP = 32      # words in a closed group
WINDOW = 32     # steps that gradients go back, and that are scored at once
STREAMS = 256


class Model(NamedTuple):
    """Tokens 0 to closed * GROUP - 1 are single words, those after them open groups."""

    token: np.ndarray       # token -> what it adds to gate and candidate
    state: np.ndarray       # state -> gate and candidate
    group: np.ndarray       # state -> group scores
    group_bias: np.ndarray
    word: np.ndarray        # closed group, state -> word scores
    word_bias: np.ndarray


def new_model(frequency: np.ndarray, closed: int, seed: int = 0) -> Model:
    """A model whose first guesses are the tokens' frequencies."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    log = np.log(frequency + 0.5).astype(np.float32)
    words = log[:closed * GROUP].reshape(closed, GROUP)
    groups = np.concatenate([np.log(np.exp(words).sum(1)), log[closed * GROUP:]])
    return Model(draw(len(frequency), 2 * WIDTH), draw(WIDTH, 2 * WIDTH), draw(WIDTH, len(groups)), groups,
                 draw(closed, WIDTH, GROUP), words.copy())


def streams(tokens: np.ndarray, bounds: np.ndarray, count: int = STREAMS) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of up to `count` runs of whole texts, the longest first."""
    share = max(1, -(-len(tokens) // count))
    starts = bounds[:-1][np.diff(bounds) > 0]
    first = starts[np.unique(starts // share, return_index=True)[1]]
    length = np.diff(np.append(first, len(tokens)))
    order = np.argsort(-length, kind="stable")
    return first[order], length[order]


def _softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    total = scores.sum(1, keepdims=True)
    return scores, total


def outputs(model: Model, states: np.ndarray, tokens: np.ndarray,
            learn: Model | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each token given the state before it.

    With `learn`, adds the gradients to it and returns those of the states.
    """
    closed = len(model.word)
    single = tokens < closed * GROUP
    group = np.where(single, tokens // GROUP, tokens - closed * (GROUP - 1))
    at = np.arange(len(tokens))
    p, total = _softmax(states @ model.group + model.group_bias)
    log = np.log(p[at, group] / total[:, 0] + 1e-30)
    back = None
    if learn is not None:
        p /= total
        p[at, group] -= 1
        back = p @ model.group.T
        learn.group[:] += states.T @ p
        learn.group_bias[:] += p.sum(0)
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(closed + 1))
    for g in range(closed):
        rows = order[ends[g]:ends[g + 1]]
        if len(rows):
            word, inside = tokens[rows] - g * GROUP, np.arange(len(rows))
            s = states[rows]
            p, total = _softmax(s @ model.word[g] + model.word_bias[g])
            log[rows] += np.log(p[inside, word] / total[:, 0] + 1e-30)
            if learn is not None:
                p /= total
                p[inside, word] -= 1
                back[rows] += p @ model.word[g].T
                learn.word[g] += s.T @ p
                learn.word_bias[g] += p.sum(0)
    return log, back


def windows(model: Model, tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
    """Positions, states before them, and what the backward pass needs, window after window.

    The state before a text's first token is zero.
    """
    begins = np.zeros(len(tokens) + 1, bool)
    begins[bounds[:-1]] = True
    first, length = streams(tokens, bounds)
    state = np.zeros((len(first), WIDTH), np.float32)
    for start in range(0, int(length.max(initial=0)), WINDOW):
        steps = []
        for t in range(start, min(start + WINDOW, int(length[0]))):
            active = int(np.searchsorted(-length, -t))
            position = first[:active] + t
            fresh = begins[position]
            old = state[:active]
            if t:
                last = tokens[position - 1]
                both = np.tanh(model.token[last] + old @ model.state)
                gate, new = both[:, :WIDTH] * 0.5 + 0.5, both[:, WIDTH:]
                state = new + gate * (old - new)
                state[fresh] = 0
            else:
                last = both = None
            steps.append((position, fresh, last, old, both, state))
        yield steps


def log_probabilities(model: Model, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of every token, each text read as a whole."""
    out = np.zeros(len(tokens))
    for steps in windows(model, tokens, bounds):
        position = np.concatenate([s[0] for s in steps])
        out[position], _ = outputs(model, np.concatenate([s[5] for s in steps]), tokens[position])
    return out


def gradients(model: Model, steps: list, tokens: np.ndarray) -> tuple[Model, float]:
    """Gradients of one window's mean loss (backpropagation ends at its first step), and the loss."""
    learn = Model(*(np.zeros_like(p) for p in model))
    position = np.concatenate([s[0] for s in steps])
    log, back = outputs(model, np.concatenate([s[5] for s in steps]), tokens[position], learn)
    ends = np.cumsum([len(s[0]) for s in steps])
    later = np.zeros((0, WIDTH), np.float32)
    seen, given = [], []
    for (_, fresh, last, old, both, _), end in zip(reversed(steps), reversed(ends)):
        grad = back[end - len(fresh):end].copy()
        grad[:len(later)] += later
        if last is None:
            break
        grad[fresh] = 0
        gate, new = both[:, :WIDTH] * 0.5 + 0.5, both[:, WIDTH:]
        inner = np.concatenate([grad * (old - new) * 0.5, grad * (1 - gate)], 1) * (1 - both * both)
        learn.state[:] += old.T @ inner
        later = grad * gate + inner @ model.state.T
        seen.append(last)
        given.append(inner)
    if seen:
        token, inner = np.concatenate(seen), np.concatenate(given)
        order = np.argsort(token, kind="stable")
        new = np.flatnonzero(np.diff(token[order], prepend=-1))
        learn.token[token[order][new]] = np.add.reduceat(inner[order], new)
    for g in learn:
        g /= len(position)
    return learn, -float(log.mean())


class Adam:
    """Changes a model's weights in place, by gradients scaled with their recent size."""

    def __init__(self, model: Model):
        self.model, self.done = model, 0
        self.mean, self.square = ([np.zeros_like(p) for p in model] for _ in range(2))

    def step(self, steps: list, tokens: np.ndarray, rate: float) -> None:
        """Learn from one window."""
        self.done += 1
        for p, g, m, v in zip(self.model, gradients(self.model, steps, tokens)[0], self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.005 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** self.done)) / (np.sqrt(v / (1 - 0.995 ** self.done)) + 1e-7)


def fit(model: Model, tokens: np.ndarray, bounds: np.ndarray, updates: int = 900, rate: float = 0.01) -> Model:
    """Adam over the windows of the texts, again from the start when they run out."""
    adam = Adam(model)
    while adam.done < updates and len(tokens):
        for steps in windows(model, tokens, bounds):
            if adam.done == updates:
                break
            adam.step(steps, tokens, rate * min(1.0, 2 * (1 - (adam.done + 1) / (updates + 1))))
    return model
