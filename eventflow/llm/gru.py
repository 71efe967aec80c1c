"""A gated recurrent language model in numpy: truncated backpropagation and a class-factored softmax.

The output is factored: the state predicts the next token's class, and for
frequent words also the word within its class.  Other classes hold words whose
share within the class is fixed elsewhere.  Many texts run side by side, one per
lane, and the state of a lane is carried from window to window until its text ends.

All weights lie in one vector, with the output's biases as the last row of their matrix,
and what does not depend on the state is computed for a whole window at once: the
matrices are small, so that the number of calls and of passes over memory decides
how long training takes.  For the same reason lanes are columns while states follow
each other, so that each gate is one run of memory; for the output each token is a row.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WIDTH = 24
LANES = 256
WINDOW = 20
BLOCK = 16_384     # weights that are updated together, few enough to stay in the processor's cache
SAFE = 60          # scores up to this size have an exponential that float32 holds
_HALF = np.float32(0.5)
# Gates are computed as tanh of half their input.
_SCALE = np.repeat(np.array([0.5, 0.5, 1], np.float32), WIDTH)


@dataclass
class Tokens:
    """Tokens of successive texts: what goes in, what is to be predicted, and where texts begin."""

    seen: np.ndarray    # input number of the token before, or that of a text's start
    group: np.ndarray   # class of the token
    member: np.ndarray  # place in its class, or -1 if the class has no words of its own
    fresh: np.ndarray   # whether a text begins here


def new_weights(n_inputs: int, group_counts: np.ndarray, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights; the biases begin at the shares of classes and of words in them."""
    draw = np.random.default_rng(7)
    some = lambda *shape: draw.normal(0, 0.08, shape).astype(np.float32)
    inputs, update_reset, state = some(n_inputs, 3 * WIDTH), some(WIDTH, 2 * WIDTH), some(WIDTH, WIDTH)
    groups, words = some(WIDTH, len(group_counts)), some(len(word_counts), WIDTH, word_counts.shape[1])
    group_bias = np.log((group_counts + 0.5) / (group_counts + 0.5).sum())
    word_bias = np.where(word_counts > 0, np.log(np.maximum(word_counts, 1) / np.maximum(word_counts.sum(axis=1), 1)[:, None]), -30)
    with_bias = lambda x, bias: np.concatenate([x, bias[..., None, :].astype(np.float32)], axis=-2)
    return {"inputs": inputs, "gates": update_reset.T.copy(), "state": state.T.copy(),
            "groups": with_bias(groups, group_bias), "words": with_bias(words, word_bias)}


def _views(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Parts of one vector in the shapes of ``like``."""
    ends = np.cumsum([v.size for v in like.values()])
    return {k: part.reshape(v.shape) for (k, v), part in zip(like.items(), np.split(flat, ends[:-1]))}


def _step(gates: np.ndarray, state: np.ndarray, x: np.ndarray, h: np.ndarray,
          gate: np.ndarray, held: np.ndarray, new: np.ndarray, change: np.ndarray, after: np.ndarray) -> None:
    """One token in each lane: fills the gates (update, reset), what the reset gate leaves of the
    state ``h``, the proposed state, its difference from ``h``, and the state after the token."""
    np.dot(gates, h, gate)
    gate += x[:2 * WIDTH]
    np.tanh(gate, gate)
    gate *= _HALF
    gate += _HALF
    np.multiply(gate[WIDTH:], h, held)
    np.dot(state, held, new)
    new += x[2 * WIDTH:]
    np.tanh(new, new)
    np.subtract(new, h, change)
    np.multiply(change, gate[:WIDTH], after)
    after += h


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """Replace scores by their exponentials; returns the sum of each row."""
    np.exp(scores, scores)
    return scores @ np.ones(scores.shape[1], np.float32)


def _in_range(scores: np.ndarray) -> np.ndarray:
    """Scores whose exponentials float32 holds: rows are shifted if they need it, which leaves probabilities as they are."""
    if scores.size and max(scores.max(), -scores.min()) > SAFE:
        scores -= scores.max(axis=1, keepdims=True)
    return scores


def _choice(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural log probability of the chosen columns; ``scores`` is overwritten."""
    own = _in_range(scores)[np.arange(len(chosen)), chosen]
    return own - np.log(_exponentials(scores))


def _error(scores: np.ndarray, chosen: np.ndarray, share: np.float32) -> np.ndarray:
    """Probabilities less the choice, but for the factor of each row that is returned; ``scores`` is overwritten."""
    total = _exponentials(_in_range(scores))
    scores[np.arange(len(chosen)), chosen] -= total
    return (share / total)[:, None]


def _by_class(group: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Places of the tokens whose class predicts words, class by class, and each class with its begin and end."""
    at = np.flatnonzero(member >= 0)
    kinds = group[at].astype(np.int16)
    at = at[np.argsort(kinds, kind="stable")]
    ends = np.cumsum(np.bincount(kinds)).tolist()
    return at, [(k, a, b) for k, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]


def _word_scores(w: dict, states: np.ndarray, classes: list[tuple[int, int, int]]) -> np.ndarray:
    scores = np.empty((len(states), w["words"].shape[2]), np.float32)
    for kind, a, b in classes:
        np.dot(states[a:b], w["words"][kind], scores[a:b])
    return scores


def log_probabilities(w: dict, tokens: Tokens) -> np.ndarray:
    """Natural log probability of each token's class, times that of its word if the class has words."""
    n = len(tokens.seen)
    result = np.zeros(n)
    if not n:
        return result
    # Deal texts to lanes, longest first, so that all lanes end at about the same time.
    starts = np.flatnonzero(tokens.fresh)
    sizes = np.diff(np.append(starts, n))
    order = np.argsort(-sizes, kind="stable")
    n_lanes = min(LANES, len(starts))
    lanes, filled = [[] for _ in range(n_lanes)], np.zeros(n_lanes, np.int64)
    for text in order:
        lane = int(filled.argmin())
        lanes[lane].append(np.arange(starts[text], starts[text] + sizes[text]))
        filled[lane] += sizes[text]
    rank = np.argsort(-filled, kind="stable")
    place = np.full((int(filled.max()), n_lanes), -1)
    for column, lane in enumerate(rank):
        place[:filled[lane], column] = np.concatenate(lanes[lane])
    active = (place >= 0).sum(axis=1).tolist()
    gates, h = w["gates"] * _HALF, np.zeros((WIDTH, n_lanes), np.float32)
    for begin in range(0, len(place), WINDOW):
        # Lanes that end in this window run on to its end; what they give there is dropped.
        k = active[begin]
        where = place[begin:begin + WINDOW, :k]
        steps, fresh, h = len(where), tokens.fresh[where], h[:, :k].copy()
        where = where.ravel()
        x, after = _inputs(w, tokens.seen[where], steps), np.empty((steps, WIDTH, k), np.float32)
        gate, (held, new, change) = np.empty((2 * WIDTH, k), np.float32), np.empty((3, WIDTH, k), np.float32)
        for t, some in enumerate(fresh.any(axis=1).tolist()):
            if some:
                h = h * ~fresh[t]
            _step(gates, w["state"], x[t], h, gate, held, new, change, after[t])
            h = after[t]
        going = where >= 0
        states, where = _states(after)[going], where[going]
        group, member = tokens.group[where], tokens.member[where]
        chance = _choice(states @ w["groups"], group).astype(float)
        own, classes = _by_class(group, member)
        chance[own] += _choice(_word_scores(w, states[own], classes), member[own])
        result[where] = chance
    return result


def _inputs(w: dict, seen: np.ndarray, steps: int) -> np.ndarray:
    """What the tokens before add to the gates and the proposed state: step x (3 x width) x lane."""
    rows = w["inputs"].take(seen, axis=0)
    rows *= _SCALE
    return np.ascontiguousarray(rows.reshape(steps, -1, 3 * WIDTH).transpose(0, 2, 1))


def _columns(values: np.ndarray) -> np.ndarray:
    """From step x width x lane to one column for each token."""
    return values.transpose(1, 0, 2).reshape(values.shape[1], -1)


def _states(after: np.ndarray) -> np.ndarray:
    """States as rows, with a last column of ones for the biases."""
    steps, width, lanes = after.shape
    states = np.ones((steps, lanes, width + 1), np.float32)
    states[:, :, :width] = after.transpose(0, 2, 1)
    return states.reshape(-1, width + 1)


def _gradients(w: dict, tokens: Tokens, at: np.ndarray, h: np.ndarray, grad: dict) -> np.ndarray:
    """Fill ``grad`` with the mean gradients of one window (``at``: step x lane); returns the state after it.

    States go in and out as lane x width.
    """
    steps, lanes = at.shape
    flat, share = at.ravel(), np.float32(1 / at.size)
    seen, group, member, fresh = tokens.seen[flat], tokens.group[flat], tokens.member[flat], tokens.fresh[at]
    x = _inputs(w, seen, steps)
    gate, (before, held, new, change, after) = np.empty_like(x[:, :2 * WIDTH]), np.empty((5, steps, WIDTH, lanes), np.float32)
    gates, h, starts = w["gates"] * _HALF, h.T, fresh.any(axis=1).tolist()
    for t in range(steps):
        before[t] = h
        if starts[t]:
            before[t][:, fresh[t]] = 0
        _step(gates, w["state"], x[t], before[t], gate[t], held[t], new[t], change[t], after[t])
        h = after[t]
    states = _states(after)
    # Errors lack a factor for each row, which goes into the smaller matrix of each product.
    error = states @ w["groups"]
    factor = _error(error, group, share)
    np.dot((states * factor).T, error, grad["groups"])
    back = error @ w["groups"][:-1].T
    back *= factor
    own, classes = _by_class(group, member)
    own_states, own_back = states[own], np.empty((len(own), WIDTH), np.float32)
    error = _word_scores(w, own_states, classes)
    factor = _error(error, member[own], share)
    own_states *= factor
    grad["words"].fill(0)
    for kind, a, b in classes:
        np.dot(own_states[a:b].T, error[a:b], grad["words"][kind])
        np.dot(error[a:b], w["words"][kind, :-1].T, own_back[a:b])
    own_back *= factor
    back[own] += own_back
    back = np.ascontiguousarray(back.reshape(steps, lanes, WIDTH).transpose(0, 2, 1))
    # How a change of the state after a token acts on its gates and on the state before.
    update, reset = np.ascontiguousarray(gate[:, :WIDTH]), np.ascontiguousarray(gate[:, WIDTH:])
    keep = 1 - update
    new *= new
    to_new = update - update * new
    change *= update
    change *= keep
    to_reset = held - held * reset
    later, d_held, d_gates = np.zeros((3, WIDTH, lanes), np.float32)
    gates_back, state_back = w["gates"].T, w["state"].T
    for t in range(steps - 1, -1, -1):
        d_update, d_reset, d_new = x[t, :WIDTH], x[t, WIDTH:2 * WIDTH], x[t, 2 * WIDTH:]
        later += back[t]
        np.multiply(later, to_new[t], d_new)
        np.dot(state_back, d_new, d_held)
        np.multiply(later, change[t], d_update)
        np.multiply(d_held, to_reset[t], d_reset)
        np.dot(gates_back, x[t, :2 * WIDTH], d_gates)
        later *= keep[t]
        d_held *= reset[t]
        later += d_held
        later += d_gates
        if starts[t]:
            later[:, fresh[t]] = 0
    errors = x.transpose(0, 2, 1).reshape(-1, 3 * WIDTH)
    np.matmul(errors[:, :2 * WIDTH].T, _columns(before).T, grad["gates"])
    np.matmul(errors[:, 2 * WIDTH:].T, _columns(held).T, grad["state"])
    grad["inputs"].fill(0)
    # Two neighbouring weights are added at a time, as one complex number.
    pairs = 3 * WIDTH // 2
    place = (seen * pairs)[:, None] + np.arange(pairs)
    np.add.at(grad["inputs"].ravel().view(np.complex64), place.ravel(), errors.ravel().view(np.complex64))
    return h.T


def train(w: dict, chunks: Iterable[Tokens], lanes: int = 64, rate: float = 0.01) -> tuple[dict, int]:
    """Weights after one pass over all tokens, by Adam on truncated windows, and the number of tokens.

    Only one chunk is held at a time.
    """
    flat = np.concatenate([v.ravel() for v in w.values()])
    w, grad = _views(flat, w), np.zeros_like(flat)
    grads, mean, spread = _views(grad, w), np.zeros_like(flat), np.zeros_like(flat)
    blocks = [tuple(v[a:a + BLOCK] for v in (flat, grad, mean, spread)) for a in range(0, len(flat), BLOCK)]
    root = np.empty(BLOCK, np.float32)
    total = step = 0
    for tokens in chunks:
        n = len(tokens.seen)
        total += n
        width = max(1, min(lanes, n // WINDOW))
        length = -(-n // width)
        # The last lanes begin early enough to be full, so that no token is left out.
        place = np.minimum(np.arange(width) * length, n - length) + np.arange(length)[:, None]
        h = np.zeros((width, WIDTH), np.float32)
        for begin in range(0, length, WINDOW):
            step += 1
            h = _gradients(w, tokens, place[begin:begin + WINDOW], h, grads)
            # Both averages are kept as plain decaying sums; their factors, 0.1 and 0.01, go into the step.
            even = np.sqrt(1 - 0.99**step)
            size, least = np.float32(rate * even / (1 - 0.9**step)), np.float32(1e-5 * even)
            for weight, g, m, s in blocks:
                r = root[:len(g)]
                m *= 0.9
                m += g
                s *= 0.99
                s += np.multiply(g, g, out=r)
                np.sqrt(s, out=r)
                r += least
                np.divide(m, r, out=r)
                r *= size
                weight -= r
    return w, total
