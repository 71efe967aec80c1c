"""A subsequence kernel between short strings, and a support vector machine on its Nyström features.

Two strings are alike if they share subsequences of three characters.  Each
occurrence counts ``DECAY`` to the power of the characters it skips, and spans at most ``SPAN``
characters; so ``i-d-i-o-t`` is still near ``idiot``.  Both ends of a string count as characters.
The sum is divided by a norm that depends on the lengths alone, which leaves it a kernel.

A machine over landmarks is linear in the subsequences, so it is stored as
one weight for each triple of characters, and scoring takes no kernel values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPAN = 8
DECAY = 0.6
_SHAPES = [(a, b, DECAY ** (b - 2)) for a in range(1, SPAN - 1) for b in range(a + 1, SPAN)]
_PENALTY = 1e-3


@dataclass
class Strings:
    """Some strings as one array of bytes, one after the other."""

    data: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Strings:
        return cls(np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings], np.int64))


def _norms(sizes: np.ndarray) -> np.ndarray:
    """The length of a string's features if it repeats no subsequence."""
    total = np.zeros(len(sizes))
    for _, b, weight in _SHAPES:
        total += np.maximum(sizes + 2 - b, 0) * weight**2
    return np.sqrt(np.maximum(total, 1))


def _coded(strings: Strings, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character codes with marks at both ends (1, 2) and room between the strings; also where each begins."""
    room = strings.sizes + 2 + SPAN
    starts = np.cumsum(room) - room
    laid = np.zeros(int(room.sum()) + SPAN, np.int32)
    place = np.arange(len(strings.data)) - np.repeat(np.cumsum(strings.sizes) - strings.sizes, strings.sizes)
    laid[np.repeat(starts, strings.sizes) + 1 + place] = codes[strings.data]
    laid[starts], laid[starts + strings.sizes + 1] = 1, 2
    return laid, starts


def _subsequences(strings: Strings, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, triple and weight of every subsequence whose characters all have a code."""
    laid, starts = _coded(strings, codes)
    n = int(codes.max(initial=2)) + 1
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(laid))))
    found = []
    for a, b, weight in _SHAPES:
        first, second, third = laid[:-b], laid[a:len(laid) - b + a], laid[b:]
        at = np.flatnonzero((first > 0) & (second > 0) & (third > 0))
        found.append((owner[at], (first[at] * n + second[at]) * n + third[at], np.full(len(at), weight)))
    owner, triple, weight = (np.concatenate(x) for x in zip(*found))
    return owner, triple, weight / _norms(strings.sizes)[owner]


def kernel(strings: Strings, landmarks: Strings, codes: np.ndarray) -> np.ndarray:
    """Kernel values of all ``strings`` with all ``landmarks``."""
    owner, triple, weight = _subsequences(landmarks, codes)
    known, at = np.unique(triple, return_inverse=True)
    features = np.zeros((len(known) + 1, len(landmarks.sizes)), np.float32)
    np.add.at(features, (at, owner), weight)
    values = np.zeros((len(strings.sizes), len(landmarks.sizes)), np.float32)
    owner, triple, weight = _subsequences(strings, codes)
    at = np.minimum(np.searchsorted(known, triple), max(len(known) - 1, 0))
    hit = np.flatnonzero(known[at] == triple) if len(known) else np.zeros(0, np.int64)
    hit = hit[np.argsort(owner[hit], kind="stable")]
    for part in np.array_split(hit, max(1, len(hit) // 50_000)):
        if len(part):
            begins = np.flatnonzero(np.diff(owner[part], prepend=-1))
            values[owner[part][begins]] += np.add.reduceat(features[at[part]] * weight[part, None].astype(np.float32), begins)
    return values


@dataclass
class Machine:
    """A trained machine: the code of each byte, a weight for each triple of codes, and the bias."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, strings: Strings) -> np.ndarray:
        """Signed distance from the boundary, positive on the side of label 1."""
        if not len(strings.sizes):
            return np.zeros(0)
        laid, starts = _coded(strings, self.codes)
        n = int(self.codes.max(initial=2)) + 1
        total = np.zeros(len(laid), np.float32)
        for a in range(1, SPAN - 1):
            pair = (laid[:-a] * n + laid[a:]) * n
            for b in range(a + 1, SPAN):
                total[:-b] += np.float32(DECAY ** (b - 2)) * self.weights[pair[:len(laid) - b] + laid[b:]]
        return np.add.reduceat(total, starts) / _norms(strings.sizes) + self.bias


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights (the last one is the bias) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, _PENALTY), 1e-9))
    w, inside = np.zeros(x.shape[1]), None
    for _ in range(50):
        now = y * (x @ w) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        active = x[inside] * weight[inside, None]
        w = np.linalg.solve(active.T @ x[inside] + ridge, active.T @ y[inside])
    return w


def train(positive: dict[bytes, int], negative: dict[bytes, int], landmarks: list[bytes]) -> Machine:
    """Separate two sets of strings, given with their counts; both sides weigh the same in all.

    The features of a string are its kernel values with the landmarks, times
    the inverse square root of the landmarks' own kernel matrix.
    """
    marks = Strings.of(landmarks)
    codes = np.zeros(256, np.int32)
    used = np.unique(marks.data)
    codes[used] = np.arange(len(used)) + 3
    n = len(used) + 3
    if not (landmarks and positive and negative):
        return Machine(codes, np.zeros(n**3, np.float32), 0.0)
    values, vectors = np.linalg.eigh(kernel(marks, marks, codes).astype(float))
    keep = values > 1e-4 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    strings = Strings.of([*positive, *negative])
    side = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    share = np.concatenate([np.array(list(c.values())) / (2 * sum(c.values())) for c in (positive, negative)])
    w = _separate(kernel(strings, marks, codes) @ root, side, share)
    owner, triple, weight = _subsequences(marks, codes)
    table = np.bincount(triple, weight * (root @ w[:-1])[owner], minlength=n**3)
    return Machine(codes, table.astype(np.float32), float(w[-1]))
