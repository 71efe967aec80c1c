"""The recurrent network by itself: probabilities of texts, and gradients."""

import numpy as np

from eventflow.llm import gru

GROUPS, WORDS, ENDINGS = 3, 4, 2


def tokens(sizes: list[int], seed: int = 5) -> gru.Tokens:
    """Random tokens of texts of the given sizes."""
    draw, n = np.random.default_rng(seed), sum(sizes)
    number = draw.integers(0, GROUPS * WORDS + ENDINGS, n)
    fresh = np.zeros(n, bool)
    fresh[np.cumsum([0, *sizes[:-1]])] = True
    own = number < GROUPS * WORDS
    return gru.Tokens(np.where(fresh, GROUPS * WORDS + ENDINGS, np.roll(number, 1)),
                      np.where(own, number // WORDS, GROUPS + number - GROUPS * WORDS),
                      np.where(own, number % WORDS, -1), fresh)


def weights() -> dict[str, np.ndarray]:
    w = gru.new_weights(GROUPS * WORDS + ENDINGS + 1, np.ones(GROUPS + ENDINGS), np.ones((GROUPS, WORDS)))
    return {k: v * 8 for k, v in w.items()}


def test_a_text_is_as_likely_alone_as_among_others(monkeypatch):
    monkeypatch.setattr(gru, "LANES", 2)
    w, sizes = weights(), [7, 1, 30, 12, 5, 44]
    every = tokens(sizes)
    together, at = gru.log_probabilities(w, every), 0
    for size in sizes:
        alone = gru.Tokens(*(v[at:at + size] for v in vars(every).values()))
        np.testing.assert_allclose(together[at:at + size], gru.log_probabilities(w, alone), rtol=1e-4, atol=1e-5)
        at += size


def test_gradients_are_those_of_the_mean_likelihood():
    w, text = weights(), tokens([6, 9])
    grad = {k: np.empty_like(v) for k, v in w.items()}
    gru._gradients(w, text, np.arange(15)[:, None], np.zeros((1, gru.WIDTH), np.float32), grad)
    for name, g in grad.items():
        step = np.float32(0.02 / np.sqrt((g * g).sum()))
        loss = lambda side: -gru.log_probabilities({**w, name: w[name] + side * step * g}, text).mean()
        np.testing.assert_allclose((loss(1) - loss(-1)) / (2 * step), (g * g).sum(), rtol=0.01, err_msg=name)


def test_large_scores_keep_their_probabilities():
    """Also those whose exponentials float32 cannot hold."""
    w, text = weights(), tokens([6, 9])
    far = {k: v.copy() for k, v in w.items()}
    for bias in (far["groups"][-1], far["words"][:, -1]):
        bias += 200
    np.testing.assert_allclose(gru.log_probabilities(far, text), gru.log_probabilities(w, text), rtol=1e-3, atol=1e-4)
