"""The recurrent model: gradients against differences, and what it learns."""

from __future__ import annotations

import numpy as np

from billrun.llm import gated_lm as lm


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    model = {k: v.astype(np.float64) * 3 for k, v in lm.new_model(rng.random(lm.WORDS)).items()}
    words, first = rng.integers(0, 70, (6, 4)), rng.random((6, 4)) < 0.2
    weight, state = rng.random((6, 4)), rng.normal(size=(4, lm.STATE)).astype(np.float32)
    grads, _ = lm.window_gradients(model, words, first, weight, state)

    def value():
        states, _ = lm._run(model, words, first, state)
        return lm._predict(model, states.reshape(-1, lm.STATE).astype(np.float64), words.ravel()) @ weight.ravel()

    for name, grad in grads.items():
        spots = np.argsort(-np.abs(grad).ravel())[:5]
        for spot in spots:
            at = np.unravel_index(spot, grad.shape)
            model[name][at] += 1e-3
            up = value()
            model[name][at] -= 2e-3
            down = value()
            model[name][at] += 1e-3
            np.testing.assert_allclose(grad[at], (up - down) / 2e-3, rtol=0.02, atol=1e-3)


def made_up(rng, n):
    """Documents in one of two made-up languages, of very different lengths."""
    return [np.append(rng.choice(np.arange(1, 60) + 100 * rng.integers(0, 2), rng.integers(1, 200)), 0) for _ in range(n)]


def test_learns_and_reads_whole_documents():
    rng = np.random.default_rng(1)
    docs, other = made_up(rng, 3000), made_up(rng, 50) + [np.append(np.arange(4000) % 59 + 1, 0)]
    counts = np.bincount(np.concatenate(docs), minlength=lm.WORDS)
    start = lm.new_model(counts)
    model = lm.train(start, docs)
    scores = lm.log_likelihoods(model, other)
    assert scores.sum() > lm.log_likelihoods(start, other).sum() + 0.5 * sum(map(len, other))
    alone = [lm.log_likelihoods(model, [d])[0] for d in other]
    np.testing.assert_allclose(scores, alone, rtol=1e-3)
