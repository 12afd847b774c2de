"""A small gated recurrent language model in numpy.

The state after each word predicts the next one in two steps: its class, then the word
within the class.  Training goes back through windows of fixed length; the state is
carried from window to window, so a document is read from its first word to its last.
"""

from __future__ import annotations

import numpy as np

STATE = 16
CLASSES = 64
CLASS_WORDS = 32
WORDS = CLASSES * CLASS_WORDS
WINDOW = 32
LANES = 256


def new_model(counts: np.ndarray) -> dict[str, np.ndarray]:
    """A model that starts from the frequencies of its WORDS words."""
    rng = np.random.default_rng(5)
    share = np.log(counts.reshape(CLASSES, CLASS_WORDS) + 0.5)
    whole = np.log(np.exp(share).sum(1))
    shapes = {"enter": (WORDS, 3 * STATE), "carry": (STATE, 3 * STATE), "top": (STATE, CLASSES), "inner": (CLASSES, STATE, CLASS_WORDS)}
    model = {name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}
    model |= {"top_bias": whole - whole.max(), "inner_bias": share - share.max(1, keepdims=True)}
    return {name: value.astype(np.float32) for name, value in model.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _predict(model: dict, states: np.ndarray, words: np.ndarray, weight: np.ndarray | None = None):
    """Log probability of each word after its state; with ``weight``, also the gradients of their weighted sum."""
    every = np.arange(len(words))
    kind, place = words // CLASS_WORDS, words % CLASS_WORDS

    def softmax(logits, at):
        logits = logits - logits.max(1, keepdims=True)
        odds = np.exp(logits)
        total = odds.sum(1, keepdims=True)
        return logits[every[: len(at)], at] - np.log(total[:, 0]), odds, total

    logs, odds, total = softmax(states @ model["top"] + model["top_bias"], kind)
    if weight is not None:
        slope = odds / -total
        slope[every, kind] += 1
        slope *= weight[:, None]
        grads = {"top": states.T @ slope, "top_bias": slope.sum(0), "inner": np.zeros_like(model["inner"]), "inner_bias": np.zeros_like(model["inner_bias"])}
        back = slope @ model["top"].T
    order = np.argsort(kind, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(kind[order])) + 1):
        if not len(rows):
            continue
        c, own = kind[rows[0]], states[rows]
        inner, odds, total = softmax(own @ model["inner"][c] + model["inner_bias"][c], place[rows])
        logs[rows] += inner
        if weight is not None:
            slope = odds / -total
            slope[every[: len(rows)], place[rows]] += 1
            slope *= weight[rows, None]
            grads["inner"][c], grads["inner_bias"][c] = own.T @ slope, slope.sum(0)
            back[rows] += slope @ model["inner"][c].T
    return logs if weight is None else (logs, grads, back)


def _run(model: dict, words: np.ndarray, first: np.ndarray, state: np.ndarray, keep: list | None = None):
    """States before each word of a window (steps x lanes), and the state after it."""
    states = np.empty((*words.shape, STATE), np.float32)
    for t, own in enumerate(words):
        state = np.where(first[t][:, None], np.float32(0), state)
        states[t] = state
        enter, carry = model["enter"][own], state @ model["carry"]
        gates = _sigmoid(enter[:, : 2 * STATE] + carry[:, : 2 * STATE])
        hold, mix = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(enter[:, 2 * STATE :] + mix * carry[:, 2 * STATE :])
        if keep is not None:
            keep.append((hold, mix, new, carry[:, 2 * STATE :]))
        state = new + hold * (state - new)
    return states, state


def window_gradients(model: dict, words: np.ndarray, first: np.ndarray, weight: np.ndarray, state: np.ndarray):
    """Gradients of the weighted log likelihood of a window, back to its first step, and the state after it."""
    keep: list = []
    states, after = _run(model, words, first, state, keep)
    _, grads, back = _predict(model, states.reshape(-1, STATE), words.ravel(), weight.ravel())
    back = back.reshape(states.shape)
    enter, carry, later = np.empty((*words.shape, 3 * STATE), np.float32), np.zeros_like(model["carry"]), np.zeros_like(state)
    for t in range(len(words) - 1, -1, -1):
        hold, mix, new, pulled = keep[t]
        to_new = later * (1 - hold) * (1 - new * new)
        slope = enter[t]
        slope[:, :STATE] = later * (states[t] - new) * hold * (1 - hold)
        slope[:, STATE : 2 * STATE] = to_new * pulled * mix * (1 - mix)
        slope[:, 2 * STATE :] = to_new
        through = slope.copy()
        through[:, 2 * STATE :] *= mix
        carry += states[t].T @ through
        later = later * hold + through @ model["carry"].T + back[t]
        later[first[t]] = 0
    order = np.argsort(words.ravel(), kind="stable")
    own = words.ravel()[order]
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    grads["carry"], grads["enter"] = carry, np.zeros_like(model["enter"])
    grads["enter"][own[starts]] = np.add.reduceat(enter.reshape(-1, 3 * STATE)[order], starts)
    return grads, after


def lanes(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Documents laid end to end in lanes of about equal length, longest lane first.

    Gives words and first-word marks (steps x lanes), the lanes' lengths, and the places
    of each lane's documents in ``docs``.
    """
    size = np.array([len(d) for d in docs])
    order = np.argsort(-size, kind="stable")
    # A document longer than an even share fills a lane alone; the others follow each other.
    share = max(int(size.max()), -(-int(size.sum()) // LANES))
    held, out, n = [], [], share
    for i in order:
        if n + size[i] > share * 1.02 + 1:
            out.append([])
            held.append(0)
            n = 0
        out[-1].append(i)
        n += size[i]
        held[-1] = n
    rank = np.argsort(-np.array(held), kind="stable")
    length, out = np.array(held)[rank], [np.array(out[r]) for r in rank]
    words, first = np.zeros((length[0], len(out)), np.int32), np.zeros((length[0], len(out)), bool)
    for lane, own in enumerate(out):
        words[: length[lane], lane] = np.concatenate([docs[i] for i in own])
        first[np.cumsum(size[own]) - size[own], lane] = True
    return words, first, length, out


def train(model: dict, docs: list[np.ndarray], rate: float = 0.01) -> dict[str, np.ndarray]:
    """One pass of gradient steps over documents, each an array of word numbers."""
    model = {k: v.copy() for k, v in model.items()}
    speed, size = {k: np.zeros_like(v) for k, v in model.items()}, {k: np.zeros_like(v) for k, v in model.items()}
    words, first, length, _ = lanes(docs)
    state = np.zeros((words.shape[1], STATE), np.float32)
    for step, s in enumerate(range(0, len(words), WINDOW), 1):
        n = int((length > s).sum())
        weight = (np.arange(s, min(s + WINDOW, len(words)))[:, None] < length[None, :n]).astype(np.float32)
        grads, state = window_gradients(model, words[s : s + WINDOW, :n], first[s : s + WINDOW, :n], weight / weight.sum(), state[:n])
        for k, g in grads.items():
            speed[k] += 0.1 * (g - speed[k])
            size[k] += 0.01 * (g * g - size[k])
            model[k] += rate * speed[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-6)
    return model


def log_likelihoods(model: dict, docs: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each whole document."""
    words, first, length, places = lanes(docs)
    logs = np.zeros(words.shape, np.float32)
    state = np.zeros((words.shape[1], STATE), np.float32)
    for s in range(0, len(words), WINDOW):
        n = int((length > s).sum())
        states, state = _run(model, words[s : s + WINDOW, :n], first[s : s + WINDOW, :n], state[:n])
        logs[s : s + WINDOW, :n] = _predict(model, states.reshape(-1, STATE), words[s : s + WINDOW, :n].ravel()).reshape(-1, n)
    out = np.zeros(len(docs))
    for lane, own in enumerate(places):
        size = np.array([len(docs[i]) for i in own])
        out[own] = np.add.reduceat(logs[: length[lane], lane].astype(np.float64), np.cumsum(size) - size)
    return out
