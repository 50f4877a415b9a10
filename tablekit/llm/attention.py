"""A small causal self-attention model over token ids, in numpy.

One attention layer looks back over a window, and a hidden layer joins what it
finds with the token itself. The next token is predicted in two steps: first its
class, then the token within the class. Tokens that follow on similar tokens share
a class. Rare tokens share the last class, where only their counts decide.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tablekit.llm.recurrent import Adam, Parameters

# Tokens that a window holds, and how many of them only serve the others as context.
WINDOW = 32
LEAD = 8
STRIDE = WINDOW - LEAD
CLASSES = 32
CLASS_SIZE = 32
EMBEDDED = 32
KEYS = 8
HIDDEN = 48
WINDOWS_AT_ONCE = 256
SEED = 3

# How far each place of a window lies behind each that looks back, and the places that come later.
BACK = np.arange(LEAD, WINDOW)[:, None] - np.arange(WINDOW)
LATER = BACK < 0
DISTANCE = np.maximum(BACK, 0)


@dataclass
class Classes:
    """Where each token stands: its class and its place there; ``logs`` are the log counts of the places.

    Tokens in the last class have a log probability of their own there (``rare``).
    """

    place: np.ndarray  # class * CLASS_SIZE + place within it; CLASSES * CLASS_SIZE for rare tokens
    logs: np.ndarray
    rare: np.ndarray


def frequent_tokens(counts: np.ndarray) -> np.ndarray:
    """The most frequent tokens, which get a place in a class."""
    frequent = np.argsort(-counts, kind="stable")[: CLASSES * CLASS_SIZE]
    return frequent[counts[frequent] > 0]


def count_follows(counts: np.ndarray, streams: Iterable[np.ndarray]) -> np.ndarray:
    """How often each frequent token (row) follows on each other (column) in streams of tokens."""
    frequent = frequent_tokens(counts)
    size = len(frequent)
    number = np.full(len(counts), -1)
    number[frequent] = np.arange(size)
    total = np.zeros(size * size, np.int64)
    for stream in streams:
        found = number[stream]
        before, after = found[..., :-1].ravel(), found[..., 1:].ravel()
        both = (before >= 0) & (after >= 0)
        total += np.bincount(after[both] * size + before[both], minlength=size * size)
    return total.reshape(size, size)


def group_tokens(counts: np.ndarray, follows: np.ndarray) -> Classes:
    """Classes of equal size for the most frequent tokens, cut by which tokens they follow."""
    frequent = frequent_tokens(counts)
    place = np.full(len(counts), CLASSES * CLASS_SIZE, np.int32)
    size = len(frequent)
    follows = follows.astype(np.float32)
    follows = np.sqrt(follows / np.maximum(follows.sum(axis=1, keepdims=True), 1))
    values, vectors = np.linalg.eigh(follows @ follows.T) if size else (np.zeros(0), np.zeros((0, 0)))
    traits = vectors[:, ::-1][:, :8] * np.sqrt(np.maximum(values[::-1][:8], 0))
    parts = [np.arange(size)]
    while len(parts) < CLASSES:
        halves = []
        for part in parts:
            own = traits[part]
            spread = own.var(axis=0) if len(part) else np.zeros(1)
            order = part[np.argsort(own[:, spread.argmax()], kind="stable")] if len(part) and traits.shape[1] else part
            middle = (len(order) + 1) // 2
            halves += [order[:middle], order[middle:]]
        parts = halves
    logs = np.full((CLASSES + 1, CLASS_SIZE), -np.inf, np.float32)
    for i, part in enumerate(parts):
        tokens = frequent[part]
        place[tokens] = i * CLASS_SIZE + np.arange(len(tokens))
        logs[i, : len(tokens)] = np.log(counts[tokens])
    rest = place == CLASSES * CLASS_SIZE
    weight = np.where(rest, counts + 0.5, 0)
    logs[CLASSES, 0] = np.log(max(weight.sum(), 0.5))
    rare = np.where(rest, np.log(np.maximum(weight, 0.5) / max(weight.sum(), 0.5)), 0)
    return Classes(place, logs, rare)


def new_network(classes: Classes, rng: np.random.Generator) -> Parameters:
    """Weights under which every token is as likely as its count says."""
    totals = np.log(np.maximum(np.exp(classes.logs).sum(axis=1), 1e-6))
    inside = np.where(np.isfinite(classes.logs), classes.logs - totals[:, None], -1e4)
    p = {
        "tokens": rng.normal(0, 0.3, (CLASSES * CLASS_SIZE + 1, EMBEDDED)),
        "ask": rng.normal(0, 0.1, (EMBEDDED, KEYS)),
        "answer": rng.normal(0, 0.1, (EMBEDDED, KEYS)),
        "distance": -0.5 * np.arange(WINDOW),
        "own": rng.normal(0, 0.2, (EMBEDDED, HIDDEN)),
        "found": rng.normal(0, 0.2, (EMBEDDED, HIDDEN)),
        "bias": np.zeros(HIDDEN),
        "class": np.zeros((HIDDEN, CLASSES + 1)),
        "class_bias": totals - totals.max(),
        "inside": np.zeros((CLASSES, HIDDEN, CLASS_SIZE)),
        "inside_bias": inside[:CLASSES],
    }
    return {name: value.astype(np.float32) for name, value in p.items()}


def turned(x: np.ndarray) -> np.ndarray:
    """Each matrix transposed and laid out anew, which makes products much faster."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def attend(p: Parameters, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden states of windows of token places, the lead left out, and what the gradient needs."""
    x = p["tokens"].take(places, axis=0)
    own = np.ascontiguousarray(x[:, LEAD:])
    ask, answer = own @ p["ask"], x @ p["answer"]
    focus = ask @ turned(answer)
    focus += np.where(LATER, np.float32(-1e4), p["distance"][DISTANCE])
    np.exp(np.minimum(focus, 60, out=focus), out=focus)
    focus /= (focus @ np.ones(WINDOW, np.float32))[:, :, None]
    found = focus @ x
    hidden = own @ p["own"]
    hidden += found @ p["found"]
    hidden += p["bias"]
    return np.maximum(hidden, 0, out=hidden), x, own, ask, answer, focus, found


def softmax(logits: np.ndarray) -> np.ndarray:
    """Turn each row into shares, in place."""
    np.exp(np.minimum(logits, 80, out=logits), out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def by_class(places: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that sorts places by class, and the part of it that each class holds, the rare one left out."""
    own = (places // CLASS_SIZE).astype(np.uint8)
    ends = np.cumsum(np.bincount(own, minlength=CLASSES + 1)).tolist()
    starts = [0, *ends[:-1]]
    return np.argsort(own, kind="stable"), [(c, slice(starts[c], ends[c])) for c in range(CLASSES) if ends[c] > starts[c]]


def inside_logits(p: Parameters, hidden: np.ndarray, target: np.ndarray, classes: list[tuple[int, slice]]) -> np.ndarray:
    """Logits of the places within each target's class. All is sorted by class, and rare targets are left out."""
    count = classes[-1][1].stop if classes else 0
    logits = np.empty((count, CLASS_SIZE), hidden.dtype)
    for c, part in classes:
        np.matmul(hidden[part], p["inside"][c], out=logits[part])
    logits += p["inside_bias"].take(target[:count] // CLASS_SIZE, axis=0)
    return logits


def log_probabilities(p: Parameters, hidden: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log probability of each target's place, given the hidden state before it."""
    order, classes = by_class(target)
    hidden, target = hidden[order], target[order]
    rows = np.arange(len(target))

    def of(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        own = logits[rows[: len(logits)], chosen]
        np.exp(np.minimum(logits, 80, out=logits), out=logits)
        return own - np.log(logits @ np.ones(logits.shape[1], np.float32))

    found = of(hidden @ p["class"] + p["class_bias"], target // CLASS_SIZE)
    logits = inside_logits(p, hidden, target, classes)
    found[: len(logits)] += of(logits, target[: len(logits)] % CLASS_SIZE)
    result = np.empty_like(found)
    result[order] = found
    return result


def gradient(p: Parameters, places: np.ndarray, target: np.ndarray) -> Parameters:
    """Gradient of the mean negative log probability of the targets: what follows each place after the lead."""
    hidden, x, own, ask, answer, focus, found = attend(p, places)
    flat, target = hidden.reshape(-1, HIDDEN), target.ravel()
    n = len(target)
    g = {name: np.zeros_like(value) for name, value in p.items()}
    off = softmax(flat @ p["class"] + p["class_bias"])
    off[np.arange(n), target // CLASS_SIZE] -= 1
    off /= n
    g["class"], g["class_bias"] = flat.T @ off, off.sum(axis=0)
    to_hidden = off @ p["class"].T
    order, classes = by_class(target)
    states, target = flat.take(order, axis=0), target[order]
    off = softmax(inside_logits(p, states, target, classes))
    off[np.arange(len(off)), target[: len(off)] % CLASS_SIZE] -= 1
    off /= n
    back = np.zeros_like(states)
    for c, part in classes:
        g["inside"][c], g["inside_bias"][c] = states[part].T @ off[part], off[part].sum(axis=0)
        np.matmul(off[part], p["inside"][c].T, out=back[part])
    to_hidden += back.take(np.argsort(order, kind="stable"), axis=0)
    to_hidden *= flat > 0
    flat_own = own.reshape(-1, EMBEDDED)
    g["own"], g["found"], g["bias"] = flat_own.T @ to_hidden, found.reshape(-1, EMBEDDED).T @ to_hidden, to_hidden.sum(axis=0)
    to_found = (to_hidden @ p["found"].T).reshape(found.shape)
    to_focus = to_found @ turned(x)
    to_focus -= ((to_focus * focus) @ np.ones(WINDOW, x.dtype))[:, :, None]
    to_focus *= focus
    g["distance"] = np.bincount(DISTANCE.ravel(), to_focus.sum(axis=0).ravel(), WINDOW).astype(np.float32)
    to_ask, to_answer = to_focus @ answer, turned(to_focus) @ ask
    g["ask"] = flat_own.T @ to_ask.reshape(-1, KEYS)
    g["answer"] = x.reshape(-1, EMBEDDED).T @ to_answer.reshape(-1, KEYS)
    to_x = turned(focus) @ to_found
    to_x += (to_answer.reshape(-1, KEYS) @ p["answer"].T).reshape(x.shape)
    to_x[:, LEAD:] += (to_hidden @ p["own"].T + to_ask.reshape(-1, KEYS) @ p["ask"].T).reshape(own.shape)
    order = np.argsort(places.ravel().astype(np.uint16), kind="stable")
    tokens, firsts = np.unique(places.ravel()[order], return_index=True)
    g["tokens"][tokens] = np.add.reduceat(to_x.reshape(-1, EMBEDDED).take(order, axis=0), firsts)
    return g


def train(
    counts: np.ndarray, windows: np.ndarray, steps: int, batch: int = 64, rate: float = 0.005, follows: np.ndarray | None = None
) -> tuple[Classes, Parameters]:
    """Fit to rows of WINDOW + 1 successive token ids; without rows the counts alone decide.

    ``follows`` says which tokens follow on which, if more is known than the rows tell.
    """
    rng = np.random.default_rng(SEED)
    classes = group_tokens(counts, count_follows(counts, [windows]) if follows is None else follows)
    p = new_network(classes, rng)
    adam = Adam(p, rate)
    places = classes.place[windows]
    for step in range(steps if len(windows) else 0):
        adam.rate = rate * (1 - step / steps) + 1e-4
        part = places[rng.integers(len(places), size=batch)]
        adam.step(gradient(p, part[:, :-1], part[:, LEAD + 1 :]))
    return classes, p


def learn_stream(classes: Classes, p: Parameters, adam: Adam, tokens: np.ndarray, batch: int = 256) -> int:
    """Go on fitting ``p`` to a whole stream of token ids, each predicted once; the number of windows."""
    starts = STRIDE * np.arange(max(0, -(-(len(tokens) - LEAD - 1) // STRIDE)))
    place = np.append(classes.place[tokens], np.full(WINDOW, classes.place[-1]))
    starts = np.random.default_rng(SEED).permutation(starts)
    for i in range(0, len(starts), batch):
        part = place[starts[i : i + batch, None] + np.arange(WINDOW + 1)]
        adam.step(gradient(p, part[:, :-1], part[:, LEAD + 1 :]))
    return len(starts)


def score_stream(classes: Classes, p: Parameters, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The natural log probability of each text of a stream of token ids.

    Each text brings LEAD + 1 tokens that are given, then those to score; ``sizes`` counts all of
    them. The windows of a text overlap by their lead, so that each token is scored once.
    """
    ends = np.cumsum(sizes)
    count = np.maximum(1, -(-(sizes - LEAD - 1) // STRIDE))
    firsts = np.cumsum(count) - count
    starts = np.repeat(ends - sizes - STRIDE * firsts, count) + STRIDE * np.arange(count.sum())
    last = np.repeat(ends, count)
    place = np.append(classes.place[tokens], np.zeros(WINDOW + 1, np.int32))
    rare = np.append(classes.rare[tokens], np.zeros(WINDOW + 1))
    totals = np.zeros(len(starts))
    steps = np.arange(WINDOW + 1)
    for i in range(0, len(starts), WINDOWS_AT_ONCE):
        at = starts[i : i + WINDOWS_AT_ONCE, None] + steps
        own = place[at]
        after = at[:, LEAD + 1 :]
        hidden = attend(p, own[:, :-1])[0].reshape(-1, HIDDEN)
        found = log_probabilities(p, hidden, own[:, LEAD + 1 :].ravel()).reshape(after.shape) + rare[after]
        totals[i : i + WINDOWS_AT_ONCE] = (found * (after < last[i : i + WINDOWS_AT_ONCE, None])).sum(axis=1)
    return np.add.reduceat(totals, firsts) if len(firsts) else totals
