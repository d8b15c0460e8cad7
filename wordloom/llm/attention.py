"""A small causal self-attention model over subword ids, in numpy.

Ids are numbered by how often they come, the most frequent first.  Attention
over the ids before a place decides in which shares TOPICS distributions
over all ids are mixed there.  So every id has a probability that depends on
its context, at the price of a choice among TOPICS instead of all ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = TOPICS = 32

#: Ids that a window sees; of all windows but a text's first, the first OVERLAP ones are context only.
WINDOW, OVERLAP = 64, 16

#: Windows that are computed at a time, in scoring and for one step of training.
BATCH, STEP = 48, 32

#: Ids that the distributions given to a training run count for, next to those that it sees.
PRIOR = 2000.0

Parameters = dict[str, np.ndarray]


def start(counts: np.ndarray, seed: int = 5) -> Parameters:
    """Parameters before training: each topic gives the ids their shares of ``counts``, varied at random."""
    random = np.random.default_rng(seed)
    draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
    table = (counts + 0.1)[:, None] * np.exp(draw(len(counts), TOPICS, scale=1))
    return {
        "given": draw(len(counts), WIDTH, scale=0.5), "place": draw(WINDOW, WIDTH, scale=0.1),
        "match": draw(WIDTH, WIDTH, scale=0.02), "value": draw(WIDTH, WIDTH, scale=0.2),
        "mix": draw(WIDTH, TOPICS, scale=0.1), "bias": np.zeros(TOPICS, np.float32),
        "table": (table / table.sum(axis=0)).astype(np.float32),
    }


def _attend(p: Parameters, ids: np.ndarray) -> dict[str, np.ndarray]:
    """States after each id of ``ids`` (windows x length), from it and those before it in its window.

    ``match`` is the product of the usual query and key matrices.
    """
    length = ids.shape[1]
    x = p["given"][ids]
    x += p["place"][:length]
    flat = x.reshape(-1, WIDTH)
    asked, value = ((flat @ p[name]).reshape(x.shape) for name in ("match", "value"))
    weights = asked @ np.ascontiguousarray(x.transpose(0, 2, 1))
    np.exp(np.clip(weights, -40, 40, out=weights), out=weights)
    weights *= np.tri(length, dtype=np.float32)
    weights /= _row_sums(weights)
    return {"x": x, "asked": asked, "value": value, "weights": weights, "state": x + weights @ value}


def _row_sums(a: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which is kept; a product is faster than ``sum`` for short rows."""
    return (a.reshape(-1, a.shape[-1]) @ np.ones((a.shape[-1], 1), np.float32)).reshape(*a.shape[:-1], 1)


def _shares(p: Parameters, state: np.ndarray) -> np.ndarray:
    """The topics' shares after each state."""
    out = state @ p["mix"]
    out += p["bias"]
    np.exp(np.clip(out, -40, 40, out=out), out=out)
    out /= _row_sums(out)
    return out


def windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets (windows x WINDOW) of a text that starts with its start mark, and which targets count.

    Windows overlap, yet each id but the first counts in exactly one.
    """
    n = len(ids) - 1
    begins = np.arange(0, max(1, n - OVERLAP), WINDOW - OVERLAP)
    at = begins[:, None] + np.arange(WINDOW)
    counts = (at < n) & ((np.arange(WINDOW) >= OVERLAP) | (begins[:, None] == 0))
    at = np.minimum(at, n - 1)
    return ids[at], ids[at + 1], counts


def log_probabilities(p: Parameters, texts: list[np.ndarray], firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural logs for each id of all texts but the start marks, one text after the other.

    The first array has the probability of the id, the second that of any id
    of a set at the same place; ``firsts`` is the sum of the set's rows of
    ``table``.
    """
    given, target, counts = (np.concatenate(x) for x in zip(*map(windows, texts)))
    out, any_first = [], []
    for at in range(0, len(given), BATCH):
        scored = counts[at : at + BATCH]
        shares = _shares(p, _attend(p, given[at : at + BATCH])["state"][scored])
        out.append(np.einsum("ij,ij->i", shares, p["table"][target[at : at + BATCH][scored]]))
        any_first.append(shares @ firsts)
    return np.log(np.concatenate(out)), np.log(np.concatenate(any_first))


def _summed(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``index``, and for each the sum of its ``rows``."""
    order = np.argsort(index, kind="stable")
    ordered = index[order]
    begin = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[begin], np.add.reduceat(rows[order], begin, axis=0)


def gradients(p: Parameters, emitted: np.ndarray, given: np.ndarray, counts: np.ndarray) -> tuple[float, Parameters, np.ndarray, np.ndarray]:
    """The mean loss over the targets that count, its gradient, the ids given, and each topic's part in each target.

    ``emitted`` has the topics' probabilities of those targets.  The gradient
    of ``given`` has rows for the ids given only.
    """
    seen = _attend(p, given)
    state = seen["state"][counts]
    shares = _shares(p, state)
    parts = shares * emitted
    total = _row_sums(parts)
    parts /= total
    error = (shares - parts) / np.float32(len(parts))
    g = {"mix": state.T @ error, "bias": error.sum(axis=0)}
    x, weights = seen["x"], seen["weights"]
    d_state = np.zeros_like(x)
    d_state[counts] = error @ p["mix"].T
    flat, turned = lambda a: a.reshape(-1, a.shape[-1]), lambda a: np.ascontiguousarray(a.transpose(0, 2, 1))
    d_scores = d_state @ turned(seen["value"])
    d_scores *= weights
    d_scores -= weights * _row_sums(d_scores)
    d_asked, d_value = d_scores @ x, turned(weights) @ d_state
    g["match"], g["value"] = flat(x).T @ flat(d_asked), flat(x).T @ flat(d_value)
    d_x = d_state + turned(d_scores) @ seen["asked"]
    d_x += (flat(d_asked) @ p["match"].T + flat(d_value) @ p["value"].T).reshape(x.shape)
    g["place"] = np.zeros_like(p["place"])
    g["place"][: given.shape[1]] = d_x.sum(0)
    ids, g["given"] = _summed(given.ravel(), flat(d_x))
    return float(-np.log(total).mean()), g, ids, parts


def train(p: Parameters, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float = 1e-2) -> tuple[Parameters, int]:
    """What one step for each batch of windows changes in ``p``, to be added up for ``joined``, and the number of steps.

    What decides the shares takes Adam steps, an id's vector only when the id
    is given.  Changes count as often as there are steps, those of an id's
    vector as often as the id was given, which ``seen`` has.  The topics' distributions are
    re-estimated from their parts in the ids seen (online EM), which count
    the more the later they are; ``table`` holds these parts, not yet
    probabilities.
    """
    table = p["table"] * np.float32(PRIOR)
    total = table.sum(axis=0)
    before = {name: x for name, x in p.items() if name != "table"}
    p = {name: x.copy() for name, x in before.items()}
    seen = np.zeros(len(table))
    mean, square = ({name: np.zeros_like(x) for name, x in p.items()} for _ in range(2))
    parts_of = np.zeros_like(table)
    step = 0
    for step, (given, target, counts) in enumerate(batches, 1):
        wanted = target[counts]
        _, gradient, rows, parts = gradients(p, (table[wanted] + parts_of[wanted]) / total, given, counts)
        parts *= np.float32(step)
        ids, sums = _summed(wanted, parts)
        parts_of[ids] += sums
        total += parts.sum(axis=0)
        np.add.at(seen, given[counts], 1)
        for name, g in gradient.items():
            at = rows if name == "given" else slice(None)
            first, second = mean[name][at], square[name][at]
            first = first + (g - first) * np.float32(0.1)
            second = second + (g * g - second) * np.float32(0.01)
            mean[name][at], square[name][at] = first, second
            p[name][at] -= np.float32(rate / (1 - 0.9**step)) * first / (np.sqrt(second / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    changes = {name: (x - before[name]) * (seen[:, None] if name == "given" else np.float64(step)) for name, x in p.items()}
    return changes | {"table": parts_of, "seen": seen}, step


def joined(before: Parameters, sums: Parameters, steps: int) -> Parameters:
    """The parameters after runs that started from ``before``: mean changes, and shares of the summed ``table``."""
    times = {"given": np.maximum(sums["seen"], 1)[:, None]}
    p = {name: (x + sums[name] / times.get(name, steps)).astype(np.float32) for name, x in before.items() if name != "table"}
    table = sums["table"] + 10 * before["table"]
    return p | {"table": (table / table.sum(axis=0)).astype(np.float32)}
