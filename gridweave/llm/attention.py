"""A small causal self-attention language model over subword numbers, in numpy.

One layer: embeddings, attention with a learned bias for each distance, and a feed-forward
step. The next subword's probability is that of its class times that of the subword within the
class, so a prediction costs two small softmaxes instead of one over the whole vocabulary.
"""

from __future__ import annotations

import numpy as np

#: Classes and subwords in each; the last number of all stands for every other subword.
CLASSES, MEMBERS = 32, 40
VOCABULARY = CLASSES * MEMBERS
OTHER, END, BEGIN = VOCABULARY - 1, VOCABULARY - 2, VOCABULARY
WIDTH, HEADS, HIDDEN = 32, 1, 32
#: Positions in a window, and those at its start that give context only, having been scored in the window before.
WINDOW, OVERLAP = 32, 4

Weights = dict[str, np.ndarray]
SHAPES = {
    "embed": (VOCABULARY + 1, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "distance": (HEADS, WINDOW),
    "up": (WIDTH, HIDDEN), "up_bias": (HIDDEN,), "down": (HIDDEN, WIDTH),
    "classes": (WIDTH, CLASSES), "class_bias": (CLASSES,), "members": (CLASSES, WIDTH, MEMBERS), "member_bias": (CLASSES, MEMBERS),
}
_BACK = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
_UNSEEN = np.where(_BACK >= 0, 0, -np.inf).astype(np.float32)
_BACK = np.maximum(_BACK, 0)
#: The largest exponent taken as it is; sums of exponentials stay within float32's range.
LARGEST = 60
#: Subwords whose rows one product sums.
BLOCK = 16


def new_weights(seed: int = 7) -> Weights:
    """Random weights; biases are zero."""
    rng = np.random.default_rng(seed)
    return {n: np.zeros(s, np.float32) if "bias" in n or n == "distance" else (rng.standard_normal(s) * (0.3 if n == "embed" else s[-2] ** -0.5)).astype(np.float32) for n, s in SHAPES.items()}


def flat(weights: Weights) -> np.ndarray:
    """All weights as one vector."""
    return np.concatenate([weights[n].ravel() for n in SHAPES])


def shaped(vector: np.ndarray) -> Weights:
    """The inverse of ``flat``; the arrays of a float32 vector share its memory."""
    cuts = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
    return {n: part.reshape(s).astype(np.float32, copy=False) for (n, s), part in zip(SHAPES.items(), np.split(vector, cuts))}


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, kept with length one; a product with ones is faster than ``sum``."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], np.float32)).reshape(*x.shape[:-1], 1)


def _total(x: np.ndarray) -> np.ndarray:
    """The sum of all rows."""
    return np.ones(len(x), np.float32) @ x


def _softmax(logits: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of one column in each row, and all exponentials over their sum, in place of ``logits``."""
    if max(logits.max(initial=0), -logits.min(initial=0)) > LARGEST:
        logits -= logits.max(axis=-1, keepdims=True)
    picked = logits[np.arange(len(at)), at]
    total = _sums(np.exp(logits, out=logits))
    return picked - np.log(total[:, 0]), total


def _heads(x: np.ndarray, windows: int) -> np.ndarray:
    return x.reshape(windows, WINDOW, HEADS, WIDTH // HEADS).transpose(0, 2, 1, 3)


def _joined(x: np.ndarray) -> np.ndarray:
    return x.transpose(0, 2, 1, 3).reshape(-1, WIDTH)


def _sums_by_subword(subwords: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the ``rows`` of each subword: one small product for each ``BLOCK`` subwords, of their places and rows."""
    block, place = np.divmod(subwords, BLOCK)
    order = np.argsort(block.astype(np.uint8), kind="stable")
    blocks = -(-(VOCABULARY + 1) // BLOCK)
    cuts = np.searchsorted(block.take(order), np.arange(blocks + 1)).tolist()
    places, rows = np.eye(BLOCK, dtype=np.float32).take(place.take(order), axis=0), rows.take(order, axis=0)
    sums = np.empty((blocks, BLOCK, rows.shape[1]), np.float32)
    for one, i, j in zip(sums, cuts, cuts[1:]):
        np.matmul(places[i:j].T, rows[i:j], out=one)
    return sums.reshape(-1, rows.shape[1])[: VOCABULARY + 1]


def log_probabilities(w: Weights, windows: np.ndarray, targets: np.ndarray, scored: np.ndarray, gradient: Weights | None = None) -> np.ndarray:
    """Natural log probabilities of ``targets`` where ``scored``; ``gradient`` is filled with that of minus their mean.

    All three are (windows, WINDOW) arrays: the subwords so far, the next ones, and which of those count.
    Queries, keys and values depend on the subword alone, so they are computed once for each and looked up.
    """
    n, subwords = len(windows), windows.ravel()
    scale = np.float32((WIDTH // HEADS) ** -0.5)
    x, q, k, v = (t.take(subwords, axis=0) for t in (w["embed"], w["embed"] @ (w["query"] * scale), w["embed"] @ w["key"], w["embed"] @ w["value"]))
    q, k, v = (_heads(part, n) for part in (q, k, v))
    near = np.matmul(q, k.transpose(0, 1, 3, 2))
    near += w["distance"][:, _BACK] + _UNSEEN
    if near.max(initial=0) > LARGEST:
        np.minimum(near, LARGEST, out=near)
    np.exp(near, out=near)
    part = 1 / (_sums(near) + np.float32(1e-30))
    seen = _joined(np.matmul(near, v) * part)

    # the scored positions, in the order of their targets' classes
    at = np.flatnonzero(scored.ravel())
    kind, member = np.divmod(targets.ravel().take(at), MEMBERS)
    order = np.argsort(kind.astype(np.uint8), kind="stable")
    at, kind, member = at.take(order), kind.take(order), member.take(order)
    cuts = np.searchsorted(kind, np.arange(CLASSES + 1)).tolist()
    groups = [(c, slice(i, j)) for c, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    h = x.take(at, axis=0)
    h += seen.take(at, axis=0)
    hidden = h @ w["up"]
    hidden += w["up_bias"]
    np.maximum(hidden, 0, out=hidden)
    out = hidden @ w["down"]
    out += h
    of_class = out @ w["classes"]
    of_class += w["class_bias"]
    of_member = np.empty((len(at), MEMBERS), np.float32)
    for c, own in groups:
        np.matmul(out[own], w["members"][c], out=of_member[own])
        of_member[own] += w["member_bias"][c]
    found, class_total = _softmax(of_class, kind)
    found_member, member_total = _softmax(of_member, member)
    result = np.empty(len(at), np.float32)
    result[order] = found + found_member
    if gradient is None:
        return result

    g, share, rows = gradient, np.float32(1 / max(1, len(at))), np.arange(len(at))
    for p, total, column in ((of_class, class_total, kind), (of_member, member_total, member)):
        p *= share / total
        p[rows, column] -= share
    g["classes"][:], g["class_bias"][:] = out.T @ of_class, _total(of_class)
    d_out = of_class @ w["classes"].T
    g["members"][:], g["member_bias"][:] = 0, 0
    for c, own in groups:
        g["members"][c], g["member_bias"][c] = out[own].T @ of_member[own], _total(of_member[own])
        d_out[own] += of_member[own] @ w["members"][c].T
    d_hidden = d_out @ w["down"].T
    d_hidden *= hidden > 0
    g["down"][:], g["up"][:], g["up_bias"][:] = hidden.T @ d_out, h.T @ d_hidden, _total(d_hidden)
    d_out += d_hidden @ w["up"].T
    parts = np.zeros((len(subwords), 4 * WIDTH), np.float32)
    d_x, d_q, d_k, d_v = np.split(parts, 4, axis=1)
    d_x[at] = d_out
    d_seen = _heads(d_x, n)
    near *= part
    d_near = np.matmul(d_seen, v.transpose(0, 1, 3, 2))
    d_near -= _sums(d_seen * _heads(seen, n))
    d_near *= near
    g["distance"][:] = [np.bincount(_BACK.ravel(), head, WINDOW) for head in _total(d_near.reshape(n, -1)).reshape(HEADS, -1)]
    np.matmul(d_near, k, out=_heads(d_q, n))
    np.matmul(d_near.transpose(0, 1, 3, 2), q, out=_heads(d_k, n))
    np.matmul(near.transpose(0, 1, 3, 2), d_seen, out=_heads(d_v, n))
    d_embed, d_q, d_k, d_v = np.split(_sums_by_subword(subwords, parts), 4, axis=1)
    g["embed"][:] = d_embed
    for name, d in (("query", d_q * scale), ("key", d_k), ("value", d_v)):
        g[name][:] = w["embed"].T @ d
        g["embed"] += d @ w[name].T
    return result


def cut_windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(windows, targets, scored, text of each window) of texts given as subword numbers.

    Windows overlap, and each subword, the end included, is scored once.
    """
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    inputs = np.concatenate([part for t in texts for part in ([BEGIN], t)]).astype(np.int64)
    nexts = np.concatenate([part for t in texts for part in (t, [END])]).astype(np.int64)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    step = WINDOW - OVERLAP
    count = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    text = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = (nth * step)[:, None] + np.arange(WINDOW)
    there = place < lengths[text][:, None]
    at = np.where(there, first[text][:, None] + place, 0)
    return inputs[at], nexts[at], there & ((nth == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP)), text


def train(w: Weights, windows: np.ndarray, targets: np.ndarray, scored: np.ndarray, steps: int, rate: float, seed: int = 7, batch: int = 64) -> Weights:
    """Adam steps at a rate that falls to a tenth, on batches that go through all windows in random order, again and again."""
    order = np.random.default_rng(seed).permutation(len(windows))
    vector = flat(w)
    w, change = shaped(vector), np.zeros_like(vector)
    g, mean, square = shaped(change), np.zeros_like(vector), np.zeros_like(vector)
    for step in range(1, steps + 1):
        at = order.take(range((step - 1) * batch, step * batch), mode="wrap")
        log_probabilities(w, windows[at], targets[at], scored[at], gradient=g)
        now = rate * (1 - 0.9 * step / steps)
        mean += np.float32(0.1) * (change - mean)
        square += np.float32(0.01) * (change * change - square)
        vector -= np.float32(now / (1 - 0.9 ** step)) * mean / (np.sqrt(square * np.float32(1 / (1 - 0.99 ** step))) + np.float32(1e-8))
    return w
