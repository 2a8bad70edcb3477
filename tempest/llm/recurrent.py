"""A small gated recurrent language model in numpy.

Symbols are numbered by frequency.  A word's probability is that of its class
times that of the word within the class, so a prediction looks at two short
lists instead of one long one.  Training follows gradients back through windows
of ``WINDOW`` symbols; the state is carried on from window to window, in training
and in scoring, so a document is always read as a whole.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
WINDOW = 16
LANES = 256
RATE = 0.01
#: Words predicted at a time, few enough for their arrays to stay in the processor's cache.
BLOCK = 1 << 9

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray, seed: int = 1) -> Weights:
    """Weights that give every symbol its share of ``counts``; the number of symbols is a power of two.

    The last row of each matrix in ``class`` and ``word`` is the bias.
    """
    rng = np.random.default_rng(seed)
    # About as many classes as words in each, which makes both lists short.
    classes = 1 << len(counts).bit_length() // 2
    size = len(counts) // classes
    share = np.log((counts + 1) / (counts + 1).sum()).reshape(classes, size)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    biased = lambda values, bias: np.append(values, np.expand_dims(bias, -2).astype(np.float32), axis=-2)
    by_class = np.logaddexp.reduce(share, axis=1)
    return {
        "input": small(len(counts), 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "class": biased(small(HIDDEN, classes), by_class),
        "word": biased(small(classes, HIDDEN, size), share - by_class[:, None]),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _by_gate(rows: np.ndarray) -> np.ndarray:
    """One array for each gate (keep, reset, new state) from rows that hold all three."""
    return np.ascontiguousarray(rows.reshape(len(rows), 3, HIDDEN).transpose(1, 0, 2))


def _advance(inputs: np.ndarray, state: np.ndarray, symbols: np.ndarray, h: np.ndarray, ended: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The state after reading ``symbols``; where one has ``ended`` a document, the next begins with state 0."""
    own, given = inputs.take(symbols, axis=1), h @ state
    own[:2] += given[:2]
    keep, reset = _sigmoid(own[:2])
    inner, new = given[2], own[2]
    new += reset * inner
    np.tanh(new, out=new)
    after = h - new
    after *= keep
    after += new
    after[ended] = 0
    return after, (keep, reset, inner, new)


def _choose(x: np.ndarray, chosen: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log softmax of each row of ``x`` at ``chosen``, and the rows' sums of exponentials; overwrites ``x``.

    If asked, ``x`` becomes the gradient of the negative logarithm, times the row's sum.
    """
    place = np.arange(len(x)), chosen
    out = x[place]
    # States lie within (-1, 1) and weights stay small, so exp needs no shift.
    np.exp(x, out=x)
    total = x @ np.ones((x.shape[1], 1), x.dtype)
    out -= np.log(total[:, 0])
    if learn:
        x[place] -= total[:, 0]
    return out, total


def _predict(w: Weights, states: np.ndarray, targets: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probabilities of targets given states.

    If asked, adds the gradients of the mean loss to ``grads`` and returns that of the states.
    """
    size = w["word"].shape[2]
    order = np.argsort((targets // size).astype(np.uint16), kind="stable")
    group, within = np.divmod(targets[order], size)
    # A last column of ones meets the biases.
    closed = np.ones((len(order), HIDDEN + 1), states.dtype)
    closed[:, :-1] = states[order]
    bounds = np.searchsorted(group, np.arange(len(w["word"]) + 1)).tolist()
    learn = grads is not None
    logs, flow = np.empty(len(order), states.dtype), np.empty_like(states) if learn else None
    for at in range(0, len(order), BLOCK):
        rows = slice(at, at + BLOCK)
        block, classes = closed[rows], group[rows]
        met = range(classes[0], classes[-1] + 1)
        parts = [(c, slice(max(bounds[c] - at, 0), bounds[c + 1] - at)) for c in met if bounds[c] < bounds[c + 1]]
        x = block @ w["class"]
        logs[rows], total = _choose(x, classes, learn)
        if learn:
            total *= len(order)
            grads["class"] += (block / total).T @ x
            flow[rows] = x @ w["class"][:-1].T / total
        # Only the products differ by class; all other steps take the words of all classes at once.
        x = np.empty((len(classes), size), states.dtype)
        for c, part in parts:
            np.dot(block[part], w["word"][c], out=x[part])
        own, total = _choose(x, within[rows], learn)
        logs[rows] += own
        if learn:
            total *= len(order)
            block, back = block / total, np.empty((len(classes), HIDDEN), states.dtype)
            for c, part in parts:
                grads["word"][c] += np.dot(block[part].T, x[part])
                np.dot(x[part], w["word"][c, :-1].T, out=back[part])
            flow[rows] += back / total
    out, back = np.empty_like(logs), None
    out[order] = logs
    if learn:
        back = np.empty_like(flow)
        back[order] = flow
    return out, back


def gradients(w: Weights, window: np.ndarray, h: np.ndarray, end: int, grads: Weights | None = None) -> tuple[Weights, np.ndarray, float]:
    """Gradients of the mean loss over a window (steps x lanes), the state after it, and the loss.

    ``grads`` may hold zeros to write the gradients into.
    """
    grads = grads or {k: np.zeros_like(v) for k, v in w.items()}
    # Most words are not in a window: it looks up those that are in a short list.
    place = np.zeros(len(w["input"]), np.int64)
    place[window] = 1
    met = np.flatnonzero(place)
    place[met] = np.arange(len(met))
    places, ended = place[window], window == end
    inputs, state = _by_gate(w["input"].take(met, axis=0)), _by_gate(w["state"])
    states, kept = np.empty((*window.shape, HIDDEN), h.dtype), []
    for t in range(len(window)):
        states[t] = h
        h, values = _advance(inputs, state, places[t], h, ended[t])
        kept.append(values)
    flat = states.reshape(-1, HIDDEN)
    logs, back = _predict(w, flat, window.ravel(), grads)
    back = back.reshape(states.shape)
    flow, turned = np.zeros_like(h), state.transpose(0, 2, 1)
    own, given = np.empty((2, 3, *states.shape), h.dtype)
    for t in range(len(window) - 1, -1, -1):
        keep, reset, inner, new = kept[t]
        flow[ended[t]] = 0
        d_keep, d_reset, d_new = own[:, t]
        fresh = flow * (1 - keep)
        np.multiply(fresh, 1 - new * new, out=d_new)
        np.multiply(fresh, keep * (states[t] - new), out=d_keep)
        np.multiply(d_new, reset, out=given[2, t])
        np.multiply(given[2, t], inner * (1 - reset), out=d_reset)
        given[:2, t] = own[:2, t]
        flow -= fresh
        flow += back[t]
        for part in given[:, t] @ turned:
            flow += part
    grads["state"] += np.concatenate(flat.T @ given.reshape(3, -1, HIDDEN), axis=1)
    columns = own.reshape(3, -1, HIDDEN).transpose(0, 2, 1).reshape(3 * HIDDEN, -1).astype(np.float64)
    places = places.ravel()
    grads["input"][met] = np.stack([np.bincount(places, column, len(met)) for column in columns], axis=1)
    return grads, h, float(-logs.mean())


def _step(w: np.ndarray, g: np.ndarray, m: np.ndarray, s: np.ndarray, scale: float) -> None:
    """One step of Adam, in place; ``m`` and ``s`` are 10 and 100 times the running means of gradients and their squares."""
    m *= 0.9
    m += g
    s *= 0.99
    g *= g
    s += g
    np.sqrt(s, out=g)
    g += 1e-5
    np.divide(m, g, out=g)
    g *= scale
    w -= g
    g[...] = 0


def train(w: Weights, stream: np.ndarray, end: int) -> Weights:
    """Weights after one pass over a stream of documents, each closed by ``end`` (Adam on truncated gradients)."""
    w = {k: v.copy() for k, v in w.items()}
    lanes = max(1, min(LANES, len(stream) // WINDOW))
    steps = -(-len(stream) // (lanes * WINDOW)) * WINDOW
    # The stream's start fills up the last lane, so every symbol is read.
    laid = np.resize(stream, lanes * steps).reshape(lanes, steps).T.astype(np.int64)
    grads, mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(3))
    h = np.zeros((lanes, HIDDEN), np.float32)
    for turn, at in enumerate(range(0, steps, WINDOW), 1):
        window = laid[at : at + WINDOW]
        _, h, _ = gradients(w, window, h, end, grads)
        # A plain float, which leaves the products in single precision.
        scale = float(RATE * np.sqrt(1 - 0.99**turn) / (1 - 0.9**turn))
        # Only the inputs of words in the window take a step.
        met = np.flatnonzero(np.bincount(window.ravel()))
        rows = [part["input"].take(met, axis=0) for part in (w, grads, mean, spread)]
        _step(*rows, scale)
        for part, values in zip((w, grads, mean, spread), rows):
            part["input"][met] = values
        for k in ("state", "class", "word"):
            for a in range(0, len(w[k]), 16):
                _step(*(part[k][a : a + 16] for part in (w, grads, mean, spread)), scale)
    return w


def log_likelihoods(w: Weights, documents: list[np.ndarray], end: int) -> np.ndarray:
    """Natural log probability of each whole document, closed by ``end``."""
    order = np.argsort([-len(d) for d in documents], kind="stable")
    lengths = np.array([len(documents[i]) for i in order], np.int64)
    out = np.zeros(len(documents))
    starts = np.cumsum(lengths) - lengths
    flat = np.concatenate([documents[i] for i in order]).astype(np.int64) if len(documents) else np.zeros(0, np.int64)
    h = np.zeros((len(documents), HIDDEN), np.float32)
    inputs, state = _by_gate(w["input"]), _by_gate(w["state"])
    states, owners, targets, waiting = [], [], [], 0
    # Documents are sorted by length: those still running come first.
    longest = int(lengths.max(initial=0))
    for t, running in enumerate(np.searchsorted(-lengths, -np.arange(longest), "left").tolist()):
        symbols, h = flat[starts[:running] + t], h[:running]
        states.append(h)
        owners.append(order[:running])
        targets.append(symbols)
        waiting += running
        h, _ = _advance(inputs, state, symbols, h, symbols == end)
        if waiting >= 1 << 15 or t + 1 == longest:
            logs, _ = _predict(w, np.concatenate(states), np.concatenate(targets))
            out += np.bincount(np.concatenate(owners), logs, len(out))
            states, owners, targets, waiting = [], [], [], 0
    return out
