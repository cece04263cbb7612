"""A small causal self-attention model over subword ids, in numpy.

The model predicts the class of the next token: tokens that stand in similar
company form a class.  Each position attends to the positions before it in its
window; what it gathers, with the token just read, gives the class.
"""

from __future__ import annotations

import copy

import numpy as np

SCORED = 24  # tokens that a window scores
CONTEXT = 8  # tokens before them that it can see at least
READ = SCORED + CONTEXT - 1
CLASSES = 64
_HEAD, _TOKEN = 8, 16
WIDTH = 3 * _HEAD + _TOKEN
# Where output layer, bias and distance weights end when laid end to end, and the rows of WIDTH that they fill.
_ENDS = np.cumsum([(_TOKEN + _HEAD) * CLASSES, CLASSES, READ])
_SHARED = -(-int(_ENDS[-1]) // WIDTH)
# Distance from each scored position to each position read; negative ones lie ahead and are masked.
_DISTANCE = (np.arange(SCORED)[:, None] + CONTEXT - 1) - np.arange(READ)[None, :]
_AHEAD = _DISTANCE < 0
_ONES = np.ones((1, READ), np.float32)


def _greatest(values: np.ndarray) -> np.ndarray:
    """The maximum along the middle axis, by comparing halves: they lie in long rows, which `max` would take apart."""
    while values.shape[1] > 1:
        half = -(-values.shape[1] // 2)
        values = np.maximum(values[:, :half], values[:, -half:])
    return values


def token_classes(count: np.ndarray, company: np.ndarray) -> np.ndarray:
    """A class for every token, by k-means on which frequent tokens stand beside it.

    `count` says how often each token of the vocabulary occurs; `company` has a
    row for every token that does, with how often each of the frequent tokens
    stands before or after it.  Tokens that never occur form class 0 with
    whatever else falls there.
    """
    seen = np.flatnonzero(count)
    classes = np.zeros(len(count), np.int64)
    if len(seen) <= CLASSES:
        classes[seen] = np.arange(len(seen)) % CLASSES
        return classes
    count = count[seen].astype(float)
    company = np.sqrt(company / np.maximum(company.sum(1, keepdims=True), 1))
    centres = company[np.argsort(-count, kind="stable")[:CLASSES]]
    for _ in range(12):
        nearest = np.argmin((centres**2).sum(1) - 2 * company @ centres.T, axis=1)
        member = ((nearest[:, None] == np.arange(CLASSES)) * count[:, None]).astype(np.float32)
        size = member.sum(0)
        centres = np.where(size[:, None] > 0, member.T @ company / np.maximum(size, 1)[:, None], centres)
    classes[seen] = nearest
    return classes


class Attention:
    """Query, key, value and embedding of each token, a weight for each distance, and the output layer.

    All weights stand in one table of WIDTH columns: the layers that tokens
    share in the first rows, then a row for tokens never trained on, then a row
    for each other token.
    """

    def __init__(self, tokens: np.ndarray, vocabulary: int):
        # The smallest type, as 16-bit numbers are sorted fastest.
        self.row = np.full(vocabulary, _SHARED, np.min_scalar_type(_SHARED + len(tokens)))
        self.row[tokens] = _SHARED + np.arange(1, len(tokens) + 1)
        self.weights = np.random.default_rng(7).normal(0, 0.1, (_SHARED + 1 + len(tokens), WIDTH)).astype(np.float32)

    def _layers(self) -> tuple[np.ndarray, np.ndarray]:
        """The output layer, whose last row is the bias, and the distance weights."""
        flat = self.weights[:_SHARED].reshape(-1)
        return flat[: _ENDS[1]].reshape(-1, CLASSES), flat[_ENDS[1] : _ENDS[2]]

    def _forward(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each layer gives, with scored tokens and windows along the last axes, so that sums over classes or tokens read run along whole rows."""
        output, distance = self._layers()
        met = self.weights.take(rows, 0)
        last = met[:, CONTEXT - 1 :]
        query, key, value = last[..., :_HEAD], met[..., _HEAD : 2 * _HEAD], met[..., 2 * _HEAD : 3 * _HEAD]
        weight = key @ np.ascontiguousarray(query.transpose(0, 2, 1))
        weight += np.where(_AHEAD, np.float32(-1e9), distance[np.maximum(_DISTANCE, 0)]).T
        weight -= _greatest(weight)
        np.exp(weight, out=weight)
        weight /= _ONES @ weight
        hidden = np.ones((_TOKEN + _HEAD + 1, len(rows), SCORED), met.dtype)
        hidden[:_TOKEN] = last[..., 3 * _HEAD :].transpose(2, 0, 1)
        hidden[_TOKEN:-1] = (value.transpose(0, 2, 1) @ weight).transpose(1, 0, 2)
        return query, key, value, weight, hidden, output.T @ hidden.reshape(len(hidden), -1)

    def class_log10(self, read: np.ndarray, target: np.ndarray) -> np.ndarray:
        """log10 probability of each target class; `read` holds READ tokens a window, `target` SCORED classes."""
        logits = self._forward(self.row[read])[-1]
        logits -= logits.max(0)
        picked = logits[target.ravel(), np.arange(target.size)]
        np.exp(logits, out=logits)
        return ((picked - np.log(logits.sum(0))) / np.float32(np.log(10))).reshape(target.shape)

    def gradients(self, rows: np.ndarray, target: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the table that these windows use, and the gradient of each; only `real` targets count."""
        output = self._layers()[0]
        query, key, value, weight, hidden, error = self._forward(rows)
        error -= error.max(0)
        np.exp(error, out=error)
        share = real.ravel() / np.float32(max(1, real.sum()))
        error *= share / error.sum(0)
        error[target.ravel(), np.arange(target.size)] -= share
        back = (error.T @ output[:-1].T).reshape(*real.shape, -1)
        gathered = np.ascontiguousarray(back[..., _TOKEN:].transpose(0, 2, 1))
        pull = value @ gathered
        pull -= (gathered * hidden[_TOKEN:-1].transpose(1, 0, 2)).sum(1, keepdims=True)
        pull *= weight
        met = np.zeros((*rows.shape, WIDTH), np.float32)
        met[:, CONTEXT - 1 :, :_HEAD] = pull.transpose(0, 2, 1) @ key
        met[..., _HEAD : 2 * _HEAD] = pull @ query
        met[..., 2 * _HEAD : 3 * _HEAD] = weight @ back[..., _TOKEN:]
        met[:, CONTEXT - 1 :, 3 * _HEAD :] = back[..., :_TOKEN]
        order = np.argsort(rows, None, kind="stable")
        found = rows.ravel()[order]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        gradient = np.zeros((_SHARED + len(first), WIDTH), np.float32)
        np.add.reduceat(met.reshape(-1, WIDTH).take(order, 0), first, out=gradient[_SHARED:])
        distance = np.bincount(np.maximum(_DISTANCE, 0).T.ravel(), pull.sum(0).ravel(), READ)
        shared = gradient[:_SHARED].reshape(-1)
        shared[: _ENDS[1]] = (hidden.reshape(len(hidden), -1) @ error.T).ravel()
        shared[_ENDS[1] : _ENDS[2]] = distance
        return np.r_[np.arange(_SHARED), found[first]], gradient


class Learner:
    """Trains a copy of a network on some of the texts and tells how far, and on how many tokens, each row of its table moved."""

    def __init__(self, network: Attention, rate: float):
        self.before, self.rate, self.step = network, rate, 0
        self.network = copy.copy(network)
        self.network.weights = network.weights.copy()
        self.first, self.second = np.zeros_like(network.weights), np.zeros_like(network.weights)
        self.met = np.zeros(len(network.weights), np.int64)

    def learn(self, read: np.ndarray, target: np.ndarray, real: np.ndarray, batch: int = 64) -> None:
        """Adam on all these windows, in a fixed shuffled order; a token's row moves only when the token is met."""
        order = np.random.default_rng(len(read)).permutation(len(read))
        table = self.network.row[read]
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            used, gradient = self.network.gradients(table[chosen], target[chosen], real[chosen])
            self.step += 1
            first, second, weights = self.first.take(used, 0), self.second.take(used, 0), self.network.weights.take(used, 0)
            first += np.float32(0.1) * (gradient - first)
            gradient *= gradient
            second += np.float32(0.01) * (gradient - second)
            self.first[used], self.second[used] = first, second
            first *= np.float32(self.rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step))
            np.sqrt(second, out=second)
            second += np.float32(1e-8)
            first /= second
            weights -= first
            self.network.weights[used] = weights
        self.met += np.bincount(table.ravel(), minlength=len(self.met))
        self.met[:_SHARED] += real.sum()

    def moves(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows that were met, and for each its move times the tokens behind it, then their number."""
        rows = np.flatnonzero(self.met)
        met = self.met[rows, None].astype(np.float32)
        return rows, np.concatenate([(self.network.weights[rows] - self.before.weights[rows]) * met, met], axis=1)


def windows(tokens: np.ndarray, starts: np.ndarray, start_token: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts into overlapping windows in which every token is scored once.

    `tokens` are the texts end to end, each closed by an end token; `starts`
    says where each begins.  Returns the tokens read by each window, the tokens
    it scores (padded with `start_token`), and the text each scored token is in
    (-1 for padding).  A text is preceded by start tokens.
    """
    sizes = np.diff(np.r_[starts, len(tokens)])
    count = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(sizes)), count)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * SCORED
    at = place[:, None] + np.arange(-CONTEXT, SCORED)[None, :]
    inside = (at >= 0) & (at < sizes[text][:, None])
    found = np.where(inside, tokens[np.where(inside, at + starts[text][:, None], 0)], start_token)
    return found[:, :-1], found[:, CONTEXT:], np.where(inside[:, CONTEXT:], text[:, None], -1)
