"""A small convolutional network over the bytes of whole texts, in numpy.

Each byte has a learned embedding. Learned filters look at 12 bytes at a time,
every 4 bytes. Their largest responses within overlapping chunks of 256 bytes go
through a hidden layer, whose largest responses over all chunks of the text give
one probability. A text is never cut, however long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

STRIDE, SPAN = 4, 3  # a filter covers SPAN strides
HALF = 32  # strides in half a chunk
HALF_BYTES = STRIDE * HALF


def _batches(texts: Iterable[str | None], most_bytes: int) -> Iterator[list[bytes]]:
    """Texts as bytes, grouped up to a size; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if group and size + len(data) > most_bytes:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data) + HALF_BYTES
    if group:
        yield group


class ByteNetwork:
    """Weights, scoring and training; scores follow log-odds calibrated by ``scale`` and ``shift``."""

    def __init__(self, dims: int = 6, filters: int = 32, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, fan: (rng.standard_normal(shape) * np.sqrt(2 / fan)).astype(np.float32)
        self.weights = {
            "bytes": normal(256, dims, fan=2), "filters": normal(SPAN * STRIDE * dims, filters, fan=SPAN * STRIDE * dims),
            "filter_bias": np.zeros(filters, np.float32), "hidden": normal(filters, hidden, fan=filters),
            "hidden_bias": np.zeros(hidden, np.float32), "out": normal(hidden, fan=hidden), "out_bias": np.zeros(1, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def _responses(self, data: np.ndarray) -> np.ndarray:
        """Responses of all filters by half chunk and stride; the data end with a margin that only filters reach."""
        strides = self.weights["bytes"][data].reshape(len(data) // STRIDE, -1)
        kernels = np.split(self.weights["filters"], SPAN)
        count = len(strides) - (SPAN - 1)
        response = strides[:count] @ kernels[0]
        for k in range(1, SPAN):
            response += strides[k:k + count] @ kernels[k]
        return response.reshape(-1, HALF, response.shape[1])

    def _long_odds(self, text: bytes, most_bytes: int) -> np.ndarray:
        """Log-odds of one text, read in stretches; only the largest response in each half chunk is kept."""
        w = self.weights
        margin = (SPAN - 1) * STRIDE
        halves = max(2, -(-(len(text) + margin) // HALF_BYTES))
        step = max(1, most_bytes // HALF_BYTES)
        peaks = []
        for start in range(0, halves, step):
            count = min(step, halves - start)
            data = np.zeros(count * HALF_BYTES + margin, np.uint8)
            piece = np.frombuffer(text, np.uint8)[start * HALF_BYTES:start * HALF_BYTES + len(data)]
            data[:len(piece)] = piece
            response = self._responses(data)
            if start + count == halves:
                response[-1, 1 - SPAN:] = -np.inf
            peaks.append(np.maximum(response.max(axis=1) + w["filter_bias"], 0))
        peak = np.concatenate(peaks)
        hidden = np.maximum(np.maximum(peak[:-1], peak[1:]) @ w["hidden"] + w["hidden_bias"], 0)
        return hidden.max(axis=0, keepdims=True) @ w["out"] + w["out_bias"]

    def _forward(self, group: list[bytes]) -> dict:
        """Responses of a group of texts laid end to end, each padded to whole half chunks."""
        w = self.weights
        margin = (SPAN - 1) * STRIDE
        halves = np.array([max(2, -(-(len(data) + margin) // HALF_BYTES)) for data in group])
        first = np.cumsum(halves) - halves
        data = np.zeros(halves.sum() * HALF_BYTES + margin, np.uint8)
        for start, text in zip(first * HALF_BYTES, group):
            data[start:start + len(text)] = np.frombuffer(text, np.uint8)
        response = self._responses(data)
        # The last strides of a text would look into the next one.
        response[first + halves - 1, 1 - SPAN:] = -np.inf
        peak = np.maximum(response.max(axis=1) + w["filter_bias"], 0)
        # A chunk is two neighbouring halves of the same text.
        chunks = np.delete(np.arange(halves.sum()), first + halves - 1)
        pooled = np.maximum(peak[chunks], peak[chunks + 1])
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        starts = first - np.arange(len(group))
        best = np.maximum.reduceat(hidden, starts, axis=0)
        return {"data": data, "response": response, "peak": peak, "chunks": chunks, "pooled": pooled, "hidden": hidden,
                "starts": starts, "best": best, "odds": best @ w["out"] + w["out_bias"]}

    def _gradients(self, group: list[bytes], labels: np.ndarray) -> dict:
        w, f = self.weights, self._forward(group)
        wrong = ((1 / (1 + np.exp(-f["odds"])) - labels) / len(group)).astype(np.float32)
        g = {"out": f["best"].T @ wrong, "out_bias": wrong.sum(keepdims=True)}
        # Only the chunk with the largest response of a hidden unit passes its gradient on.
        text = np.repeat(np.arange(len(group)), np.diff(f["starts"], append=len(f["hidden"])))
        on = (f["hidden"] == f["best"][text]) & (f["hidden"] > 0)
        to_hidden = on * (wrong[:, None] * w["out"])[text]
        g["hidden"], g["hidden_bias"] = f["pooled"].T @ to_hidden, to_hidden.sum(axis=0)
        to_pooled = to_hidden @ w["hidden"].T
        chunk, unit = np.nonzero(to_pooled * (f["pooled"] > 0))
        amount = to_pooled[chunk, unit]
        half = f["chunks"][chunk]
        half = half + (f["peak"][half + 1, unit] > f["peak"][half, unit])
        at = half * HALF + f["response"].transpose(0, 2, 1)[half, unit].argmax(axis=1)
        seen = f["data"][(at * STRIDE)[:, None] + np.arange(SPAN * STRIDE)]
        inputs = w["bytes"][seen].reshape(len(at), -1)
        g["filters"], g["filter_bias"] = np.zeros_like(w["filters"]), np.bincount(unit, amount, w["filters"].shape[1])
        to_bytes = np.zeros_like(w["bytes"])
        for u in np.unique(unit):
            mine = unit == u
            g["filters"][:, u] = amount[mine] @ inputs[mine]
            share = np.bincount((seen[mine] + 256 * np.arange(SPAN * STRIDE)).ravel(),
                                np.repeat(amount[mine], SPAN * STRIDE), 256 * SPAN * STRIDE)
            to_bytes += share.reshape(SPAN * STRIDE, 256).T.astype(np.float32) @ w["filters"][:, u].reshape(
                SPAN * STRIDE, -1)
        g["bytes"] = to_bytes
        return g

    def fit(self, texts: list[str | None], labels: list[int], epochs: int = 12, group: int = 32, rate: float = 3e-3,
            seed: int = 0, least_steps: int = 0) -> ByteNetwork:
        """Train on whole texts with Adam and calibrate on a fifth left out; few texts are read until ``least_steps`` are done."""
        rng = np.random.default_rng(seed)
        labels = np.asarray(labels, np.float32)
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        order = rng.permutation(len(data))
        checked, learnt = np.split(order, [len(order) // 5])
        training = Training(self)
        epochs = max(epochs, -(-least_steps // max(1, len(learnt) // group)))
        for epoch in range(epochs):
            training.read(data, labels, rng.permutation(learnt), rate * (1 - epoch / epochs), group)
        self._calibrate([texts[i] for i in checked], labels[checked])
        return self

    def _calibrate(self, texts: list[str | None], labels: np.ndarray, steps: int = 200) -> None:
        """Fit scale and shift of the log-odds; pseudo-counts keep separable samples finite."""
        if not len(labels):
            return
        odds = self.log_odds(texts)
        positive = labels.sum()
        target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
        scale, shift = 1.0, 0.0
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(scale * odds + shift, -30, 30)))
            weight = p * (1 - p) + 1e-6
            x = np.stack([odds, np.ones_like(odds)])
            change = np.linalg.solve((x * weight) @ x.T + 1e-3 * np.eye(2), x @ (target - p))
            scale, shift = scale + np.clip(change[0], -0.5, 0.5), shift + np.clip(change[1], -0.5, 0.5)
            if np.abs(change).max() < 1e-6:
                break
        if scale > 0:
            self.scale, self.shift = scale, shift

    def log_odds(self, texts: Iterable[str | None], most_bytes: int = 1 << 19) -> np.ndarray:
        """Log-odds before calibration; memory doesn't grow with the responses of a long text."""
        odds = [self._long_odds(group[0], most_bytes) if len(group[0]) > most_bytes else self._forward(group)["odds"]
                for group in _batches(texts, most_bytes)]
        return np.concatenate(odds).astype(float) if odds else np.empty(0)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Calibrated probabilities of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.log_odds(texts) + self.shift, -500, 500)))


class Training:
    """A network in training with Adam, whose state can be passed between tasks."""

    def __init__(self, network: ByteNetwork):
        self.network, self.steps = network, 0.0
        self.mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in network.weights.items()}

    def read(self, data: list[bytes], labels: np.ndarray, order: np.ndarray, rate: float, group: int = 32) -> None:
        """Go through the texts once in the given order, about ``group`` of them for each step."""
        weights = self.network.weights
        for some in np.array_split(order, max(1, len(order) // group)):
            self.steps += 1
            pace = rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
            for name, slope in self.network._gradients([data[i] for i in some], labels[some]).items():
                self.mean[name] += 0.1 * (slope - self.mean[name])
                self.square[name] += 0.001 * (slope**2 - self.square[name])
                weights[name] -= (pace * self.mean[name] / (np.sqrt(self.square[name]) + 1e-7)).astype(np.float32)

    @property
    def state(self) -> np.ndarray:
        """Everything that training changes, as one row of numbers."""
        parts = [v.ravel() for part in (self.network.weights, self.mean, self.square) for v in part.values()]
        return np.concatenate([[self.steps], *parts])

    @state.setter
    def state(self, numbers: np.ndarray) -> None:
        self.steps, at = float(numbers[0]), 1
        for part in (self.network.weights, self.mean, self.square):
            for name, values in part.items():
                part[name] = np.asarray(numbers[at:at + values.size], values.dtype).reshape(values.shape)
                at += values.size
