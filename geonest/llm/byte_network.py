"""A small convolutional network over bytes, trained and applied with numpy.

Filters of several widths run over the bytes of a fixed-length window, each
filter keeps its highest response in the window, and a softmax layer turns the
responses into classes.  Filters move by two bytes, so that when a trained
network is applied each pair of bytes is one lookup in a table of its responses.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
EMBEDDING = 8
CHUNK = 256


def _folded() -> bytes:
    """Byte for byte: A-Z as a-z, everything else in ASCII but letters as a blank."""
    table = bytearray(range(256))
    for i in range(128):
        table[i] = ord(chr(i).lower()) if chr(i).isalpha() else 32
    return bytes(table)


FOLDED = _folded()


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, blank at the end, and each text's first window; every text has one or more."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], dtype=np.int64)
    first = np.cumsum(counts) - counts
    filled = b"".join([t.translate(FOLDED).ljust(n * WINDOW) for t, n in zip(texts, counts.tolist())])
    return np.frombuffer(filled, dtype=np.uint8).reshape(-1, WINDOW), first


class ByteNetwork:
    """Classes, byte embedding, one filter bank for each width, and the output layer."""

    def __init__(self, classes: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.classes = classes
        normal = lambda *shape: (rng.standard_normal(shape) * np.sqrt(2 / shape[0])).astype(np.float32)
        self.weights = {"bytes": rng.standard_normal((256, EMBEDDING)).astype(np.float32) * 0.5}
        for width in WIDTHS:
            self.weights[f"filters{width}"] = normal(width * EMBEDDING, FILTERS)
            self.weights[f"bias{width}"] = np.zeros(FILTERS, np.float32)
        self.weights["out"] = normal(len(WIDTHS) * FILTERS, len(classes))
        self.weights["out_bias"] = np.zeros(len(classes), np.float32)

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 64, seed: int = 11) -> None:
        """Adam on batches of windows; some are cut short, as many texts are."""
        rng = np.random.default_rng(seed)
        examples, first = windows([t[:WINDOW] for t in texts])
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(examples), batch)
            x = examples[chosen].copy()
            for row in np.flatnonzero(rng.random(batch) < 0.3):
                x[row, rng.integers(12, WINDOW) :] = 32
            rate = 0.004 * (1 - step / (steps + 1))
            for k, g in self._gradients(x, labels[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                unbiased = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / unbiased).astype(np.float32)

    def _gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(x)
        embedded = w["bytes"][x].reshape(n, -1)
        rows = np.arange(n)[:, None]
        seen, pooled = {}, []
        for width in WIDTHS:
            span = width * EMBEDDING
            patches = np.lib.stride_tricks.sliding_window_view(embedded, span, axis=1)[:, :: 2 * EMBEDDING]
            response = patches.reshape(-1, span) @ w[f"filters{width}"] + w[f"bias{width}"]
            response = response.reshape(n, -1, FILTERS)
            best = response.argmax(axis=1)
            seen[width] = best, patches[rows, best]
            pooled.append(np.take_along_axis(response, best[:, None], axis=1)[:, 0])
        features = np.concatenate(pooled, axis=1)
        active = np.maximum(features, 0)
        error = _softmax(active @ w["out"] + w["out_bias"])
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ w["out"].T) * (features > 0)
        out = {"out": active.T @ error, "out_bias": error.sum(axis=0), "bytes": np.zeros_like(w["bytes"])}
        for i, width in enumerate(WIDTHS):
            g = back[:, i * FILTERS : (i + 1) * FILTERS]
            best, patch = seen[width]
            out[f"filters{width}"] = np.einsum("nf,nfk->kf", g, patch)
            out[f"bias{width}"] = g.sum(axis=0)
            spread = (g[:, :, None] * w[f"filters{width}"].T).reshape(n, FILTERS, width, EMBEDDING)
            at = 2 * best[:, :, None] + np.arange(width)
            np.add.at(out["bytes"], x[rows[:, :, None], at], spread)
        return out

    @cached_property
    def _tables(self) -> dict[int, list[np.ndarray]]:
        """For each width and pair of bytes in it, the responses to all pairs."""
        w, tables = self.weights, {}
        pair = np.arange(1 << 16)
        for width in WIDTHS:
            parts = w[f"filters{width}"].reshape(width, EMBEDDING, FILTERS)
            single = [w["bytes"] @ part for part in parts]
            tables[width] = [single[k][pair & 255] + single[k + 1][pair >> 8] for k in range(0, width, 2)]
            tables[width][0] = tables[width][0] + w[f"bias{width}"]
        return tables

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Class number of each text and the mean probability that its windows give to it."""
        if not texts:
            return np.empty(0, np.int64), np.empty(0)
        x, first = windows(texts)
        pairs = x.view("<u2").astype(np.int64)
        chances = np.empty((len(x), len(self.classes)))
        for start in range(0, len(x), CHUNK):
            part, pooled = pairs[start : start + CHUNK], []
            for width in WIDTHS:
                places = part.shape[1] - width // 2 + 1
                response = self._tables[width][0][part[:, :places]]
                for k, table in enumerate(self._tables[width][1:], start=1):
                    response += table[part[:, k : k + places]]
                pooled.append(response.max(axis=1))
            features = np.maximum(np.concatenate(pooled, axis=1), 0)
            chances[start : start + CHUNK] = _softmax(features @ self.weights["out"] + self.weights["out_bias"])
        chosen = np.add.reduceat(np.log(chances + 1e-9), first, axis=0).argmax(axis=1)
        n = np.diff(np.append(first, len(x)))
        return chosen, np.add.reduceat(chances, first, axis=0)[np.arange(len(texts)), chosen] / n


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
