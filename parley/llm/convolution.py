"""A small convolutional classifier of token sequences, trained and applied in numpy.

Tokens become vectors (a token with several parts becomes their sum), filters of several widths slide over them, each filter keeps its
greatest value in the sequence, and a softmax layer turns these into chances. Sequences
of any length lie one after another in one array, each followed by padding, so a whole
batch costs one matrix product.
"""

from __future__ import annotations

import numpy as np

RATE, DECAY = 0.05, 1e-6


class Convolution:
    """``tokens`` kinds of token (0 is padding) into ``classes`` classes."""

    def __init__(self, tokens: int, classes: int, widths: tuple[int, ...], filters: int, size: int = 8, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.width, self.size = max(widths), size
        scale = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.vectors = scale(tokens, size) / 3
        self.vectors[0] = 0
        # A filter narrower than the widest has zeros where it does not look.
        self.looks = np.concatenate([np.repeat(np.arange(self.width) < w, size)[:, None].repeat(filters, 1) for w in widths], axis=1).astype(np.float32)
        self.filters = scale(*self.looks.shape) * self.looks
        self.shift = np.zeros(self.looks.shape[1], np.float32)
        self.out, self.out_shift = scale(self.looks.shape[1], classes), np.zeros(classes, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.shift, self.out, self.out_shift]

    def padded(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All sequences in one array, each followed by padding, and where each starts."""
        lengths = np.array([len(s) + self.width for s in sequences])
        starts = np.cumsum(lengths) - lengths
        flat = np.zeros((lengths.sum() + self.width, *sequences[0].shape[1:]), np.int64)
        for start, s in zip(starts.tolist(), sequences, strict=True):
            flat[start : start + len(s)] = s
        return flat, starts

    def _responses(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.vectors[flat] if flat.ndim == 1 else self.vectors[flat].sum(axis=1)
        step = vectors.strides[0]
        seen = np.lib.stride_tricks.as_strided(vectors, (len(flat) - self.width, self.width * self.size), (step, vectors.itemsize))
        seen = np.ascontiguousarray(seen)
        return seen, seen @ self.filters

    def _chances(self, pooled: np.ndarray) -> np.ndarray:
        values = pooled @ self.out + self.out_shift
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)

    def greatest(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Each filter's greatest response in each sequence."""
        flat, starts = self.padded(sequences)
        return np.maximum.reduceat(self._responses(flat)[1], starts, axis=0)

    def chances(self, greatest: np.ndarray) -> np.ndarray:
        """The chance of each class, from the greatest responses."""
        return self._chances(np.maximum(greatest + self.shift, 0))

    def predict(self, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The chance of each class for each sequence of :meth:`padded`."""
        return self.chances(np.maximum.reduceat(self._responses(flat)[1], starts, axis=0))

    def train(self, sequences: list[np.ndarray], labels: np.ndarray, passes: int, batch_tokens: int = 30_000, seed: int = 7, past: list[np.ndarray] | None = None, done: int = 0) -> list[np.ndarray]:
        """Stochastic descent with a step size of its own for every weight.

        Returns the squares of all past slopes, which set the step sizes. Given back
        with the number of passes ``done``, they carry the training on.
        """
        random = np.random.default_rng(seed)
        weights = self.weights()
        past = past or [np.full_like(w, 1e-3) for w in weights]
        size = np.array([len(s) + self.width for s in sequences])
        for turn in range(done + passes):
            order = random.permutation(len(sequences))
            if turn < done:
                continue
            cuts = np.flatnonzero(np.diff(np.cumsum(size[order]) // batch_tokens)) + 1
            for batch in np.split(order, cuts):
                if not len(batch):
                    continue
                flat, starts = self.padded([sequences[i] for i in batch])
                seen, values = self._responses(flat)
                ends = [*starts[1:].tolist(), len(values)]
                at = np.stack([s + values[s:e].argmax(axis=0) for s, e in zip(starts.tolist(), ends, strict=True)])
                columns = np.arange(values.shape[1])
                pooled = np.maximum(values[at, columns] + self.shift, 0)
                error = self._chances(pooled)
                error[np.arange(len(batch)), labels[batch]] -= 1
                error /= len(batch)
                back = (error @ self.out.T) * (pooled > 0)
                by_filter = np.einsum("sf,sfk->kf", back, seen[at]) * self.looks
                by_vector = np.zeros_like(self.vectors)
                moved = (back[:, :, None] * self.filters.T[None]).reshape(-1, self.width, self.size)
                tokens = flat[at.reshape(-1, 1) + np.arange(self.width)]
                np.add.at(by_vector, tokens, moved if flat.ndim == 1 else moved[:, :, None])
                by_vector[0] = 0
                for w, g, p in zip(weights, [by_vector, by_filter, back.sum(0), pooled.T @ error, error.sum(0)], past, strict=True):
                    g = g + DECAY * w
                    p += g * g
                    w -= RATE * g / np.sqrt(p)
        return past
