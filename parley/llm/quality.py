"""Score text quality with gradient-boosted trees over statistics of each document.

The statistics describe the whole text: its length, what kinds of characters it is
made of, how its words repeat and how its lines look. Trees are grown on histograms
of the statistics and kept as flat arrays, so that a batch of documents walks down
all trees with a few numpy operations.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.learning import bounded_sample
from parley.llm.texts import per_batch

#: Labelled documents that the trees are grown on, at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, LEARNING_RATE, LEAF_WEIGHT = 80, 4, 64, 0.15, 5.0

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:", b"!?", b"|", b"*$%&#@^~", b"()[]{}<>/\\=_+", bytes(range(128, 256))]
_CLASS_OF = np.zeros((256, len(_CLASSES)), np.float64)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _i] = 1


def statistics(text: bytes) -> list[float]:
    """Numbers that describe one whole text; all zero for an empty one."""
    words = text.lower().split()
    n = len(words)
    if not n:
        return [0.0] * STATISTICS
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / len(text)
    counts = Counter(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    phrases = len(set(zip(words, words[1:], words[2:], strict=False))) / max(n - 2, 1)
    lines = [x for x in text.split(b"\n") if x]
    marked = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n
    return [
        np.log1p(len(text)), np.log1p(n), *shares, sizes.mean(), sizes.std(), len(counts) / n, len(counts) / n**0.7,
        max(counts.values()) / n, sum(map(eq, words, words[1:])) / n, phrases, marked,
        len(set(lines)) / len(lines), np.log1p(n / len(lines)), text.count(b"|") / n,
    ]


STATISTICS = 2 + len(_CLASSES) + 11


class BoostedTrees:
    """Complete binary trees of one depth: split feature, split value and leaf values as arrays."""

    def __init__(self, values: np.ndarray, labels: np.ndarray) -> None:
        rows, width = values.shape
        edges = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(edges[f], values[:, f], side="left") for f in range(width)], axis=1)
        columns = binned + np.arange(width) * BINS
        share = np.clip(labels.mean(), 0.001, 0.999)
        self.start = float(np.log(share / (1 - share)))
        inner = (1 << DEPTH) - 1
        self.feature = np.zeros((TREES, inner), np.int64)
        self.split = np.full((TREES, inner), np.inf)
        self.leaf = np.zeros((TREES, inner + 1))
        score = np.full(rows, self.start)
        for tree in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(rows, np.int64)
            for level in range(DEPTH):
                first, count = (1 << level) - 1, 1 << level
                cells = ((node - first)[:, None] * (width * BINS) + columns).ravel()
                shape = (count, width, BINS)
                g, h = (np.bincount(cells, np.repeat(x, width), count * width * BINS).reshape(shape).cumsum(axis=2) for x in (slope, bend))
                total_g, total_h = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + LEAF_WEIGHT) + (total_g - g) ** 2 / (total_h - h + LEAF_WEIGHT) - total_g**2 / (total_h + LEAF_WEIGHT)
                best = gain.reshape(count, -1).argmax(axis=1)
                feature, at = best // BINS, best % BINS
                for k in range(count):
                    if gain[k, feature[k], at[k]] > 1e-6 and at[k] < len(edges[feature[k]]):
                        self.feature[tree, first + k], self.split[tree, first + k] = feature[k], edges[feature[k]][at[k]]
                node = self._down(values, tree, node)
            leaf = node - inner
            g, h = (np.bincount(leaf, x, inner + 1) for x in (slope, bend))
            self.leaf[tree] = LEARNING_RATE * g / (h + LEAF_WEIGHT)
            score += self.leaf[tree][leaf]

    def _down(self, values: np.ndarray, tree: int, node: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (values[np.arange(len(node)), self.feature[tree][node]] > self.split[tree][node])

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row is of good quality."""
        total = np.full(len(values), self.start)
        for tree in range(TREES):
            node = np.zeros(len(values), np.int64)
            for _ in range(DEPTH):
                node = self._down(values, tree, node)
            total += self.leaf[tree][node - self.leaf.shape[1] + 1]
        return 1 / (1 + np.exp(-total))


def train_quality(documents: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Grow trees on the labelled documents given.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; rows with NULLs teach nothing, and of several labels 0 counts). At most about
    ``TRAINING_ROWS`` rows are used. Without labels every text scores one half.
    """
    chosen = bounded_sample(labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id", TRAINING_ROWS)
    describe = per_batch(lambda texts: [[statistics(t) for t in texts]], "values array<double>", raw=True)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", describe("text")["values"].alias("values")).collect()
    rows.sort(key=lambda r: (r.values, r.quality))
    values = np.array([r.values for r in rows] or [[0.0] * STATISTICS])
    return BoostedTrees(values, np.array([r.quality for r in rows] or [0.5], float))


def quality_score(documents: DataFrame, model: BoostedTrees) -> Column:
    """The quality score of ``documents.text``; an empty or NULL text is scored like any other."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    score = per_batch(lambda texts: [sent.value.score(np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS))], "score double", raw=True)
    return score("text")["score"]


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    return documents.where(quality_score(documents, train_quality(documents, labels)) >= least)
