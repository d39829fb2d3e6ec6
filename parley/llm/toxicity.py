"""Score how toxic a text is with a convolutional network over its words.

Each word is hashed to a vector, as are its first four and six bytes, so that words are
known by their stems. Before training, the vectors start from how much more often toxic
documents hold them. Filters over one, two and three words keep
their greatest response anywhere in the whole text, so a single insult counts in a text
of any length. Words mean different things in different languages, and so do scores:
part of the labelled rows is kept back to find the threshold that suits each language,
and scores are stretched so that this threshold becomes 0.7 everywhere. The language
comes from the text's own letters, never from a column.

All labelled documents are learnt from. They stay in parts of some thousands where Spark
read them. In each pass, every part trains a copy of the network; the copies are then
averaged, each weight by how much a part had to say about it, so that a rare insult
counts as it does in the part that holds it.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from parley.llm.convolution import Convolution
from parley.llm.texts import alphanumeric_words, checkpointed, per_batch, word_hashes

BUCKETS = 1 << 16
STEMS = (4, 6)
WIDTHS, FILTERS = (1, 2, 3), 8
#: Labelled documents that train one copy of the network, at least if there are as many.
PART_ROWS, PASSES = 7_000, 4
#: Up to so many labels go whole to every executor, which spares the texts a shuffle.
SENT_LABELS = 10_000_000
THRESHOLD = 0.7
#: Thresholds that are tried for each language.
STEPS = np.linspace(0.2, 0.8, 61)
#: Words that pass through the network together.
TOGETHER = 60_000
#: Longer texts are looked at in pieces; what counts is the greatest response in any.
PIECE_BYTES = 250_000


def pieces(text: bytes) -> list[bytes]:
    """The text in pieces of bounded size that overlap by the words of the widest filter but one."""
    out, begin = [], 0
    while len(text) - begin > PIECE_BYTES:
        end = text.rfind(b" ", begin + PIECE_BYTES // 2, begin + PIECE_BYTES)
        end = begin + PIECE_BYTES if end < 0 else end
        out.append(text[begin:end])
        back = end
        for _ in range(max(WIDTHS) - 1):
            back = max(text.rfind(b" ", begin + PIECE_BYTES // 4, back), 0) or end
        begin = back
    return [*out, text[begin:]]


def word_buckets(text: bytes) -> np.ndarray:
    """For each word, the buckets of the word and of its stems."""
    words = alphanumeric_words(text)
    parts = [word_hashes(words), *(word_hashes([w[:n] for w in words]) + np.uint64(n) for n in STEMS)]
    return (np.stack(parts, axis=1) % np.uint64(BUCKETS - 1)).astype(np.int32) + 1


def leaning(toxic: np.ndarray, other: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How many more toxic documents hold each bucket than chance explains, in deviations.

    ``toxic`` and ``other`` count the documents with each bucket, ``labels`` all other and
    all toxic ones. Two documents are taken off, so that no document speaks for itself.
    """
    expected = other * labels[1] / max(labels[0], 1)
    return (np.maximum(toxic - 2, 0) - expected) / np.sqrt(toxic + other + 1)


def letters(text: bytes) -> np.ndarray:
    """The share of each byte in the text, which tells languages apart."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).astype(np.float64)
    counts[:65] = 0
    return np.sqrt(counts / max(counts.sum(), 1))


class Part:
    """Labelled documents that train together; every fifth is kept back to find thresholds."""

    def __init__(self, rows: Iterable[Row]) -> None:
        rows = sorted(rows, key=lambda r: (r.doc_id, r.words))
        self.words = [np.frombuffer(r.words, np.uint16).astype(np.int32).reshape(-1, 1 + len(STEMS)) for r in rows]
        self.labels = np.array([r.toxic for r in rows], np.int64)
        self.languages = [r.lang for r in rows]
        self.shares = np.array([np.frombuffer(r.letters, np.float32) for r in rows])
        self.kept_back = np.arange(len(rows)) % 5 == 4

    def learnt(self) -> tuple[list[np.ndarray], np.ndarray]:
        return [self.words[i] for i in np.flatnonzero(~self.kept_back)], self.labels[~self.kept_back]


def _over_parts(rows: RDD, work: Callable[[Part], list], combine: Callable[[list, list], list]) -> list:
    """What ``work`` finds in each part, combined on the executors."""

    def one(part: Iterable[Row]) -> Iterable[list]:
        found = Part(part)
        return [work(found)] if found.words else []

    return rows.mapPartitions(one).treeReduce(combine)


def _sums(one: list, other: list) -> list:
    return [a + b for a, b in zip(one, other, strict=True)]


def _document_counts(part: Part) -> list[np.ndarray]:
    """Toxic and other documents with each bucket, and of all documents learnt from."""
    counts = np.zeros((2, BUCKETS), np.int32)
    words, labels = part.learnt()
    for text, label in zip(words, labels.tolist(), strict=True):
        counts[label, np.unique(text)] += 1
    return [counts[1], counts[0], np.bincount(labels, minlength=2)]


def _language_shares(part: Part) -> list[dict]:
    found: dict[str, np.ndarray] = {}
    for name, shares in zip(part.languages, part.shares, strict=True):
        if name is not None:
            found[name] = found.get(name, 0) + np.append(shares.astype(np.float64), 1)
    return [found]


def _joint_shares(one: list[dict], other: list[dict]) -> list[dict]:
    return [{name: one[0].get(name, 0) + other[0].get(name, 0) for name in one[0].keys() | other[0].keys()}]


def _trained_copy(part: Part, sent, done: int) -> list:
    """One more pass: how much each weight learnt, the weights, and 1 for the part."""
    network, past = copy.deepcopy(sent.value)
    before = [p.copy() for p in past]
    network.train(*part.learnt(), 1, past=past, done=done)
    return [[p - b for p, b in zip(past, before, strict=True)], network.weights(), 1]


def _average(one: list, other: list) -> list:
    learnt = [a + b for a, b in zip(one[0], other[0], strict=True)]
    shares = [b / np.maximum(total, np.float32(1e-30)) for b, total in zip(other[0], learnt, strict=True)]
    return [learnt, [a + (b - a) * share for a, b, share in zip(one[1], other[1], shares, strict=True)], one[2] + other[2]]


class ToxicityModel:
    """A trained network, a letter profile of each language and its threshold."""

    def __init__(self, rows: RDD | None) -> None:
        """Learn from ``rows``, whose partitions are the parts; None leaves the model untrained."""
        self.network = Convolution(BUCKETS, 2, WIDTHS, FILTERS)
        self.profiles, self.thresholds = np.zeros((1, 256)), np.array([0.5])
        if rows is None:
            return
        toxic, other, labels = _over_parts(rows, _document_counts, _sums)
        self.network.vectors[1:, 0] += np.clip(leaning(toxic, other, labels), -3, 3)[1:]
        past = [np.full_like(w, 1e-3) for w in self.network.weights()]
        for done in range(PASSES):
            sent = rows.context.broadcast((self.network, past))
            learnt, weights, parts = _over_parts(rows, partial(_trained_copy, sent=sent, done=done), _average)
            past = [p + n / np.float32(parts) for p, n in zip(past, learnt, strict=True)]
            for weight, value in zip(self.network.weights(), weights, strict=True):
                weight[...] = value
            sent.unpersist()
        (shares,) = _over_parts(rows, _language_shares, _joint_shares)
        if shares:
            self.profiles = np.array([total[:-1] / total[-1] for _, total in sorted(shares.items())])
        sent = rows.context.broadcast(self)
        (wrong,) = _over_parts(rows, lambda part: [sent.value.mistakes(part)], _sums)
        # The middle of the thresholds with the fewest mistakes.
        self.thresholds = np.array([np.median(STEPS[w == w.min()]) for w in wrong])

    def mistakes(self, part: Part) -> np.ndarray:
        """How many kept back documents of each language each threshold gets wrong."""
        chance, spoken = self._chances(part.words), self._languages(part.shares)
        wrong = (chance[:, None] >= STEPS) != part.labels[:, None]
        return np.array([wrong[part.kept_back & (spoken == k)].sum(axis=0) for k in range(len(self.profiles))])

    def _chances(self, words: Iterable[np.ndarray], begins: list[int] | None = None) -> np.ndarray:
        """The chance of each text, or of each that has its first piece at one of ``begins``."""
        out, held, total = [], [], 0
        for piece in words:
            held.append(piece)
            total += len(piece)
            if total >= TOGETHER:
                out.append(self.network.greatest(held))
                held, total = [], 0
        if held:
            out.append(self.network.greatest(held))
        if not out:
            return np.empty(0)
        greatest = np.concatenate(out)
        return self.network.chances(greatest if begins is None else np.maximum.reduceat(greatest, begins, axis=0))[:, 1]

    def _languages(self, shares: np.ndarray) -> np.ndarray:
        return (shares @ self.profiles.T).argmax(axis=1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """From 0 to 1; the threshold of the text's language lies at ``THRESHOLD``."""
        parts = [pieces(t) for t in texts]
        begins = np.cumsum([0, *map(len, parts)])[:-1].tolist()
        chance = self._chances((word_buckets(piece) for part in parts for piece in part), begins)
        limit = self.thresholds[self._languages(np.array([letters(t) for t in texts]).reshape(-1, 256))]
        above = THRESHOLD + (1 - THRESHOLD) * (chance - limit) / (1 - limit)
        return np.clip(np.where(chance >= limit, above, THRESHOLD * chance / limit), 0, 1)


def _prepared(texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    return [word_buckets(t).astype(np.uint16).tobytes() for t in texts], [letters(t).astype(np.float32).tobytes() for t in texts]


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents given.

    ``documents`` has ``doc_id``, ``text`` and ``lang`` (used for the thresholds only),
    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with NULLs teach nothing, and of
    several labels 1 counts).
    """
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = known.count()
    rows = documents.select("doc_id", "text", "lang").join(F.broadcast(known) if count <= SENT_LABELS else known, "doc_id")
    prepared = per_batch(_prepared, "words binary, letters binary", raw=True)("text").alias("known")
    rows = rows.select("doc_id", "lang", "toxic", prepared).select("doc_id", "lang", "toxic", "known.*")
    # Small partitions are read together, so that each part has enough to learn from.
    rows = checkpointed(rows.coalesce(max(1, count // PART_ROWS)))
    return ToxicityModel(None if rows.isEmpty() else rows.rdd)


def toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    """The toxicity of ``documents.text``; an empty or NULL text is scored like any other."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return per_batch(lambda texts: [sent.value.score(texts)], "score double", raw=True)("text")["score"]
