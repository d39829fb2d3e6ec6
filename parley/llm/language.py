"""Tell the language of a text with a convolutional network over its bytes.

The network sees windows of 256 bytes: filters of two, three and four bytes keep their
greatest response in the window, and a softmax layer names the language. A text is cut
into windows from start to end; its language is the one with the greatest mean
log-chance over all of them, each weighted by its length.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from parley.llm.convolution import Convolution
from parley.llm.learning import bounded_sample
from parley.llm.texts import per_batch

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 8
#: Labelled documents learnt from, at most, and windows taken from each, spread over it.
TRAINING_ROWS, TRAINING_WINDOWS, PASSES = 5_000, 3, 4
#: Windows that pass through the network together.
TOGETHER = 512
UNKNOWN = "und"
#: Letters, and some signs that count as parts of words, such as one half.
_LETTER = re.compile(r"[^\W\d_]")


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def _windows(text: bytes) -> list[np.ndarray]:
    """The text's bytes, counted from 1, in windows; the last may be shorter."""
    values = np.frombuffer(text, np.uint8).astype(np.int64) + 1
    return [values[i : i + WINDOW] for i in range(0, len(values), WINDOW)]


class LanguageModel:
    """Names one of the languages that it has learnt."""

    def __init__(self, texts: list[str], languages: list[str]) -> None:
        self.names = sorted(set(languages)) or [UNKNOWN]
        self.network = Convolution(257, len(self.names), WIDTHS, FILTERS)
        windows, labels = [], []
        for text, language in zip(texts, languages, strict=True):
            own = _windows(text.encode())
            for i in sorted({len(own) * k // TRAINING_WINDOWS for k in range(TRAINING_WINDOWS)}) if own else []:
                windows.append(own[i])
                labels.append(self.names.index(language))
        if windows:
            self.network.train(windows, np.array(labels), PASSES, batch_tokens=10_000)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and its mean chance; ``und`` and 0 without any letter."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        total = np.zeros((len(texts), len(self.names)))
        owners, windows = [], []

        def add() -> None:
            chances = np.log(self.network.predict(*self.network.padded(windows)) + 1e-9)
            np.add.at(total, owners, chances * np.array([len(w) for w in windows])[:, None])
            owners.clear()
            windows.clear()

        spoken = [i for i, text in enumerate(texts) if _has_letter(text)]
        for i in spoken:
            for window in _windows(texts[i].encode()):
                owners.append(i)
                windows.append(window)
                if len(windows) == TOGETHER:
                    add()
        if windows:
            add()
        for i in spoken:
            mean = np.exp(total[i] / len(texts[i].encode()))
            best = int(mean.argmax())
            names[i], scores[i] = self.names[best], float(min(1.0, mean[best] / mean.sum()))
        return names, scores


def train_language(documents: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the documents given; rows with NULLs teach nothing."""
    rows = bounded_sample(documents.select("doc_id", "text", "lang").dropna(), "doc_id", TRAINING_ROWS).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return LanguageModel(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row, repeats included.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A text that is
    NULL or has no letter gives ``und`` with score 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    named = per_batch(lambda texts: sent.value.predict(texts), "lang_pred string, score double")
    return documents.select("doc_id", named("text").alias("named")).select("doc_id", "named.*")
