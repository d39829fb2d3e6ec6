"""Cut text into the pieces of a SentencePiece vocabulary, best segmentations first.

Every way to spell a text in pieces is a path through its lattice, scored by the sum
of the pieces' log-probabilities. A forward pass finds the best score of each prefix.
These scores are then exact heuristics for an A* search from the end backwards: the
paths it completes come out in the order of their scores, and it expands little else.

No piece reaches over the start of a word, so a text's lattice is a chain of small
ones. The forward pass runs over many words at once; it also tells how much each word
loses by its second choice. A text's n best segmentations can only differ in the n - 1
words that lose least, so the backward search visits those alone. Characters outside
the vocabulary are spelt in bytes, and decoding gives back exactly the text.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.texts import KeySet, per_batch

#: Words whose segmentations each Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
#: Characters of text, and of new words, that are worked on together.
TEXT_CHARS, WORD_CHARS = 1_000_000, 100_000
#: Longer words, and those with unknown characters, take their forward pass alone.
LONGEST_SHARED = 48
_SPACE = "▁"
#: More than the number of any character.
_CHARS = 0x110000
#: A run of spaces with the word after it, a line break, or spaces at the end.
_WORD = re.compile(r" *[^ \n]+|\n| +")


def model_path() -> str:
    """The vocabulary file that the environment's tokenizer folder holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces with their log-probabilities, and the n best segmentations of texts."""

    def __init__(self, path: str, n_best: int = 2) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.n_best = n_best
        self.spelling = [b""] * model.get_piece_size()
        self.byte_ids, scores = {}, {}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.spelling[i] = bytes([int(model.id_to_piece(i)[3:-1], 16)])
                self.byte_ids[self.spelling[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace(_SPACE, " ")
                self.spelling[i], scores[piece] = piece.encode(), (model.get_score(i), i)
        if all(s == int(s) for s, _ in scores.values()):
            # Vocabularies built by merging store ranks; by Zipf's law these stand for frequencies.
            scores = {piece: (float(-np.log(10 - s)), i) for piece, (s, i) in scores.items()}
        self.pieces = scores
        self.beginnings = {piece[:k] for piece in scores for k in range(1, len(piece) + 1)}
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.unknown = min(s for s, _ in scores.values()) - 10
        self._grow_trie()
        self.words: dict[str, tuple[float, bytes, float]] = {}

    def _grow_trie(self) -> None:
        """Steps (state and next character to state) and what piece each state completes."""
        state = {"": 0} | {part: i for i, part in enumerate(sorted(self.beginnings), 1)}
        steps = sorted((state[part[:-1]] * _CHARS + ord(part[-1]), i) for part, i in state.items() if part)
        self.steps = KeySet(np.array([k for k, _ in steps], np.uint64))
        self.next_state = np.array([i for _, i in steps])
        self.state_score, self.state_piece = np.full(len(state), -np.inf), np.zeros(len(state), np.int32)
        for piece, (score, piece_id) in self.pieces.items():
            self.state_score[state[piece]], self.state_piece[state[piece]] = score, piece_id
        self.longest = max(map(len, self.pieces))

    def _forward(self, words: list[str]) -> None:
        """Remember the best segmentation of each word and the loss of its second choice.

        ``words`` come longest first, so that those with a character at a given
        place stand at the front.
        """
        size = np.array([len(w) for w in words])
        first = np.cumsum(size) - size
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        score = np.full((self.longest + 1, len(codes)), -np.inf)
        piece = np.zeros((self.longest + 1, len(codes)), np.int32)
        at, state = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for k in range(1, self.longest + 1):
            inside = at + k <= len(codes)
            at, state = at[inside], state[inside]
            known, rank = self.steps.find(state.astype(np.uint64) * np.uint64(_CHARS) + codes[at + k - 1])
            at, state = at[known], self.next_state[rank]
            score[k, at], piece[k, at] = self.state_score[state], self.state_piece[state]
        best = np.full((size[0] + 1, len(words)), -np.inf)
        second, back = best.copy(), np.zeros(best.shape, np.int64)
        best[0] = 0
        for end in range(1, size[0] + 1):
            here = np.searchsorted(-size, -end, side="right")
            top, below, step = (x[end, :here] for x in (best, second, back))
            for k in range(1, min(end, self.longest) + 1):
                total = best[end - k, :here] + score[k, first[:here] + end - k]
                np.maximum(below, np.minimum(top, total), out=below)
                step[total > top] = k
                np.maximum(top, total, out=top)
        every = np.arange(len(words))
        place, loss, found, open_words = size.copy(), np.full(len(words), np.inf), [], every
        while len(open_words):
            end = place[open_words]
            step = back[end, open_words]
            loss[open_words] = np.minimum(loss[open_words], best[end, open_words] - second[end, open_words])
            place[open_words] = end - step
            found.append((open_words, piece[step, first[open_words] + end - step]))
            open_words = open_words[place[open_words] > 0]
        owner, ids = (np.concatenate([f[i] for f in reversed(found)]) for i in (0, 1))
        packed = ids[np.argsort(owner, kind="stable")].tobytes()
        ends, begin = np.cumsum(np.bincount(owner, minlength=len(words))) * 4, 0
        for word, total, end, lost in zip(words, best[size, every].tolist(), ends.tolist(), loss.tolist(), strict=True):
            self.words[word] = (total, packed[begin:end], lost)
            begin = end

    def _backward(self, word: str, n_best: int) -> tuple[list[float], list[bytes]]:
        """Scores and segmentations (ids as 32-bit integers) of one word, best first."""
        n = len(word)
        best, into = [0.0, *[-np.inf] * n], [[] for _ in range(n + 1)]
        for i in range(n):
            edges = []
            if word[i] not in self.pieces:
                ids = tuple(self.byte_ids[b] for b in word[i].encode())
                edges.append((i + 1, self.unknown * len(ids), ids))
            for end in range(i + 1, n + 1):
                piece = word[i:end]
                if piece not in self.beginnings:
                    break
                if piece in self.pieces:
                    edges.append((end, self.pieces[piece][0], (self.pieces[piece][1],)))
            for end, score, ids in edges:
                into[end].append((i, score, ids))
                best[end] = max(best[end], best[i] + score)
        scores, found = [], []
        # Each place is left at most n_best times, so ties cannot multiply.
        heap, visits, serial = [(-best[n], n, 0, 0.0, None)], [0] * (n + 1), count(1)
        while heap and len(found) < n_best:
            bound, at, _, after, path = heapq.heappop(heap)
            visits[at] += 1
            if at == 0:
                scores.append(-bound)
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append(np.array(ids, np.int32).tobytes())
                continue
            if visits[at] <= n_best:
                for start, score, ids in into[at]:
                    heapq.heappush(heap, (-(best[start] + score + after), start, next(serial), score + after, (ids, path)))
        return scores, found

    def _learn(self, words: set[str]) -> None:
        shared = []
        for word in words:
            if len(word) <= LONGEST_SHARED and self.characters.issuperset(word):
                shared.append(word)
            else:
                scores, found = self._backward(word, 2)
                self.words[word] = (scores[0], found[0], scores[0] - scores[1] if len(scores) > 1 else np.inf)
        shared.sort(key=len, reverse=True)
        begin = chars = 0
        for i, word in enumerate(shared, 1):
            chars += len(word)
            if chars >= WORD_CHARS or i == len(shared):
                self._forward(shared[begin:i])
                begin, chars = i, 0

    def segment(self, texts: list[str]) -> Iterator[tuple[list[float], list[np.ndarray]]]:
        """Scores and piece ids of each text's n best segmentations; none for an empty text."""
        begin = chars = 0
        for i, text in enumerate(texts, 1):
            chars += len(text)
            if chars >= TEXT_CHARS or i == len(texts):
                cut = [_WORD.findall(" " + t) if t else [] for t in texts[begin:i]]
                words = set(chain.from_iterable(cut))
                if len(self.words) > REMEMBERED_WORDS:
                    self.words.clear()
                self._learn(words - self.words.keys())
                yield from map(self._combine, cut)
                begin, chars = i, 0

    def _combine(self, words: list[str]) -> tuple[list[float], list[np.ndarray]]:
        if not words:
            return [], []
        scores, ids, losses = zip(*map(self.words.__getitem__, words), strict=True)
        total, found, sums = sum(scores), [np.frombuffer(b"".join(ids), np.int32)], []
        if self.n_best == 1:
            return [total], found
        places = [losses.index(min(losses))] if self.n_best == 2 else heapq.nsmallest(self.n_best - 1, range(len(words)), key=losses.__getitem__)
        options = [self._backward(words[i], self.n_best) for i in places]
        heap, seen = [(0.0, (0,) * len(places))], set()
        while heap and len(sums) < self.n_best:
            loss, choice = heapq.heappop(heap)
            sums.append(total - loss)
            if any(choice):
                changed = list(ids)
                for place, option, k in zip(places, options, choice, strict=True):
                    changed[place] = option[1][k]
                found.append(np.frombuffer(b"".join(changed), np.int32))
            for j, (values, _) in enumerate(options):
                following = (*choice[:j], choice[j] + 1, *choice[j + 1 :])
                if following[j] < len(values) and following not in seen:
                    seen.add(following)
                    heapq.heappush(heap, (loss + values[choice[j]] - values[following[j]], following))
        return sums, found

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell."""
        return spelt(self.spelling, ids)


def spelt(spelling: list[bytes], ids: np.ndarray) -> str:
    return b"".join(map(spelling.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode(documents: DataFrame, path: str, n_best: int = 2) -> DataFrame:
    """``doc_id``, ``pieces`` (ids of the best segmentation), ``others`` and ``scores``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. One row per
    row, repeats included. ``others`` holds the next best segmentations, ``scores``
    those of all, best first; equal scores may stand either way. A NULL or empty text
    has no pieces and no scores.
    """
    sent = documents.sparkSession.sparkContext.broadcast(Vocabulary(path, n_best))

    def cut(texts: list[str]) -> tuple:
        found = list(sent.value.segment(texts))
        return [f[1][0] if f[1] else [] for f in found], [f[1][1:] for f in found], [f[0] for f in found]

    cut_column = per_batch(cut, "pieces array<int>, others array<array<int>>, scores array<double>")
    return documents.select("doc_id", cut_column("text").alias("cut")).select("doc_id", "cut.*")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with a column ``text`` that its ``pieces`` spell; NULL pieces give NULL."""
    sent = encoded.sparkSession.sparkContext.broadcast(Vocabulary(path, 1).spelling)

    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pieces in batches:
            yield pa.array([spelt(sent.value, p.values.to_numpy()) if p.is_valid else None for p in pieces], pa.string())

    spell.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return encoded.withColumn("text", F.arrow_udf(spell, "string")("pieces"))
