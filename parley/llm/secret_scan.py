"""Find secrets in text: credential assignments, access keys, long hex strings and
values that would be hard to guess.

The first three kinds follow fixed patterns. The fourth looks at the value next to a
credential word (``pwd:``, ``passphrase =`` and the like) and works out how many
guesses an attacker needs: dynamic programming cuts the value into words of the corpus,
dates, repeats, keyboard walks and characters to try by brute force, at the least
total cost. Cheap values, such as ``changeme`` or ``qwerty123``, are placeholders
rather than secrets and are left alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log10

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.texts import alphanumeric_words, ascii_lower, checkpointed, listed, per_text

KINDS = ("assign", "access", "hex", "guess")
#: Powers of ten of guesses from which a value counts as a secret.
LEAST_LOG_GUESSES = 8.0
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_MORE_WORDS = ("pwd", "passphrase", "passcode", "credential", "credentials", "private_key", "access_key", "auth_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_VALUE = re.compile(r"""["']?\x20*[:=]\x20*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""")

#: Words that guessers try first, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "changeme", "secret", "letmein", "login", "master", "hello", "example",
    "test", "user", "pass", "root", "guest", "default", "dragon", "monkey", "football", "baseball",
    "sunshine", "princess", "shadow", "summer", "winter", "spring", "autumn", "love", "money", "access",
    "token", "none", "null", "true", "false", "your", "here", "placeholder", "redacted", "xxxx",
)
#: Words learnt from the documents, at most, and in how many documents each must stand.
KNOWN_WORDS, LEAST_DOCUMENTS = 50_000, 3
WORD_SIZES = range(3, 21)
#: Distinct words that a task counts before it sends them on.
COUNTED_TOGETHER = 500_000
_PLAIN_LETTERS = str.maketrans("@4301$5", "aaeolss")
#: Rows of a keyboard, digits and the alphabet, along which keys are typed in order.
_WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_NEXT_KEY = {a + b for walk in _WALKS for row in (walk, walk[::-1]) for a, b in zip(row, row[1:], strict=False)}
_DIGIT = re.compile(rb"[0-9]")
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?", re.ASCII)


class Dictionary:
    """Words by how soon a guesser tries them: the common ones first, then ``words`` in order."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        self.words = ahocorasick.Automaton()
        for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words])):
            self.words.add_word(word, (len(word), log10(rank + 2)))
        self.words.make_automaton()

    def spans(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and cost of every word in ``text``."""
        for last, (size, cost) in self.words.iter(text):
            yield last + 1 - size, last + 1, cost


@lru_cache(maxsize=1)
def common_words() -> Dictionary:
    return Dictionary()


def _repeats(value: str) -> list[tuple[int, int]]:
    """For each place, how long the shortest unit is that repeats from there on, and where it ends; 0 if none."""
    n = len(value)
    found = [(0, 0)] * n
    for unit in (4, 3, 2, 1):
        same = 0
        for i in range(n - unit - 1, -1, -1):
            same = same + 1 if value[i] == value[i + unit] else 0
            if same >= unit and same + unit > 2:
                found[i] = (unit, i + unit + same // unit * unit)
    return found


def log_guesses(value: str, dictionary: Dictionary | None = None) -> float:
    """The power of ten of guesses for ``value`` in its cheapest segmentation; 0 if empty."""
    lower = ascii_lower(value)
    spelt, n = lower.translate(_PLAIN_LETTERS), len(value)
    words: dict[int, list[tuple[int, float]]] = {}
    for text, extra in ((lower, 0.0), *([(spelt, log10(2))] if spelt != lower else [])):
        for start, end, cost in (dictionary or common_words()).spans(text):
            words.setdefault(start, []).append((end, cost + extra + (value[start:end] != text[start:end]) * log10(2)))
    best = [0.0, *[float("inf")] * n]
    walk_end, repeats = 0, _repeats(value)
    for i in range(n):
        spans = [(i + 1, 1.0), *words.get(i, ())]  # one character by brute force, or a word
        if date := _DATE.match(value, i):
            spans.append((date.end(), 4.6 if date.end() - i > 5 else 2.1))
        unit, end = repeats[i]
        if unit:
            spans.append((end, unit + log10((end - i) / unit)))
        if walk_end <= i:
            walk_end = i + 1
            while walk_end < n and lower[walk_end - 1 : walk_end + 1] in _NEXT_KEY:
                walk_end += 1
        if walk_end - i > 2:
            spans.append((walk_end, log10(60 * (walk_end - i))))
        for end, cost in spans:
            best[end] = min(best[end], best[i] + cost)
    return best[n]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def sent() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            counts.update({w for w in alphanumeric_words(text.as_py() or b"") if len(w) in WORD_SIZES and not _DIGIT.search(w)})
            if len(counts) > COUNTED_TOGETHER:
                yield sent()
                counts.clear()
    yield sent()


def learn_words(documents: DataFrame) -> Dictionary:
    """The words that stand in most documents, which a guesser would try; at most ``KNOWN_WORDS``.

    Words with digits, and those of fewer than three documents, are left out: they may be
    secrets themselves.
    """
    counts = documents.select("text").mapInArrow(_document_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts.where(F.col("n") >= LEAST_DOCUMENTS))
    # The numbers of words by size class tell which classes to take, so only those words reach the driver.
    size = F.floor(16 * F.log2("n"))
    least, words = None, 0
    for row in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True):
        words += row.words
        if words > KNOWN_WORDS:
            break
        least = row["size"]
    common = counts.where(size >= least).collect() if least is not None else []
    return Dictionary(row.word for row in sorted(common, key=lambda r: (-r.n, r.word)))


@lru_cache(maxsize=1)
def _cues() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for word in (*_ASSIGN_WORDS, *_MORE_WORDS, "akia"):
        cues.add_word(word, word)
    cues.make_automaton()
    return cues


def find_secrets(text: str, dictionary: Dictionary | None = None) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by start and then kind."""
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    past = {"assign": 0, "access": 0}
    cues = sorted((end + 1 - len(cue), end + 1, cue) for end, cue in _cues().iter(ascii_lower(text)))
    for start, end, cue in cues:
        if cue == "akia":
            if start >= past["access"] and (key := _ACCESS.match(text, start)):
                past["access"] = key.end()
                if key.end() - start >= 20:
                    spans.append(("access", start, key.end()))
            continue
        if cue in _ASSIGN_WORDS and start >= past["assign"] and (found := _ASSIGN.match(text, start)):
            past["assign"] = found.end()
            if len(found[2]) >= 6:
                spans.append(("assign", start, found.end()))
        value = _VALUE.match(text, end)
        if value and log_guesses(value[value.lastindex], dictionary) >= LEAST_LOG_GUESSES:
            spans.append(("guess", *value.span(value.lastindex)))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str, dictionary: Dictionary | None = None) -> str:
    """The text with every secret, or run of overlapping ones, replaced by ``MASK``."""
    out, done = [], 0
    for _, start, end in find_secrets(text, dictionary):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of spans of each fixed kind, ``base_spans`` and ``spans``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. One row per
    row, repeats included; a NULL or empty text has no spans. ``base_spans`` lists the
    three fixed kinds, ``spans`` also the values that are hard to guess, both as
    ``kind:start:end`` by start, then kind.
    """

    known = documents.sparkSession.sparkContext.broadcast(learn_words(documents))

    def scan(text: str) -> tuple:
        spans = find_secrets(text, known.value)
        base = [s for s in spans if s[0] != "guess"]
        kinds = [s[0] for s in base]
        return (*(kinds.count(k) for k in KINDS[:3]), listed(base), listed(spans))

    found = per_text(scan, "n_assign long, n_access long, n_hex long, base_spans string, spans string")
    return documents.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """All rows and columns, with secrets masked in ``text`` and ``n_chars`` (if any) renewed.

    A NULL text stays NULL.
    """
    known = documents.sparkSession.sparkContext.broadcast(learn_words(documents))
    mask = per_text(lambda text: (masked(text, known.value),), "text string")
    clean = documents.withColumn("text", F.when(F.col("text").isNotNull(), mask("text")["text"]))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else clean
