"""Find stretches of a text that repeat one block of words over and over.

Every earlier occurrence of a word lies on a diagonal, named by its lag. Where words keep
matching along a diagonal, its match length grows; a diagonal that ends after enough
matches is a run whose period is the lag. The words are visited in order, and a run is
known as soon as its diagonal is.

The diagonals are kept sparse. A run matches its own copy for at least two periods, so
whole phrases recur on its diagonal, and one look at any of them finds it. A word whose
number is divisible by 2**k, and by no higher power, therefore looks back less than
2**(k+1) words: each diagonal is still looked at, and a text of n words costs at most
n log n looks, however often its words recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from parley.llm.texts import mixed, run_digests

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the phrases that are looked up; short enough to recur in every run.
PHRASE_WORDS = 8

#: Start, length and period.
Run = tuple[int, int, int]
#: Start, end and period.
Place = tuple[int, int, int]


def _matches(left: np.ndarray, right: np.ndarray) -> int:
    """How many elements agree before the first that differs."""
    size, done, most = 64, 0, min(len(left), len(right))
    while done < most:
        differ = left[done : done + size][: most - done] != right[done : done + size][: most - done]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, size * 4
    return most


def _hopeless(here: Place | None, there: Place | None, i: int, lag: int) -> bool:
    """Whether the runs around word ``i`` and the word ``lag`` before it rule out a run of period ``lag``.

    Within one run, a multiple of its period is no smallest period. Between two runs of
    one period, a match ends where either run does, unless both end there.
    """
    if not (here and there and here[2] == there[2] < lag):
        return False
    (start, end, period), (first, last) = here, there[:2]
    if here == there:
        return lag % period == 0 and end - start >= lag + period
    if end - last == lag or start - first == lag:
        return False
    left, right = max(start, first + lag), min(end, last + lag)
    return left + period <= i <= right - period and right - left < 2 * lag


def find_runs(words: list) -> list[Run]:
    """(start, length, smallest period) of every run that no neighbouring word extends, by start and period."""
    n = len(words)
    if n < LEAST_WORDS:
        return []
    known: dict = {}
    codes = np.fromiter(map(known.setdefault, words, count(1)), np.uint64, n)
    phrases = run_digests(mixed(codes), PHRASE_WORDS)
    order = np.argsort(phrases, kind="stable")
    again = phrases[order[1:]] == phrases[order[:-1]]
    earlier = np.full(len(phrases), -1)
    earlier[order[1:][again]] = order[:-1][again]
    at = np.arange(len(phrases))
    reach = 2 * (at & -at)
    looks = np.flatnonzero((earlier >= 0) & (at - earlier < reach))

    found: dict[tuple[int, int], int] = {}
    ends: dict[int, int] = {}  # where the match on each diagonal ends
    around: list[Place | None] = [None] * n  # the run of least period found so far around each word
    for i, far in zip(looks.tolist(), reach[looks].tolist(), strict=True):
        j = int(earlier[i])
        while j >= 0 and i - j < far:
            lag = i - j
            if ends.get(lag, 0) <= i and not _hopeless(around[i], around[j], i, lag):
                ends[lag] = i + _matches(codes[i:], codes[j:])
                begin = j - _matches(codes[:j][::-1], codes[:i][::-1])
                if ends[lag] - begin >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    place = (begin, ends[lag])
                    period = found[place] = min(lag, found.get(place, lag))
                    run = (*place, period)
                    around[begin : ends[lag]] = [a if a and a[2] <= period else run for a in around[begin : ends[lag]]]
            j = int(earlier[j])
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_repeats(words: list, runs: list[Run]) -> list:
    """The words that stay when each run keeps its first period only."""
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [word for word, g in zip(words, np.cumsum(gone).tolist(), strict=False) if not g]


def _collapsed(text: bytes) -> tuple[list[Run], Run | None, bytes]:
    words = text.split()
    runs = find_runs(words)
    strongest = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    return runs, strongest, b" ".join(without_repeats(words, runs) if runs else words)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs``, ``strongest`` and ``collapsed`` of each document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs
    of anything but ASCII white space. ``runs`` lists start (a word's number from 0),
    length and period; ``strongest`` is the run with the most periods, the first of
    equal ones, NULL where there is none; ``collapsed`` is the text, its words joined by
    one space, with one period left of each run. One row per row, repeats included; NULL
    and empty texts have no runs and an empty ``collapsed``.
    """
    schema = T.StructType([documents.select("doc_id").schema[0], *T.StructType.fromDDL(_FOUND)])
    return documents.select("doc_id", "text").mapInArrow(_found, schema)


_FOUND = "runs array<struct<start:int,length:int,period:int>>, strongest struct<start:int,length:int,period:int>, collapsed string"
_RUN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])
#: Rows whose results are sent on together.
_ROWS = 500


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    named = lambda run: run and dict(zip(("start", "length", "period"), run, strict=True))
    for batch in batches:
        for begin in range(0, batch.num_rows, _ROWS):
            part = batch.slice(begin, _ROWS)
            found = [_collapsed(text.as_py() or b"") for text in part.column(1).cast(pa.binary())]
            runs, strongest, collapsed = zip(*found, strict=True)
            columns = [
                part.column(0), pa.array([[named(run) for run in r] for r in runs], pa.list_(_RUN)),
                pa.array(map(named, strongest), _RUN), pa.array(collapsed, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "strongest", "collapsed"])
