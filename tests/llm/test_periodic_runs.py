"""Periodic runs against a search along every lag."""

from __future__ import annotations

import random
import time

from parley.llm.periodic_runs import collapse_runs, find_runs


def every_lag(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for lag in range(1, len(words) // 3 + 1):
        i = lag
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            if i - begin + lag >= max(24, 3 * lag):
                found.setdefault((begin - lag, i), lag)
            i += 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def test_runs_equal_a_search_along_every_lag():
    rng, with_runs = random.Random(3), 0
    for _ in range(1500):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            block = [rng.choice(rng.choice(["ab", "abcdefgh"])) for _ in range(rng.randint(1, rng.choice([3, 10, 30])))]
            words += (block * 80)[: rng.randint(1, 80)]
            words *= rng.choice([1, 1, 1, 2, 3])
        words = words[:400]
        expected = every_lag(words)
        assert find_runs(words) == expected
        with_runs += bool(expected)
    assert with_runs > 500


def test_long_repetitive_texts_end_soon():
    begin = time.monotonic()
    assert find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert len(find_runs((["a"] * 1000 + ["b", "c"]) * 100)) == 101
    assert time.monotonic() - begin < 30


def test_frames_with_odd_rows(spark):
    line = "one two three "
    rows = [(1, None, "x"), (2, "", "x"), (3, line * 9 + "end", "x"), (3, line * 9 + "end", "x"), (None, "a\tb c \n", "x"), (4, "w " * 24 + "x " * 48, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest)) for r in collapse_runs(docs).collect()), key=str)
    repeated = (3, "one two three end", [(0, 27, 3)], (0, 27, 3))
    assert found == [(0, "a b c", [], None), (1, "", [], None), (2, "", [], None), repeated, repeated, (4, "w x", [(0, 24, 1), (24, 48, 1)], (24, 48, 1))]
    assert collapse_runs(docs.limit(0)).count() == 0
