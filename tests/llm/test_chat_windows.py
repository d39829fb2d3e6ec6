"""Windows of conversations: exact round trips, budgets and masks. All chat turns are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parley.llm.chat_windows import chat_windows, format_turn, read_back, read_turns, unescape

PARTS = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<", "[", "~", "/s>", "s>", "\n", "\\", "n", "<<SYS>>", "[~INST]", "ok", "é"]), max_size=8)
TEXTS = PARTS.map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=4))
def test_turns_read_back_exactly(turns):
    written = [format_turn(role, text) for role, text in turns]
    assert read_turns("".join(turn for turn, _ in written)) == turns
    assert [unescape(turn[at : -len("</s>\n")]) for turn, at in written] == [text for _, text in turns]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _made() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(5)
    said = lambda sizes=(0, 3, 20, 60): " ".join(rng.choice(["ok", "</s>", "[INST]", "refund", "é"]) for _ in range(rng.choice(sizes)))
    made = {}
    for conv_id in range(40):
        system = [("system", said((0, 9)))] if rng.random() < 0.5 else []
        made[conv_id] = system + [(rng.choice(["user", "assistant"]), said()) for _ in range(rng.choice([1, 2, 30]))]
    return made


def test_windows_keep_budget_and_learn_each_answer_once(spark, model):
    made = _made()
    rows = [(c, i, role or None, text or None, 1) for c, said in made.items() for i, (role, text) in enumerate(said)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window int").repartition(4)
    windows = chat_windows(frame, model, tokens=300, history=60)
    by_conv: dict[int, list] = {}
    for row in sorted(windows.collect(), key=lambda r: (r.conv_id, r.window)):
        by_conv.setdefault(row.conv_id, []).append(row)
    assert max(map(len, by_conv.values())) > 3
    for conv_id, turns in made.items():
        new, learnt, seen = [], [], 0
        for number, row in enumerate(by_conv[conv_id]):
            read = read_turns(row.text)
            assert row.window == number and (row.tokens <= 300 or len(read) - row.repeated_turns == 1)
            if number and turns[0][0] == "system":
                assert read[0] == turns[0]
            repeated = read[: row.repeated_turns]
            history = repeated[1:] if repeated and turns[0][0] == "system" else repeated
            assert history == turns[seen - len(history) : seen]
            new += read[row.repeated_turns :]
            seen = len(new)
            learnt += [unescape(row.text[s.start : s.end]) for s in row.loss]
        assert new == turns
        assert learnt == [text for role, text in turns if role == "assistant"]
    for row in read_back(windows).collect():
        turns = made[row.conv_id]
        answers = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row.n_turns == len(turns) and row.loss_chars == len(answers)
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()
        assert row.formatted_chars == sum(len(w.text) for w in by_conv[row.conv_id])


def test_odd_rows(spark, model):
    rows = [(None, None, None, None), (1, None, "assistant", "b"), (1, None, "assistant", "b"), (1, 0, "user", "x" * 100_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in read_back(chat_windows(frame, model)).collect()}
    assert (found[None].n_turns, found[1].n_turns, found[1].loss_chars) == (1, 3, 2)
    assert read_back(chat_windows(frame.limit(0), model)).count() == 0
