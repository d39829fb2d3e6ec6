"""Format conversations as training windows of a bounded number of tokens.

Each turn is written as ``<s>role``, a line break, the text and ``</s>``. Inside roles and
texts, control strings of chat templates get a ``~`` behind their first character, so that
a reader can tell them from the template's own and take the ``~`` out again.

Running sums of the turns' tokens choose the windows: each takes as many whole turns as
fit, after the conversation's system turn and a limited number of tokens of the turns
before. These repeated turns give context only. A window's loss spans cover the texts of
its new assistant turns, so each assistant text is learnt once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens of a window, and of the earlier turns that it may repeat.
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 256
#: Characters of text that are tokenized, or sent on, together.
BATCH_CHARS = 1_000_000

_CONTROL = re.compile(r"([<\[])(~*/?(?:s>|INST\]|<SYS>>|</SYS>>))")
_ESCAPED = re.compile(r"([<\[])~(~*/?(?:s>|INST\]|<SYS>>|</SYS>>))")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text with its control strings made harmless."""
    return _CONTROL.sub(r"\1~\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The written turn, and where its text begins in it."""
    head = f"<s>{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n"
    return f"{head}{escape(text)}</s>\n", len(head)


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a window."""
    role = lambda written: unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], written))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(window)]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


class _Conversation:
    """The windows of one conversation, whose turns come in order."""

    def __init__(self, conv_id: int | None, tokens: int, history: int) -> None:
        self.conv_id, self.tokens, self.history = conv_id, tokens, history
        self.system: tuple | None = None
        self.turns: list[tuple[str, int, bool]] = []  # written turn, place of its text, whether it is learnt
        self.sums = [0]  # tokens of the first 0, 1, 2, ... turns held
        self.repeated = self.number = 0

    def add(self, role: str, written: str, begins: int, size: int) -> Iterator[tuple]:
        """Take the next turn in; a window that has no room for it is done."""
        if self.repeated < len(self.turns) and self._needed() + size > self.tokens:
            yield self.window()
            # The latest turns stay as history, as far as they and the new one fit.
            room = min(self.history, self.tokens - size - (self.system[2] if self.system else 0))
            gone = min(bisect_left(self.sums, self.sums[-1] - room), len(self.turns)) if room > 0 else len(self.turns)
            if self.number == 1 and self.system:
                gone = max(gone, 1)  # the system turn is repeated anyway
            self.turns, self.sums = self.turns[gone:], [s - self.sums[gone] for s in self.sums[gone:]]
            self.repeated = len(self.turns)
        if not self.turns and not self.number and role == "system" and size <= self.tokens // 2:
            self.system = (written, begins, size)
        self.turns.append((written, begins, role == "assistant"))
        self.sums.append(self.sums[-1] + size)

    def _needed(self) -> int:
        return self.sums[-1] + (self.system[2] if self.system and self.number else 0)

    def window(self) -> tuple:
        """The held turns as (conv_id, window, text, repeated turns, tokens, loss spans)."""
        tokens = self._needed()
        before = [(*self.system[:2], False)] if self.system and self.number else []
        at, spans, repeated = 0, [], len(before) + self.repeated
        for i, (written, begins, learnt) in enumerate(before + self.turns):
            end = at + len(written)
            if learnt and i >= repeated:
                spans.append({"start": at + begins, "end": end - len("</s>\n")})
            at = end
        self.number += 1
        text = "".join(written for written, *_ in before + self.turns)
        return self.conv_id, self.number - 1, text, repeated, tokens, spans


WINDOW = "conv_id long, window int, text string, repeated_turns int, tokens int, loss array<struct<start:int,end:int>>"
_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated_turns", pa.int32()), ("tokens", pa.int32()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def _slices(batch: pa.RecordBatch) -> Iterator[list[tuple]]:
    """The batch's rows, cut so that few hold much text."""
    rows, chars = [], 0
    for row in zip(*batch.columns, strict=True):
        rows.append(tuple(value.as_py() for value in row))
        chars += len(rows[-1][-1])
        if chars >= BATCH_CHARS:
            yield rows
            rows, chars = [], 0
    if rows:
        yield rows


def _windows(batches: Iterator[pa.RecordBatch], path: str, tokens: int, history: int) -> Iterator[pa.RecordBatch]:
    """From (conv_id, role, text) in order to windows, holding one at a time."""
    model, current, done, chars = _tokenizer(path), None, [], 0

    def sent() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), _ARROW, strict=True)], schema=_ARROW)

    for batch in batches:
        for rows in _slices(batch):
            written = [format_turn(role, text) for _, role, text in rows]
            sizes = map(len, model.encode([w for w, _ in written], num_threads=1))
            for (conv_id, role, _), (turn, begins), size in zip(rows, written, sizes, strict=True):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.window())
                    current = _Conversation(conv_id, tokens, history)
                done += current.add(role, turn, begins, size)
                chars += len(turn)
            if chars >= BATCH_CHARS and done:
                yield sent()
                done, chars = [], 0
    if current:
        done.append(current.window())
        yield sent()


def chat_windows(conversations: DataFrame, path: str, tokens: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``repeated_turns``, ``tokens`` and ``loss``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn`` (NULL first), equal ones by role and text;
    repeated rows are turns of their own. NULL roles and texts read as empty, and rows
    without a ``conv_id`` form one conversation. ``path`` is the SentencePiece vocabulary
    that counts tokens. ``loss`` holds the places in ``text`` to learn from. Turns are
    never cut: one larger than a window has a window of its own, with the system turn,
    and ``tokens`` tells. A system turn of over half a window isn't repeated. A conversation's windows stand together and in order. They pass
    through one task, which holds one window at a time however long the conversation is.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(partial(_windows, path=path, tokens=tokens, history=history), WINDOW)


READ_BACK = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in READ_BACK.split(", ")])
    current, rows = None, []
    for batch in batches:
        for conv_id, window, text, repeated, loss in zip(*(batch.column(c) for c in ("conv_id", "window", "text", "repeated_turns", "loss")), strict=True):
            if window.as_py() == 0:
                if current:
                    rows.append(current)
                current = [conv_id.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            text = text.as_py()
            for role, said in read_turns(text)[repeated.as_py() :]:
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode())
            for span in loss.as_py():
                learnt = unescape(text[span["start"] : span["end"]])
                current[3] += len(learnt)
                current[4].update(learnt.encode())
            current[5] += len(text)
        if rows:
            yield _digested(rows, schema)
            rows = []
    if current:
        yield _digested([current], schema)


def _digested(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    values = [[v if v is None or isinstance(v, int) else v.hexdigest() for v in column] for column in zip(*rows, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def read_back(windows: DataFrame) -> DataFrame:
    """What a reader recovers of each conversation from its windows, as counts and digests.

    ``windows`` come straight from :func:`chat_windows`, which leaves each conversation's
    windows together; no text is shuffled again. ``turns_sha256`` covers role, line break,
    text and line break of each turn, ``loss_sha256`` the texts to learn from.
    """
    return windows.mapInArrow(_read_back, READ_BACK)
