"""Fingerprint documents by closed syncmers.

A run of 24 bytes is a closed syncmer if, of the 8-byte runs inside it, the one with
the least hash is its first or last. That depends on the run alone and not on what
stands around it, so an edit leaves all syncmers outside it as they were. A fingerprint
keeps the quarter of the syncmers with hashes below a fixed bound, or the 64 with the
least hashes if that is more, and where they start. Two texts are alike as far as their
syncmers agree and follow each other in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.texts import mixed, sliding

LONG, SHORT = 24, 8
#: Anchors that a fingerprint has at least, if its text has as many.
ANCHORS = 64
#: Syncmers with hashes below this, a quarter of them, are anchors in texts of any length.
ALWAYS_BELOW = 1 << 46
#: Rows sampled for each range that documents are dealt into.
SAMPLED_PER_RANGE = 100
_LAST_TURN = (1 << 63) - 1

Anchors = tuple[np.ndarray, np.ndarray]


def _closed(text: bytes) -> Anchors:
    """Hashes and places of all closed syncmers; texts of up to 38 bytes can have none."""
    short = mixed(np.ndarray(len(text) - SHORT + 1, "<u8", text, strides=(1,)).copy())
    inside = LONG - SHORT
    least = sliding(short, inside + 1)
    at = np.flatnonzero((least == short[:-inside]) | (least == short[inside:]))
    return mixed(short[at] + mixed(short[at + SHORT] + mixed(short[at + inside]))) >> np.uint64(16), at


def syncmers(text: bytes) -> Anchors:
    """Hashes (48 bits, ascending) and places of the text's anchors; a text without syncmers is one anchor."""
    hashes, at = _closed(text) if len(text) >= LONG else (np.empty(0, np.uint64), np.empty(0, np.int64))
    if not len(at):
        whole = [xxhash.xxh3_64_intdigest(text) >> 16] if text else []
        return np.array(whole, np.uint64), np.zeros(len(whole), np.int64)
    always = np.flatnonzero(hashes < ALWAYS_BELOW)
    values, first = np.unique(hashes[always], return_index=True)
    if len(values) >= ANCHORS:
        return values, at[always[first]]
    values, first = np.unique(hashes, return_index=True)
    return values[:ANCHORS], at[first[:ANCHORS]]


def written(anchors: Anchors) -> str:
    """The fingerprint as text: hexadecimal hash and place of each anchor."""
    return ",".join(f"{h:012x}@{at:x}" for h, at in zip(anchors[0].tolist(), anchors[1].tolist(), strict=True))


def read(fingerprint: str) -> Anchors:
    parts = [p.split("@") for p in fingerprint.split(",")] if fingerprint else []
    return np.array([int(h, 16) for h, _ in parts], np.uint64), np.array([int(at, 16) for _, at in parts], np.int64)


def _complete_up_to(hashes: np.ndarray) -> int:
    """The hash up to which a fingerprint holds all syncmers of its text."""
    return max(int(hashes[-1]), ALWAYS_BELOW - 1) if len(hashes) >= ANCHORS else (1 << 48) - 1


def _longest_rise(places: list[int]) -> int:
    """The length of the longest increasing subsequence."""
    ends: list[int] = []  # the least place that ends a rise of each length
    for place in places:
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def likeness(a: Anchors, b: Anchors) -> float:
    """About the share of text that two fingerprints have in common, from 0 to 1.

    Common anchors count if they come in the same order in both texts, however much was
    inserted or deleted between them. Only hashes up to which both fingerprints are
    complete are compared. Two empty texts are alike.
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    last = min(_complete_up_to(a[0]), _complete_up_to(b[0]))
    m, n = (int(np.searchsorted(hashes, np.uint64(last), side="right")) for hashes in (a[0], b[0]))
    _, i, j = np.intersect1d(a[0][:m], b[0][:n], assume_unique=True, return_indices=True)
    ordered = _longest_rise(b[1][j[np.argsort(a[1][i])]].tolist())
    return 2 * ordered / (m + n)


def _ordered(documents: DataFrame) -> DataFrame:
    """Documents by descending id, dealt into ranges that each end with the next range's first row.

    Rows that share an id, or have none, are ordered by a hash of their text, so that
    several ranges can share them.
    """
    turn = F.coalesce(F.bitwise_not(F.col("doc_id").cast("long")), F.lit(_LAST_TURN))
    docs = documents.select("doc_id", "text", turn.alias("turn"), F.xxhash64("text").alias("wording"))
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(documents.count(), 1))
    sample = sorted(tuple(r) for r in docs.sample(share, seed=1).select("turn", "wording").collect())
    cuts = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    def range_of(turns: pa.Array, wordings: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, key) for key in zip(turns.to_pylist(), wordings.to_pylist(), strict=True)], pa.int32())

    range_of.__annotations__ = {"turns": pa.Array, "wordings": pa.Array, "return": pa.Array}
    dealt = docs.withColumn("part", F.arrow_udf(range_of, "int")("turn", "wording"))
    heads = sorted((r.part, tuple(r.head)) for r in dealt.groupBy("part").agg(F.min(F.struct("turn", "wording")).alias("head")).collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}

    def parts(turns: pa.Array, wordings: pa.Array, part: pa.Array) -> pa.Array:
        rows = zip(turns.to_pylist(), wordings.to_pylist(), part.to_pylist(), strict=True)
        return pa.array([[p, before[t, w]] if (t, w) in before else [p] for t, w, p in rows], pa.list_(pa.int32()))

    parts.__annotations__ = {"turns": pa.Array, "wordings": pa.Array, "part": pa.Array, "return": pa.Array}
    copies: Column = F.arrow_udf(parts, "array<int>")("turn", "wording", "part")
    sent = dealt.select("doc_id", "text", "turn", "wording", F.posexplode(copies).alias("follows", "part"))
    return sent.repartitionById(ranges, F.col("part")).sortWithinPartitions("part", "follows", "turn", "wording", "text").drop("turn", "wording")


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    rows, last = [], None
    for batch in batches:
        for doc_id, text, follows, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text or ""
            own = syncmers(text.encode())
            if last and last[3] == part:
                n = len(last[1])
                edited = last[1][: n - n // 2] + text[: n // 2]
                changed = syncmers(edited.encode())
                rows.append((last[0], n, hashlib.sha256(edited.encode()).hexdigest(), written(last[2]), written(changed), likeness(last[2], changed), likeness(last[2], own)))
            last = None if follows else (doc_id, text, own, part)
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
        rows = []


def fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint, and how it changes when half the text is replaced.

    ``documents`` has an integer ``doc_id`` and ``text``; other columns are ignored. The
    edited text has the last half of the document's characters replaced by the first
    ones of the next document by descending id; the last one is followed by the first.
    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited and
    to the next text). NULL texts count as empty, with an empty fingerprint; rows without
    an id come last; rows that repeat an id follow each other by a hash of
    their text.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _ordered(documents).select(F.col("doc_id").cast("long"), "text", "follows", "part").mapInArrow(_fingerprinted, schema)
