"""Find documents that contain passages of benchmark items.

A passage is an item's run of ten consecutive words (a shorter item is one
passage). Containment is a set join with prefix filtering: a document that holds
a passage holds every three-word shingle of it, so it is enough to look up the
passage's rarest shingle, the only member of its necessary prefix. Where that
shingle occurs, the passage's start and end follow from the shingle's place in
it; starts before the text or ends behind it are dropped, and what is left is
compared word for word.

Benchmark items are a stated query set. They are taken in blocks of bounded size,
each compiled into sorted arrays and sent to every task, so memory stays bounded
for any number of items and documents never shuffle their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.texts import KeySet, alphanumeric_words, per_text, run_digests, word_hashes

PASSAGE_WORDS = 10
SHINGLE_WORDS = 3
#: Characters of item text compiled into one block; about 30 bytes of index per word.
BLOCK_CHARS = 16_000_000


class PassageIndex:
    """Passages of one block of items, found by their rarest shingle."""

    def __init__(self, items: list[tuple[str, bytes]], passage_words: int = PASSAGE_WORDS) -> None:
        self.item_ids = [item_id for item_id, _ in items]
        words, start, size, owner = [], [], [], []
        for i, (_, text) in enumerate(items):
            own = alphanumeric_words(text)
            length = min(passage_words, len(own))
            count = len(own) - length + 1 if own else 0
            start.extend(range(len(words), len(words) + count))
            size.extend([length] * count)
            owner.extend([i] * count)
            words += own
        hashes = word_hashes(words)
        start, size, owner = (np.array(x, np.int64) for x in (start, size, owner))
        digest = np.zeros(len(start), np.uint64)
        for length in set(size.tolist()):
            of = size == length
            digest[of] = run_digests(hashes, length)[start[of]]
        order = np.argsort(digest, kind="stable")
        _, first, copies = np.unique(digest[order], return_index=True, return_counts=True)
        one = order[first]  # one passage of each wording; its items are owners[begins[k]:begins[k + 1]]
        self.start, self.size, self.digest = start[one], size[one], digest[one]
        self.owners, self.begins = owner[order], np.concatenate([[0], np.cumsum(copies)])
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
        self.text, self.word_at = b" ".join(words), np.concatenate([[0], ends])
        self.shingle_sizes = sorted({min(SHINGLE_WORDS, length) for length in self.size.tolist()})
        self.shingles = {k: run_digests(hashes, k) for k in self.shingle_sizes}
        self.known = KeySet(np.concatenate([np.empty(0, np.uint64), *self.shingles.values()]))

    def count_shingles(self, text: bytes, totals: np.ndarray) -> None:
        hashes = word_hashes(alphanumeric_words(text))
        for k in self.shingle_sizes:
            np.add.at(totals, self.known.find(run_digests(hashes, k))[1], 1)

    def order_by_rarity(self, totals: np.ndarray) -> None:
        """Keep, for each passage, the shingle that the corpus holds least often."""
        key, offset = np.zeros(len(self.start), np.uint64), np.zeros(len(self.start), np.int64)
        for length in set(self.size.tolist()):
            of = np.flatnonzero(self.size == length)
            k = min(SHINGLE_WORDS, length)
            inside = self.shingles[k][self.start[of][:, None] + np.arange(length - k + 1)]
            offset[of] = np.argmin(totals[np.searchsorted(self.known.keys, inside)], axis=1)
            key[of] = inside[np.arange(len(of)), offset[of]]
        self.rarest = KeySet(key)
        rank = np.searchsorted(self.rarest.keys, key)
        self.by_key = np.argsort(rank, kind="stable")
        self.key_begins = np.searchsorted(rank[self.by_key], np.arange(len(self.rarest.keys) + 1))
        self.offset = offset
        del self.known, self.shingles

    def match(self, text: bytes) -> tuple[int, list[int], list[str]]:
        """Word count, positions of words inside passages, and ids of the items found."""
        words = alphanumeric_words(text)
        hashes, hit, found = word_hashes(words), np.zeros(len(words) + 1, np.int64), set()
        for k in self.shingle_sizes:
            at, rank = self.rarest.find(run_digests(hashes, k))
            if not len(at):
                continue
            each = self.key_begins[rank + 1] - self.key_begins[rank]
            nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            passage = self.by_key[np.repeat(self.key_begins[rank], each) + nth]
            start = np.repeat(at, each) - self.offset[passage]
            fits = (start >= 0) & (start + self.size[passage] <= len(words))
            for length in set(self.size[passage[fits]].tolist()):
                of = np.flatnonzero(fits & (self.size[passage] == length))
                of = of[run_digests(hashes, length)[start[of]] == self.digest[passage[of]]]
                for s, p in zip(start[of].tolist(), passage[of].tolist(), strict=True):
                    begin, end = self.word_at[self.start[p]], self.word_at[self.start[p] + length] - 1
                    if b" ".join(words[s : s + length]) == self.text[begin:end]:
                        hit[s] += 1
                        hit[s + length] -= 1
                        found.add(p)
        items = {i for p in found for i in self.owners[self.begins[p] : self.begins[p + 1]].tolist()}
        return len(words), np.flatnonzero(np.cumsum(hit)).tolist(), sorted(self.item_ids[i] for i in items if self.item_ids[i] is not None)


def _shingle_totals(texts: DataFrame, index: PassageIndex) -> np.ndarray:
    """How often the whole corpus holds each shingle of the index."""
    sent = texts.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sent.value.known.keys), np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                sent.value.count_shingles(text.as_py() or b"", totals)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["shingle", "n"])

    totals = np.zeros(len(index.known.keys), np.int64)
    for row in texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).collect():
        totals[row.shingle] = row.n
    return totals


def passage_indexes(items: DataFrame, texts: DataFrame, passage_words: int = PASSAGE_WORDS) -> Iterator[PassageIndex]:
    """One finished index per block of items; ``items`` has ``item_id`` and ``text``."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = PassageIndex([(r.item_id, r.text.encode()) for r in rows], passage_words)
        index.order_by_rarity(_shingle_totals(texts, index))
        yield index


def benchmark_matches(documents: DataFrame, items: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Which benchmark items each document contains, and how much of it they cover.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. One row per document row: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any passage), ``item_ids`` (sorted as
    strings) and ``contaminated``. A NULL or empty text has no words and no hits,
    items without words match nothing, items without an id count as hits but can't be
    listed, and rows that repeat give
    the same answer each.
    """
    spark = documents.sparkSession
    found = []
    for index in passage_indexes(items, documents.select("text"), passage_words):
        sent = spark.sparkContext.broadcast(index)
        match = per_text(lambda text, sent=sent: sent.value.match(text), "n_words long, hits array<int>, items array<string>", raw=True)
        found.append(documents.select("doc_id", F.xxhash64("text").alias("wording"), match("text").alias("m")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionAll(more)
    merged = rows.groupBy("doc_id", "wording").agg(
        (F.count("*") / len(found)).cast("int").alias("rows"),
        F.max("m.n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("m.hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("m.items")))).alias("item_ids"),
    )
    return merged.select(
        "doc_id", "n_words", "n_hit", "item_ids", (F.col("n_hit") > 0).alias("contaminated"), F.explode(F.sequence(F.lit(1), "rows")).alias("row")
    ).drop("row")


def drop_contaminated(documents: DataFrame, items: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents that contain no passage of any item, with all their columns."""
    clean = documents
    for index in passage_indexes(items, documents.select("text"), passage_words):
        sent = documents.sparkSession.sparkContext.broadcast(index)
        match = per_text(lambda text, sent=sent: (bool(sent.value.match(text)[1]),), "hit boolean", raw=True)
        clean = clean.where(~match("text")["hit"])
    return clean
