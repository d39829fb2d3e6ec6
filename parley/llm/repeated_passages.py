"""Remove passages that an earlier document already has.

A passage is a run of 50 words; a word goes if some passage over it also starts in a
document with a smaller id. Comparing every passage of the corpus would move many times
its size, so the search narrows down in three steps.

* Every passage names one of its eight-word phrases, the one with the least hash, so
  equal passages name equal phrases. Phrases named by two different texts recur. Exact
  copies need no search: only the first of each text takes part, its copies go whole.
* Each batch of documents compiles its recurring phrases into an Aho-Corasick automaton
  over words and runs all its texts through it. The automata are as many shards of the
  phrases as there are batches, each of bounded size, and no document visits another's.
* Passages that name a located phrase are compared by digest over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.texts import join_hot, per_text, run_digests, sliding, word_hashes

PASSAGE_WORDS = 50
PHRASE_WORDS = 8
#: Words whose recurring phrases share one automaton.
SHARD_WORDS = 500_000


def _named(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every phrase, and for every passage that of the phrase it names."""
    phrases = run_digests(hashes, PHRASE_WORDS)
    return phrases, sliding(phrases, PASSAGE_WORDS - PHRASE_WORDS + 1)


def _phrases(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first place of each phrase that the text's passages name."""
    words = text.split()
    if len(words) < PASSAGE_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    phrases, named = _named(word_hashes(words))
    width = PASSAGE_WORDS - PHRASE_WORDS
    edge = np.zeros(width, np.uint64)
    places = np.flatnonzero(sliding(np.concatenate([edge, named, edge]), width + 1, np.maximum) == phrases)
    values, first = np.unique(phrases[places], return_index=True)
    return values.view(np.int64), places[first].astype(np.int32)


def _located(texts: list[np.ndarray], places: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Where each text (as word hashes) holds any phrase that starts at one of the places."""
    shard = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    letters = [(t & np.uint64(0x7FFFFFFF)).tolist() for t in texts]
    for text, at in zip(letters, places, strict=True):
        for place in at.tolist():
            shard.add_word(tuple(text[place : place + PHRASE_WORDS]), 1)
    shard.make_automaton()
    for text in letters:
        yield np.fromiter((end for end, _ in shard.iter(tuple(text))), np.int64) - (PHRASE_WORDS - 1)


def _candidates(texts: list[np.ndarray], places: list[np.ndarray]) -> Iterator[tuple]:
    """Start, digest and a second check of each passage that names a located phrase."""
    for hashes, found in zip(texts, _located(texts, places), strict=True):
        phrases, named = _named(hashes)
        only = np.full(len(phrases), np.iinfo(np.uint64).max, np.uint64)
        only[found] = phrases[found]
        start = np.flatnonzero(sliding(only, PASSAGE_WORDS - PHRASE_WORDS + 1) == named)
        yield start.astype(np.int32), run_digests(hashes, PASSAGE_WORDS)[start].view(np.int64), named[start].astype(np.uint32).view(np.int32)


def _candidate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, text, places) to one row per candidate passage."""
    for batch in batches:
        ids, texts, places, words = [], [], [], 0
        rows = zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2), strict=True)
        for i, (doc_id, text, at) in enumerate(rows, 1):
            hashes = word_hashes((text.as_py() or b"").split())
            at = at.values.to_numpy() if at.is_valid else np.empty(0, np.int32)
            at = at[at + PHRASE_WORDS <= len(hashes)]
            if len(at) and len(hashes) >= PASSAGE_WORDS:
                ids.append(doc_id)
                texts.append(hashes)
                places.append(at)
                words += len(hashes)
            if ids and (words >= SHARD_WORDS or i == batch.num_rows):
                for doc_id, found in zip(ids, _candidates(texts, places), strict=True):
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(found[0]), pa.int64()), *map(pa.array, found)], names=["doc_id", "start", "digest", "mark"])
                ids, texts, places, words = [], [], [], 0


def _kept(text: bytes, whole: bool, starts: np.ndarray, digests: np.ndarray) -> tuple[int, int, bytes]:
    """Word count, number of removed words and the words that stay, joined by one space."""
    words = text.split()
    if len(words) < PASSAGE_WORDS or not (whole or len(starts)):
        return len(words), 0, b" ".join(words)
    if whole:
        return len(words), len(words), b""
    own = run_digests(word_hashes(words), PASSAGE_WORDS).view(np.int64)
    inside = starts < len(own)
    starts = starts[inside][own[starts[inside]] == digests[inside]]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + PASSAGE_WORDS, -1)
    gone = np.cumsum(depth[:-1]) > 0
    return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, whole, found in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3), strict=True):
            starts, digests = ((found.values.field(i).to_numpy() for i in (0, 1)) if found.is_valid else (np.empty(0, np.int32), np.empty(0, np.int64)))
            rows.append(_kept(text.as_py() or b"", whole.as_py(), starts, digests))
        n_words, n_removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
        kept = pa.array(kept, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), kept], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words that stay) per document.

    ``documents`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space. The input decides what repeats,
    not what is left of earlier documents. NULL and empty texts have no words; texts of
    fewer than 50 words keep all. Rows without an id keep everything and remove nothing;
    rows that repeat an id are never earlier than each other.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wording = F.xxhash64("text")
    firsts = docs.where("doc_id is not null").groupBy(wording.alias("wording"), F.crc32(F.col("text").cast("binary"))).agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.groupBy("doc_id").agg(F.collect_set("wording").alias("first_wordings"))

    named = per_text(_phrases, "phrases array<long>, places array<int>", raw=True)
    phrases = (
        docs.where("doc_id is not null").select("doc_id", wording.alias("wording"), named("text").alias("n"))
        .select("doc_id", "wording", F.explode(F.arrays_zip("n.phrases", "n.places")).alias("p"))
        .select("doc_id", "wording", F.col("p.phrases").alias("phrase"), F.col("p.places").alias("place"))
    )
    recurring = phrases.groupBy("phrase").agg(F.min("wording").alias("low"), F.max("wording").alias("high")).where("low < high").select("phrase")
    places = join_hot(phrases.select("doc_id", "phrase", "place"), recurring, "phrase").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    places = places.join(firsts.select("doc_id"), "doc_id", "left_semi")

    passages = docs.join(places, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(_candidate_passages, "doc_id long, start int, digest long, mark int")
    owners = passages.groupBy("digest", "mark").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").select("digest", "mark", "owner")
    repeats = join_hot(passages, owners, "digest", "mark").where("doc_id > owner").groupBy("doc_id").agg(F.collect_list(F.struct("start", "digest")).alias("repeats"))

    copy = F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("first_wordings", wording), F.lit(False))
    marked = docs.join(repeats, "doc_id", "left").join(firsts, "doc_id", "left").select("doc_id", "text", copy.alias("copy"), "repeats")
    return marked.mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, kept string")
