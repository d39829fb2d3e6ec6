"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint bit is set if more than half of the text's word shingles have it set
in their hash. Two fingerprints within the distance are found by the generalised
pigeonhole principle: split the 64 bits into parts and give part i a threshold
t(i) of its own, with the sum of (t(i) + 1) one above the distance; then any two
fingerprints that close differ in at most t(i) bits in some part. Bits that tend to
be set together share a part, and dynamic programming picks the thresholds with the
least estimated work from the bits' statistics over all fingerprints.

A part with threshold t is probed with every choice of t of its bits masked out, so
fingerprints that close agree on some mask's key. Fingerprints that share a key are
compared bit by bit. Where very many different ones share a key, comparing all pairs
would grow with the square of the group; those are linked exactly by the values one
bit away from them instead: two fingerprints at most two bits apart have such a value
in common, and no more than 65 fingerprints share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.components import components
from parley.llm.texts import checkpointed, join_hot, per_text

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Different fingerprints under one key up to which all pairs are compared.
PAIRED_GROUP = 64


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count, totals = len(words) - size + 1, np.zeros(BITS, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    for part in np.array_split(hashes, count // 20_000 + 1):
        totals += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(totals * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    return per_text(lambda t: (simhash(t, shingle_words),), "bits long", raw=True)(text)["bits"]


def _bit_pair_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for every two bits, how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy()
            for part in np.array_split(values, len(values) // 4096 + 1):
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(both.astype(np.int64).ravel())], names=["cell", "n"])

    cells = fingerprints.select("bits").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in cells.collect():
        both[row.cell] = row.n
    return fingerprints.count(), both.reshape(BITS, BITS)


def correlated_parts(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of like size, correlated bits together."""
    share = both / max(total, 1)
    own = np.diag(share)
    spread = np.sqrt(np.maximum(own * (1 - own), 1e-9))
    related = np.abs(share - np.outer(own, own)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for k in range(parts):
        chosen = [min(left, key=lambda b: (related[b, sorted(left)].sum(), b))]
        left.remove(chosen[0])
        while len(chosen) < BITS * (k + 1) // parts - BITS * k // parts:
            chosen.append(max(left, key=lambda b: (related[b, chosen].sum(), -b)))
            left.remove(chosen[-1])
        out.append(sorted(chosen))
    return out


def _work(total: int, both: np.ndarray, part: list[int], most: int) -> list[float]:
    """Estimated keys and candidate pairs of a part for each threshold up to ``most``."""
    total = max(total, 1)
    differ = np.zeros(most + 1)
    differ[0] = 1
    for bit in part:
        p = both[bit, bit] / total
        d = 2 * p * (1 - p)
        differ[1:] = differ[1:] * (1 - d) + differ[:-1] * d
        differ[0] *= 1 - d
    return [total * comb(len(part), t) + total * total / 2 * differ[: t + 1].sum() * comb(len(part), t) ** 0.5 for t in range(most + 1)]


def allocate(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe and their thresholds, of least estimated work."""
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for count in range(1, distance + 3):
        parts = correlated_parts(total, both, count)
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}  # by thresholds spent so far
        for part in parts:
            costs, following = _work(total, both, part, distance), dict(plans)  # a part may stay unprobed
            for spent, (cost, chosen) in plans.items():
                for t in range(distance + 1 - spent):
                    new = (cost + costs[t], [*chosen, (part, t)])
                    if new[0] < following.get(spent + t + 1, (float("inf"),))[0]:
                        following[spent + t + 1] = new
            plans = following
        if plans.get(distance + 1, best)[0] < best[0]:
            best = plans[distance + 1]
    return best[1]


def probe_masks(chosen: list[tuple[list[int], int]]) -> list[int]:
    """One mask for every choice of a part's masked-out bits."""
    return [sum(1 << b for b in part if b not in out) for part, t in chosen for out in combinations(part, t)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` holds different ``bits``. Every two that close are linked
    directly or through others that close, so components are exact.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distances of 0 to 2 bits are supported")
    masks = probe_masks(allocate(*_bit_pair_counts(fingerprints), distance))
    keys = fingerprints.select(
        "bits", F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("value")) for i, m in enumerate(masks)))).alias("key")
    )
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = checkpointed(join_hot(keys, sizes, "key"))
    few = shared.where(F.col("size") <= PAIRED_GROUP).select("key", "bits")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = few.withColumnRenamed("bits", "a").join(few.withColumnRenamed("bits", "b"), "key").where((F.col("a") < F.col("b")) & (apart <= distance))
    one_away = [F.col("bits"), *(F.col("bits").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(BITS))]
    crowded = shared.where(F.col("size") > PAIRED_GROUP).select("bits").distinct()
    between = crowded.select("bits", F.explode(F.array(*one_away)).alias("value")).groupBy("value").agg(F.array_sort(F.collect_list("bits")).alias("near"))
    # Distance 2 is what values one bit away prove; for less, the few around a value are compared.
    around = between.where(F.size("near") > 1)
    if distance == MAX_DISTANCE:
        linked = around.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, BITS)).alias("b"))
    else:
        linked = around.select(F.explode("near").alias("a"), "near").select("a", F.explode("near").alias("b")).where((F.col("a") < F.col("b")) & (apart <= distance))
    return pairs.select("a", "b").unionAll(linked).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over such links. NULL and empty
    texts have fingerprint zero and are linked like any other. A row without an id
    takes part in linking but never names a component; ``component_id`` is NULL
    where no document of the component has an id. Repeated rows give equal rows.
    """
    prints = checkpointed(documents.select("doc_id", fingerprint_column("text", shingle_words).alias("bits")))
    first = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_links(first.select("bits"), distance)).withColumnsRenamed({"node": "bits", "component": "root"})
    rooted = first.join(groups, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = join_hot(rooted, smallest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns kept.

    Rows that repeat an id count as copies: one of them stays. Rows without an id
    all stay, as nothing tells which of them stands for a group.
    """
    groups = near_duplicates(documents, shingle_words, distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    one_each = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)
    return one_each.unionAll(documents.where("doc_id is null"))
