"""Near duplicates, repeated passages, benchmark passages and fingerprints on small rows.

Texts are made up from a short list of syllables; expectations are worked out by
comparing everything with everything.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from parley.llm import decontamination, repeated_passages, simhash, syncmers
from parley.llm.components import components
from parley.llm.texts import mixed

SCHEMA = "doc_id long, text string, score double, component_id string"


def invented(seed: int, words: int, kinds: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(kinds)}" for _ in range(words)]


def frame(spark, texts: dict):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict:
    base, shared, common = invented(1, 300), invented(2, 80), invented(3, 55)
    out = {10: base, 11: base, 12: [*base[:150], "changed", *base[151:]], 13: [*invented(4, 90), *shared], 9: [*shared[:60], *invented(5, 70)]}
    out |= {14: ["a"] * 130, 15: ["a"] * 60, 16: invented(6, 49), 17: invented(6, 49), 18: []}
    out |= {i: [*invented(i, 20), *common, *invented(-i, 20)] for i in range(20, 50)}
    out |= {i: [*base[:290], f"end{i}"] for i in range(60, 75)}
    return {i: " ".join(w) for i, w in out.items()} | {19: None, 80: " \t Éa b  C\nd\x1ce "}


def test_repeated_passages(spark, texts):
    owner, words = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    for i in sorted(words):
        for s in range(len(words[i]) - 49):
            owner.setdefault(tuple(words[i][s : s + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {p for s in range(len(w) - 49) if owner[tuple(w[s : s + 50])] < i for p in range(s, s + 50)}
        expected[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    found = repeated_passages.remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert sum(e[1] for e in expected.values()) > 5000


def test_near_duplicates(spark, texts):
    prints = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.keep_one_of_each_group(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "score", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    draw = random.Random(8)
    centres = [draw.getrandbits(63) for _ in range(6)]
    values = sorted({c ^ (1 << draw.randrange(20)) ^ (1 << draw.randrange(20)) for c in centres for _ in range(60)})
    group = {v: v for v in values}
    for _ in range(8):
        group = {v: min(group[w] for w in values if (v ^ w).bit_count() <= 2) for v in values}
    monkeypatch.setattr(simhash, "PAIRED_GROUP", 5)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "bits long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert {v: found.get(v, v) for v in values} == group


def test_thresholds_cover_every_distance():
    for total in (10, 10**6, 10**11):
        chosen = simhash.allocate(total, np.full((64, 64), total / 4) + np.eye(64) * total / 4, 2)
        assert sum(t + 1 for _, t in chosen) == 3
        masks = simhash.probe_masks(chosen)
        for a, b in ((0, 1), (5, 40), (62, 63), (20, 21)):
            assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(300, 301), (301, 300), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {300: 300, 301: 300}
    assert components(edges.limit(0)).count() == 0


def test_benchmark_matches(spark, texts):
    items = {"1": "W1, w2! w3", "2": texts[10][40:200], "10": texts[10][40:200], "3": texts[14], "4": None, "5": " .. ", "6": " ".join(invented(2, 30))}
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, t in texts.items():
        words, hit, found = plain(t), set(), set()
        for item, own in ((k, plain(v)) for k, v in items.items()):
            n = min(10, len(own))
            for s in range(len(own) - n + 1 if own else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == own[s : s + n]:
                        hit.update(range(at, at + n))
                        found.add(item)
        expected[i] = (len(words), len(hit), sorted(found), bool(hit))
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontamination.benchmark_matches(frame(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == expected
    clean = decontamination.drop_contaminated(frame(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[3]}


def test_items_in_several_blocks_and_repeated_rows(spark, texts, monkeypatch):
    items = spark.createDataFrame([(i, texts[10][i * 20 : i * 20 + 120]) for i in range(12)], "item_id long, text string")
    docs = frame(spark, texts)
    whole = sorted(decontamination.benchmark_matches(docs.unionAll(docs), items).collect(), key=str)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    assert sorted(decontamination.benchmark_matches(docs.unionAll(docs), items).collect(), key=str) == whole
    assert len(whole) == 2 * len(texts)


def test_fingerprints_follow_the_edit(spark, texts):
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in syncmers.fingerprints(frame(spark, texts)).collect()}
    assert found.keys() == texts.keys()
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        text, after, n = texts[i] or "", texts[following] or "", len(texts[i] or "")
        edited = text[: n - n // 2] + after[: n // 2]
        assert found[i].n_chars == n and found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].edited_fingerprint == syncmers.written(syncmers.syncmers(edited.encode()))
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[10].fingerprint == found[11].fingerprint and found[11].near_next == 1
    assert found[13].near_edited > 0.3 > found[13].near_next
    assert syncmers.read(found[13].fingerprint)[0].tolist() == syncmers.syncmers(texts[13].encode())[0].tolist()


def test_closed_syncmers_one_window_at_a_time():
    text = " ".join(invented(9, 80)).encode()
    order = [int(mixed(np.array([int.from_bytes(text[i : i + 8], "little")], np.uint64))[0]) for i in range(len(text) - 7)]
    edges = [i for i in range(len(text) - 23) if min(order[i : i + 17]) in (order[i], order[i + 16])]
    assert syncmers._closed(text)[1].tolist() == edges and 0 < len(edges) < len(text) / 4


def test_likeness_survives_scattered_edits_and_uneven_lengths():
    anchors = lambda words: syncmers.syncmers(" ".join(words).encode())
    base = invented(7, 2000, 5000)
    edited = [w for i, w in enumerate(base) if i % 100] + ["more"]
    assert syncmers.likeness(anchors(base), anchors(edited)) > 0.8
    assert syncmers.likeness(anchors(base), anchors(base[::-1])) < 0.05
    long = invented(8, 60_000, 5000)
    assert syncmers.likeness(anchors(long[30_000:30_300]), anchors(long)) > 0


def test_short_texts_have_fingerprints_of_their_own():
    for size in range(1, 45):
        texts = ["".join(random.Random(100 * size + i).choices("abcdefgh ", k=size)).encode() for i in range(60)]
        prints = [syncmers.syncmers(t) for t in texts]
        assert all(len(p[0]) for p in prints)
        assert all((syncmers.likeness(p, prints[0]) == 1) == (t == texts[0]) for t, p in zip(texts, prints, strict=True))


def test_rows_without_ids_spread_over_ranges(spark):
    rows = [(None if i % 2 else i, " ".join(invented(i, 30))) for i in range(800)]
    dealt = syncmers._ordered(spark.createDataFrame(rows, "doc_id long, text string")).where("follows = 0 and doc_id is null")
    sizes = [r["count"] for r in dealt.groupBy("part").count().collect()]
    assert sum(sizes) == 400 and max(sizes) < 200


def test_empty_tables_and_missing_ids(spark, texts):
    docs = frame(spark, texts)
    items = spark.createDataFrame([(1, "x y")], "item_id long, text string")
    jobs = (repeated_passages.remove_repeated_passages, simhash.near_duplicates, syncmers.fingerprints, lambda d: decontamination.benchmark_matches(d, items))
    odd = docs.unionAll(spark.createDataFrame([(None, texts[10], 1.0, None), (None, None, 1.0, None), (10, texts[10], 1.0, None), (10, "other text", 1.0, None)], SCHEMA))
    for job in jobs:
        assert job(docs.limit(0)).count() == 0
        assert job(odd).count() == len(texts) + 4
    assert decontamination.benchmark_matches(docs, items.limit(0)).where("contaminated").count() == 0


def test_items_without_an_id_still_count(spark):
    docs = spark.createDataFrame([(1, "a b x y c"), (2, "a b")], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(None, "x y"), ("7", "y c")], "item_id string, text string"))
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()} == {1: (3, ["7"]), 2: (0, [])}
