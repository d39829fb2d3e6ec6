"""Classifiers learn small invented tasks; segmentations against all possible ones."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from parley.llm import language, pieces, quality, toxicity

#: Made-up labels: "good" texts are varied words, "bad" ones shout or repeat themselves.


def prose(draw: random.Random, syllables: str, words: int) -> str:
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    draw, rows, labels = random.Random(5), [], []
    spoken = {"en": "the ing er th and wh", "de": "sch ung ein ü keit pf"}
    for i in range(400):
        lang = "de" if i % 3 == 0 else "en"
        text = prose(draw, spoken[lang], draw.randint(20, 200))
        bad, toxic = i % 5 == 0, i % 4 == 1
        if toxic:
            text = f"{text} rotter {text}"
        rows.append((i, (text.upper() + "!! ") * 2 if bad else text, lang, 1.0))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(900, None, None, None), (901, "", "en", None), (902, "123 !", None, None), (903, "½ ②", None, None), (0, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    return docs, spark.createDataFrame([*labels, (900, None, None), (None, 1, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")


def accuracy(scored, labels, column: str, least: float) -> float:
    rows = scored.join(labels.dropna(), "doc_id").where("doc_id % 10 > 6 and text is not null").collect()
    return sum((r["made"] >= least) == bool(r[column]) for r in rows) / len(rows)


def test_quality(corpus):
    docs, labels = corpus
    model = quality.train_quality(docs, labels.where("doc_id % 10 <= 6"))
    assert accuracy(docs.withColumn("made", quality.quality_score(docs, model)), labels, "quality", 0.5) > 0.95
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()
    assert docs.limit(0).select(quality.quality_score(docs, model)).count() == 0


def test_toxicity_is_learnt_from_all_labelled_documents(corpus, monkeypatch):
    docs, labels = corpus
    monkeypatch.setattr(toxicity, "PART_ROWS", 100)
    counts, count = [], toxicity._over_parts
    monkeypatch.setattr(toxicity, "_over_parts", lambda rows, *how: counts.append(rows.glom().map(len).collect()) or count(rows, *how))
    model = toxicity.train_toxicity(docs.repartition(6), labels)
    known = docs.join(labels.dropna(subset=["toxic"]).select("doc_id").distinct(), "doc_id").count()
    assert len(counts[0]) > 1 and {sum(parts) for parts in counts} == {known}
    assert accuracy(docs.withColumn("made", toxicity.toxicity_score(docs, model)), labels, "toxic", toxicity.THRESHOLD) > 0.95


def test_toxicity(corpus):
    docs, labels = corpus
    model = toxicity.train_toxicity(docs, labels.where("doc_id % 10 <= 6"))
    scored = docs.withColumn("made", toxicity.toxicity_score(docs, model))
    assert accuracy(scored, labels, "toxic", toxicity.THRESHOLD) > 0.95
    assert scored.where("made is null or made < 0 or made > 1").count() == 0
    long = " ".join(["the ing er"] * 200_000)
    quiet, loud = model.score([long.encode(), f"{long} rotter {long[:1000]}".encode()])
    assert quiet < toxicity.THRESHOLD <= loud
    untrained = toxicity.train_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity_score(docs, untrained)).count() == docs.count()


def test_language(corpus):
    docs, _ = corpus
    model = language.train_language(docs.where("doc_id % 10 <= 6"))
    found = docs.withColumnRenamed("lang", "spoken").join(language.identify_language(docs, model).withColumnRenamed("score", "sure"), "doc_id")
    held_out = found.where("doc_id % 10 > 6 and doc_id < 900").collect()
    assert sum(r.spoken == r.lang_pred for r in held_out) / len(held_out) > 0.97
    assert {(r.lang_pred, r.sure) for r in found.where("doc_id >= 900").collect()} == {("und", 0.0)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder with vocabularies")
def test_pieces(spark):
    words = pieces.Vocabulary(pieces.model_path(), n_best=4)

    def every_way(text: str, at: int = 0) -> list[tuple[float, tuple]]:
        if at == len(text):
            return [(0.0, ())]
        steps = [(at + n, *words.pieces[text[at : at + n]]) for n in range(1, len(text) - at + 1) if text[at : at + n] in words.pieces]
        steps = [(end, score, (i,)) for end, score, i in steps]
        if text[at] not in words.pieces:
            spelt = tuple(words.byte_ids[b] for b in text[at].encode())
            steps.append((at + 1, words.unknown * len(spelt), spelt))
        return [(score + rest, ids + more) for end, score, ids in steps for rest, more in every_way(text, end)]

    for text in ("the of", "  a b ", "é\nñ ▁z", "tion", " ", "in a"):
        ((scores, found),) = words.segment([text])
        best = sorted(every_way(" " + text), reverse=True)[: len(scores)]
        assert np.allclose(scores, [s for s, _ in best])
        assert len({tuple(f.tolist()) for f in found}) == len(found)
        assert {words.decode(f) for f in found} == {text}

    texts = ["", None, "\t tab\r\n", "▁ 漢字 \x00 🙂", "x" * 5000, " ".join(map(str, range(3000)))]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, scores double")
    encoded = pieces.encode(docs, pieces.model_path())
    back = {r.doc_id: r.text for r in pieces.decode(encoded, pieces.model_path()).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert encoded.where("size(pieces) > 0 and size(scores) < 1").count() == pieces.encode(docs.limit(0), pieces.model_path()).count() == 0
