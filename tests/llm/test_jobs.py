"""Jobs over the supplied text tables: columns, folds and thresholds, and the whole corpus pipeline."""

from __future__ import annotations

import os
import zlib

import pytest

from parley.llm import jobs

SCORED = [("quality_classifier", 0.5), ("toxicity_scores", 0.7)]


@pytest.mark.parametrize(("name", "least"), SCORED)
def test_scores_of_all_documents(spark, odd_dir, name, least):
    rows = getattr(jobs, name)(spark, odd_dir).collect()
    assert len(rows) == jobs.read_table(spark, odd_dir, "documents").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
    label = {"quality_classifier": "quality", "toxicity_scores": "toxic"}[name]
    labels = {r.doc_id: r[label] for r in jobs.read_table(spark, odd_dir, "labels").collect() if r[label] is not None}
    held_out = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert sum(held_out) / len(held_out) > 0.9


def test_languages_of_held_out_documents(spark, mid_dir):
    spoken = {r.doc_id: r.lang for r in jobs.read_table(spark, mid_dir, "documents").collect()}
    rows = jobs.language_identification(spark, mid_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held_out = [r.lang_pred == spoken[r.doc_id] for r in rows if r.held_out and spoken[r.doc_id] is not None]
    assert sum(held_out) / len(held_out) > 0.9


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder with vocabularies")
def test_corpus_pipeline(spark, odd_dir):
    import corpus_pipeline
    from parley.llm.pieces import decode, model_path

    docs = jobs.read_table(spark, odd_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    tokens = corpus_pipeline.run(spark, odd_dir)
    decoded = decode(tokens, model_path()).collect()
    texts = {r.text for r in decoded}
    # Each text comes with its second choice, which scores no better than the first.
    assert any(r.others for r in decoded)
    assert all(len(r.scores) == 1 + len(r.others) and r.scores == sorted(r.scores, reverse=True) for r in decoded if r.pieces)
    whole = {r.text or "" for r in docs.collect()}
    # Only masked secrets differ from what went in.
    assert 0 < len(texts - whole) < len(texts) / 2 and all("[SECRET]" in text for text in texts - whole)
