"""Stages of the corpus pipeline on a few texts made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leadloom.llm.quality_model import BITS, score_quality
from leadloom.llm.queries import tokenizer_path


def test_quality_stage_drops_what_the_model_rejects(spark, small_dir, monkeypatch):
    docs = spark.createDataFrame([(1, "some words", "en")], "doc_id long, text string, lang string")
    for score, kept in ((0.6, 0), (0.8, 1)):
        weights = np.zeros((1 << BITS) + 1, np.float32)
        weights[-1] = np.log(score / (1 - score))
        monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda *_, w=weights: w)
        assert score_quality(docs, weights).first().predicted == kept
        assert corpus_pipeline.keep_good_quality(spark, docs, small_dir).count() == kept


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_own_text(spark, monkeypatch):
    passage, clean, other = (" ".join(f"{kind}{i}" for i in range(40)) for kind in ("leak", "clean", "other"))
    docs = spark.createDataFrame([(None, passage, "en"), (5, passage, "en"), (5, clean, "en"), (None, other, "en")],
                                 "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: items)
    left = corpus_pipeline.drop_benchmark_passages(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {(5, clean), (None, other)}

    copies = docs.union(spark.createDataFrame([(3, passage + " end", "en"), (5, clean, "en")], docs.schema))
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, copies, "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, other), (3, passage + " end"), (5, clean)]


def test_columns_named_like_those_of_the_stages_are_handed_on(spark, small_dir):
    names = ["score", "predicted", "n_hit", "n_words", "found", "copies", "rate", "component_id", "_row", "keep"]
    texts = [f"The house number {i} stands on a quiet street, and its garden is open." for i in range(12)]
    docs = spark.createDataFrame([(i, t, "en", *range(len(names))) for i, t in enumerate(texts)],
                                 ["doc_id", "text", "lang", *names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns, name
        assert all(tuple(r)[3:] == tuple(range(len(names))) for r in left.collect()), name


def test_scarce_languages_are_repeated_within_the_limit(spark, small_dir):
    french = [f"le chat et la maison {i}" for i in range(60)]
    docs = spark.createDataFrame([*((i, t, "fr") for i, t in enumerate(french)), (900, "the cat and the house", "en"), (901, None, "fr"),
                                  (None, "la maison", "fr")], "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="misses its targets"):
        got = corpus_pipeline.mix_languages(spark, docs, small_dir).groupBy("doc_id", "text").count().collect()
    copies = {(r.doc_id, r.text): r["count"] for r in got}
    assert len(copies) == 63 and copies[None, "la maison"] == 1
    assert 1 < copies[900, "the cat and the house"] <= corpus_pipeline.MOST_COPIES


def test_token_stage_writes_every_document(spark, small_dir):
    texts = {3: "A small house.", 5: None, 8: "été"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    library, start = Tokenizer.from_file(tokenizer_path()), 0
    for row in sorted(corpus_pipeline.write_tokens(spark, docs, small_dir).collect()):
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
