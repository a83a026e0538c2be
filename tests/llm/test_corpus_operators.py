"""Corpus operators against plain Python over small texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadloom.llm import language_id, quality_model
from leadloom.llm.decontamination import benchmark_hits, proximity_matches
from leadloom.llm.encoder import Encoder
from leadloom.llm.near_duplicates import near_duplicates
from leadloom.llm.repeated_passages import remove_repeated_passages
from leadloom.llm.rule_voting import vote_on_quality
from leadloom.llm.source_mixing import domain_posteriors, mix_to_targets
from leadloom.llm.textarrays import chunks
from leadloom.llm.token_counts import token_counts
from leadloom.llm.token_files import compress, read_token_files, write_token_files
from leadloom.llm.url_rules import Rule, judge_urls, mine_rules
from leadloom.session import run_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
_rng = random.Random(5)
_WORDS = ["".join(_rng.choices("abcdefgh", k=5)) for _ in range(300)]
_BASE = _rng.choices(_WORDS, k=120)
_NEAR = _BASE[:60] + ["changed"] + _BASE[61:]
TEXTS = [" ".join(_BASE), " ".join(_BASE), " ".join(_NEAR), " ".join(_rng.choices(_WORDS, k=90)), None, "", " \n\t ",
         "one", "One", "two words", "é café 🎉 <|endoftext|> x", "aa " * 300, "z" * 700,
         " ".join(_rng.choices(_WORDS, k=30) + _BASE[20:70])]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def _shingles(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(documents, nothing):
    sets = [_shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert [got[i].component_id for i in range(len(sets))] == group
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert near_duplicates(nothing).count() == 0


def test_repeated_passages_match_a_count_of_every_passage(documents, nothing):
    length, data = 40, [(t or "").encode() for t in TEXTS]
    seen = Counter(b[s:s + length] for b in data for s in range(len(b) - length + 1))
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_passages(documents, length).collect()}
    for i, b in enumerate(data):
        gone = {k for s in range(len(b) - length + 1) if seen[b[s:s + length]] > 1 for k in range(s, s + length)}
        assert got[i] == bytes(c for k, c in enumerate(b) if k not in gone)
    copies = documents.filter("doc_id < 2")
    first = [len(r.kept) for r in remove_repeated_passages(copies, length, keep_first=True).collect()]
    assert sorted(first) == [0, len(data[0])]
    assert remove_repeated_passages(nothing).count() == 0


def test_benchmark_words_and_items(spark, documents, nothing):
    items = spark.createDataFrame([(7, " ".join(_BASE[30:45])), (8, "two words"), (9, None), (10, "absent entirely")],
                                  "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(documents, items).collect()}
    assert got[0] == got[1] == got[2] == (120, 15, ["7"])
    assert got[9] == (2, 2, ["8"]) and got[4] == (0, 0, []) and got[3] == (90, 0, [])
    assert benchmark_hits(nothing, items).count() == 0
    mixed_up = spark.createDataFrame([(1, " ".join(reversed(_BASE[30:40])) + " end")], "item_id long, text string")
    assert {r.doc_id for r in proximity_matches(documents, mixed_up, length=10).collect()} == {0, 1, 2, 13}


def test_token_files_and_counts_match_the_library(spark, documents):
    library = Tokenizer.from_file(TOKENIZER)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    counts = {r.doc_id: r.n_tokens for r in token_counts(documents, TOKENIZER).collect()}
    assert counts == {i: len(x) for i, x in enumerate(ids)}
    path = run_folder(spark, "test_token_files")
    write_token_files(documents, TOKENIZER, path)
    start = 0
    for row in sorted(read_token_files(spark, path).collect()):
        whole = np.array(ids[row.doc_id] + [2], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(whole), zlib.crc32(whole.tobytes()))
        start += len(whole)


@pytest.fixture(scope="module")
def encoder():
    with open(TOKENIZER, encoding="utf-8") as f:
        return Encoder(f.read())


def test_encoder_matches_the_library_on_mixed_characters(encoder):
    # Strings made up for the test from characters that tokenizers treat apart.
    signs = [*"aBzÀéßÿ×÷ªµİıſΣς", "e\u0301", "\u0301", *"09'’.,<|>#_~^`", " ", "\n", "\t", "\x0b", "\x1c", "\x85", "\u00a0", "\u2028",
             "\u3000", "中", "🎉", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", "Word", "WORD", "\x00"]
    texts = ["".join(_rng.choices(signs, k=_rng.randrange(12))) for _ in range(20_000)]
    library = Tokenizer.from_file(TOKENIZER)
    for found in chunks(pa.array(texts), 20_000):
        ids, first = encoder.encode(found)
        expected = [library.encode(t, add_special_tokens=False).ids for t in texts[found.first:found.first + found.n]]
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:], strict=False)] == expected
        assert encoder.counts(found).tolist() == [len(x) for x in expected]


def test_encoder_asks_the_library_once_for_a_word_in_any_case(encoder, monkeypatch):
    asked, library = [], encoder._library
    monkeypatch.setattr(encoder, "_library", lambda texts: asked.extend(" ".join(texts).split()) or library(texts))
    for text in ("Überquorp, überquorp!", "(x) ÜBERQUORP überquorp."):
        encoder.encode(next(chunks(pa.array([text]))))
    assert [word.lower() for word in asked].count("überquorp") == 1 and not any("quorp," in word for word in asked)


def test_grammar_decodes_any_document_alone():
    ids = np.array([3, 4, 5] * 200 + [7] * 101 + [2], np.uint32)
    ends = np.array([300, 600, 702])
    made = compress(ids, ends, 50)
    assert len(made.symbols) < len(ids) / 4
    assert made.decode() == ids.tobytes()
    assert made.decode(300, 600) == ids[300:600].tobytes()


def test_rule_votes_drop_symbols_and_keep_prose(spark):
    prose = [" ".join(_rng.choices(_WORDS, k=80)) + "." for _ in range(40)]
    junk = [" | ".join(_rng.choices(_WORDS, k=80)) for _ in range(5)]
    texts = [*prose, *junk, None, "short"]
    got = vote_on_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(40))
    assert {r.doc_id for r in got if r.base_failed} == {45, 46}


def test_models_tell_held_out_texts_apart(spark):
    english = [" ".join(_rng.choices(["the", "thing", "with", "and", "house"], k=30)) for _ in range(60)]
    german = [" ".join(_rng.choices(["und", "schön", "nicht", "ein", "haus"], k=30)) for _ in range(60)]
    rows = [(i, t, "en" if i < 60 else "de", int(i < 60)) for i, t in enumerate(english + german)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    fit, rest = known.filter("doc_id % 4 != 0"), known.filter("doc_id % 4 = 0").union(
        spark.createDataFrame([(900, None, "und", 0), (901, "12 34", "und", 0)], known.schema))
    found = language_id.identify(rest, language_id.fit(fit)).join(rest.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang != lang_pred").count() == 0
    scored = quality_model.score_quality(rest, quality_model.fit(fit, "quality"), keep=("quality",))
    assert scored.filter("doc_id < 900 and predicted != quality").count() == 0
    domains, posteriors = domain_posteriors(known, "lang")
    mixed = mix_to_targets(posteriors, domains, {"en": 0.25, "de": 0.75}).join(known.select("doc_id", "lang"), "doc_id")
    share = mixed.groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens")).alias("n")).collect()
    assert abs({r.lang: r.n for r in share}["de"] / sum(r.n for r in share) - 0.75) < 0.05


def test_mixing_goes_on_until_targets_are_met_or_tells_the_gap(spark):
    rows = [(i, 100, [0.6, 0.4] if i % 2 else [0.4, 0.6]) for i in range(20)]
    unclear = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>").coalesce(1)
    met = mix_to_targets(unclear, ["de", "en"], {"de": 0.55, "en": 0.45}).collect()
    share = sum(r.rate * r.posterior[0] for r in met) / sum(r.rate for r in met)
    assert abs(share - 0.55) < 0.002 and met[0].gap <= 1e-3
    with pytest.warns(UserWarning, match="misses its targets"):
        missed = mix_to_targets(unclear, ["de", "en"], {"de": 0.9, "en": 0.1}).first()
    assert missed.gap > 0.1


def test_url_rules_and_mined_tokens(spark):
    urls = [f"http://bad.example.com/ads/{i}" for i in range(20)] + [f"http://ok.example.com/x/{i}" for i in range(30)]
    seen = spark.createDataFrame([(u, "bad." in u) for u in urls], "url string, bad boolean")
    pages = spark.createDataFrame(list(enumerate(["https://BAD.example.com/ads/99?q", "http://ok.example.com/x/1", None,
                                                  "no scheme", "http://a.example.net/en/1", "http://b.net?x"])),
                                  "page_id long, url string")
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in judge_urls(pages, rules, mine_rules(seen, F.col("bad"))).collect()}
    assert got == {0: ("bad.example.com", "/ads/99", None, "block"), 1: ("ok.example.com", "/x/1", None, "allow"),
                   2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("a.example.net", "/en/1", "example.net/en/", "allow"), 5: ("b.net", "", None, "allow")}


def test_url_rules_need_several_bad_pages(spark):
    """One bad page makes no rule, nor does a host no worse than the rest; no labels make none at all."""
    urls = ([("http://once.example/a/1", True)] + [(f"http://bad.example/b/{i}", True) for i in range(5)]
            + [(f"http://good.example/c/{i}", False) for i in range(20)])
    seen = spark.createDataFrame(urls, "url string, bad boolean")
    tokens = {t for r in mine_rules(seen, F.col("bad")).collect() for t in r.tokens}
    assert "host:bad.example" in tokens and "host:once.example" not in tokens
    assert mine_rules(seen.filter("bad"), F.col("bad")).count() == 0
    assert mine_rules(seen.limit(0), F.col("bad")).count() == 0


def test_urls_match_a_plain_reading_of_the_written_rules(spark):
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    urls = [None, "", "no scheme", "http://A.Example.NET/en/x?q#f", "http://example.net/en", "http://net", "http://net/",
            "x://y://example.net/en/", "http://badexample.net/en/", "http://example.net?/en/", "http://example.net/en/\nx"]
    none = spark.createDataFrame([], "rule_id long, tokens array<string>, confidence double, support double")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def plain(url):
        _, scheme, rest = (url or "").partition("://")
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return host, path, best and best.host + best.path, best.verdict if best else "allow"

    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, none).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
