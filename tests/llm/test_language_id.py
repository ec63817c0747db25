"""Language of texts and of their parts, on made-up words with the endings of four invented languages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitrating.llm import language_id, queries

ENDINGS = {"aa": ["ing", "the", "ed"], "bb": ["ung", "sch", "keit"], "cc": ["eau", "ère", "oux"], "dd": ["ción", "ado", "llo"]}


def prose(language, seed, count):
    rng = np.random.default_rng(seed)
    stems = ["ka", "mo", "ti", "re", "lu", "so"]
    return " ".join("".join(rng.choice(stems, rng.integers(0, 3))) + rng.choice(ENDINGS[language]) for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1.0) for row in rows], "doc_id bigint, text string, lang string, lang_pred string, score double")


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit_languages(table(spark, [(n, prose(lang, n, 80), lang) for n, lang in enumerate(list(ENDINGS) * 30)]))


def plain_probabilities(model, words):
    """Sum over every way to label the words."""
    emissions, found = model.emissions(words), np.zeros((len(words), len(model.languages)))
    for labels in product(range(len(model.languages)), repeat=len(words)):
        score = model.start[labels[0]] + sum(model.transitions[a, b] for a, b in zip(labels, labels[1:]))
        found[range(len(words)), labels] += np.exp(score) * np.prod(emissions[range(len(words)), labels])
    return found / found.sum(axis=1, keepdims=True)


def test_forward_backward_matches_all_labellings(model):
    texts = [prose("aa", 1, 5).split(), ["kaung"], [], [*prose("bb", 2, 2).split(), *prose("cc", 3, 4).split()], ["½", "moado"]]
    for words, found in zip(texts, model.label(texts), strict=True):
        real = [n for n, w in enumerate(words) if language_id.has_letter(w)]
        assert found.shape == (len(words), 4)
        if real:
            assert np.allclose(found[real], plain_probabilities(model, [words[n] for n in real]))
        assert not np.delete(found, real, axis=0).any()


def test_texts_not_learnt_from_are_told_apart(spark, model):
    rows = [(1000 + n, prose(lang, 1000 + n, 1 + n % 30), lang) for n, lang in enumerate(list(ENDINGS) * 25)]
    got = language_id.detect_languages(table(spark, rows), model, ["doc_id", "lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 97
    assert all(0 < r.score <= 1 for r in got)


def test_odd_texts_have_a_defined_language(spark, model):
    rows = [(1, None, "aa"), (2, "", "aa"), (None, "12 -- ½ ³ _", None), (4, "é", None), (4, "é", None), (5, prose("bb", 9, 30_000), "aa")]
    got = language_id.detect_languages(table(spark, rows), model, ["doc_id"]).collect()
    assert [(r.doc_id, r.lang_pred, r.score) for r in got[:3]] == [(1, "und", 0.0), (2, "und", 0.0), (None, "und", 0.0)]
    assert got[3] == got[4] and got[3].lang_pred in ENDINGS
    assert got[5].lang_pred == "bb"


def test_code_switched_text_is_cut_where_the_language_changes(spark, model):
    parts = [(lang, prose(lang, 50 + n, 12)) for n, lang in enumerate(["aa", "cc", "aa", "dd"])]
    text = ", ".join(part for _, part in parts)
    spans = language_id.language_spans(table(spark, [(1, text, None), (2, None, None), (3, "7", None)]), model).collect()
    assert [(s.lang, text[s.start : s.end], s.words) for s in spans] == [(lang, part, 12) for lang, part in parts]


def test_little_to_learn_from(spark):
    docs = table(spark, [(1, "some words", "aa"), (2, "other", None), (3, "", "bb"), (None, "x", "cc")])
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.detect_languages(docs, nothing, ["doc_id"]).collect()} == {"und"}
    one = language_id.fit_languages(docs)
    assert [r.lang_pred for r in language_id.detect_languages(docs, one, []).collect()] == ["aa", "aa", "und", "aa"]
    assert language_id.detect_languages(docs.limit(0), one, ["doc_id"]).count() == 0


def test_held_out_documents_are_told_right(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    known = queries.document_languages(spark, medium_dir).join(docs, "doc_id").filter("held_out and lang is not null and lang_pred != 'und'")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.99
