"""Tests for language predictions against a reference, the training sample limit, and mixed-language segmentation."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import cache, reduce

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from millwright.llm.language import (
    HASH_MULTIPLIER,
    train_language_model,
    sample_training_rows,
    with_language_predictions,
)
from millwright.llm.queries import predicted_languages
from millwright.llm.tables import DOCUMENTS, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    reference_marginals,
    prose,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 200, language), language)
        for seed in range(10)
        for language in SYLLABLES
    ]
    invalid_rows = [(None, "xx"), ("12 ?", "yy"), (prose(0, 50), None)]
    return train_language_model(
        make_df(
            spark, "text string, lang string, rank int", rows + rows[:1] + invalid_rows
        )
    )


def reference_prediction(text, model):
    def hash_to_slot(values):
        hashed = reduce(
            lambda acc, x: (acc ^ x) * int(HASH_MULTIPLIER) % 2**64, values, 0
        )
        return hashed * len(model.lexicon) >> 64

    @cache
    def score_word(word):
        padded = f" {word} "
        entry = model.lexicon[xxh3_64_intdigest(word.encode()) % len(model.lexicon)]
        ngrams = [
            padded[start : start + size]
            for size in range(1, 6)
            for start in range(len(padded) - size + 1)
        ]
        slots = [
            hash_to_slot([int(entry)]),
            *[
                hash_to_slot(map(ord, ngram))
                for ngram in ngrams
                if len(ngram) <= 3 or " " in ngram
            ],
        ]
        return model.crf.weights[np.add.outer(slots, range(len(model.languages)))].sum(
            axis=0, dtype=float
        )

    tokens = re.findall(
        "[a-z\x80-\U0010ffff]+", "".join(char.lower()[0] for char in text)
    )
    words = [token for token in tokens if any(map(str.isalpha, token))]
    mean_probs = reference_marginals(
        list(map(score_word, words)), model.crf.transitions
    ).mean(axis=0)
    return model.languages[mean_probs.argmax()], pytest.approx(
        mean_probs.max(), abs=1e-4
    )


def test_segments_mixed_language_text_at_language_boundaries(spark, model):
    passages = [prose(90, 30, "ru"), prose(91, 8, "en").upper(), prose(92, 12, "de")]
    (row,) = with_language_predictions(
        make_documents_df(spark, [(1, " 12 ".join(passages))]), model
    ).collect()
    actual = [
        (row.text[start:end] + ".", language) for start, end, language in row.segments
    ]
    assert actual == list(zip(passages, ["ru", "en", "de"]))
    assert (row.lang_pred, row.score) == ("ru", pytest.approx(0.6, abs=0.02))
    assert (model.crf.transitions.argmax(axis=1) == np.arange(3)).all()


def test_edge_case_predictions_match_reference_or_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, "12 — 🙂 ½"), (8, "漢字")]
    predictions = with_language_predictions(
        make_documents_df(spark, rows, clashing=["score", "lang", "segments"]), model
    ).collect()
    assert len(predictions) == len(rows) and model.languages == ["de", "en", "ru"]
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
            assert (row.lang_pred, row.score) == reference_prediction(row.text, model)
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])


def test_predicts_language_of_text_with_invalid_utf8(spark, model):
    docs_df = make_documents_df(spark, [(1, prose(1, 30, "de"))]).selectExpr(
        "text || string(X'20FFC3') AS text"
    )
    assert with_language_predictions(docs_df, model).select("lang_pred").collect() == [
        ("de",)
    ]


def test_sampling_keeps_distinct_rows_within_limit_and_rare_languages_above_it(
    splitting_spark,
):
    rows = [("en" if i % 100 else "de", f"text {i}") for i in range(3000)]
    labelled_df = make_df(splitting_spark, "lang string, text string", rows + rows[:5])
    assert sorted(
        sample_training_rows(labelled_df, 3000).select("lang", "text").collect()
    ) == sorted(rows)
    assert Counter(
        row.lang for row in sample_training_rows(labelled_df, 1500).collect()
    ) == {"en": 1470, "de": 30}


def test_classifies_300_languages(spark):
    rows = [
        (f"{chr(0x4E00 + i) * 2} {chr(0x6000 + i)} " * 3, f"l{i}") for i in range(300)
    ]
    docs_df = make_df(spark, "text string, lang string", rows)
    predictions = with_language_predictions(
        docs_df, train_language_model(docs_df, passes=5)
    ).collect()
    assert all(row.lang_pred == row.lang for row in predictions)


def test_held_out_accuracy_is_high(spark, medium_source):
    labels_df = read_corpus_table(spark, medium_source, DOCUMENTS).select(
        "doc_id", "lang"
    )
    rows = predicted_languages(spark, medium_source).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_model_trained_on_empty_input_predicts_undetermined(spark, empty_corpus):
    untrained_model = train_language_model(
        make_df(spark, "text string, lang string", [])
    )
    predictions_df = with_language_predictions(
        make_documents_df(spark, [(1, "some words"), (2, None)]), untrained_model
    )
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0)] * 2
    assert predicted_languages(spark, empty_corpus).collect() == []
