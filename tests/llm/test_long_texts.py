"""Tests that every operator processes a text larger than one batch without truncating it."""

from __future__ import annotations

from hashlib import sha256

import pytest

from millwright.llm.batches import BATCH_BYTES
from millwright.llm.chat import format_conversations, with_audit_columns
from millwright.llm.class_model import score_texts, train_class_model
from millwright.llm.language import train_language_model, with_language_predictions
from millwright.llm.queries import (
    benchmark_overlap,
    byte_pair_round_trip,
    document_shards,
    line_quality_scores,
    near_duplicates,
    quality_verdicts,
    repeated_passages,
    stored_tokens,
)
from millwright.llm.tables import TEXTS, read_corpus_table
from tests.llm.corpus import (
    LONG_TEXT_SUFFIX,
    LONG_TEXT,
    make_documents_df,
    prose,
    split_words,
)
from tests.support import make_df

N_WORDS = len(split_words(LONG_TEXT))
N_LAST = len(split_words(LONG_TEXT_SUFFIX))
DIGEST = sha256(LONG_TEXT.encode()).hexdigest()

EXPECTED = {
    repeated_passages: {"n_words": N_WORDS, "n_removed": N_LAST},
    benchmark_overlap: {"n_words": N_WORDS, "n_hit": N_LAST},
    near_duplicates: {"component_id": 2},
    document_shards: {"size": len(LONG_TEXT.encode()) + 1},
    byte_pair_round_trip: {"decoded_sha256": DIGEST},
    quality_verdicts: {"n_words": N_WORDS, "kept": True},
    line_quality_scores: {"n_lines": LONG_TEXT.count("\n") + 1},
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_processes_entire_text(spark, long_corpus, query):
    assert len(LONG_TEXT) > BATCH_BYTES
    (row,) = (
        query(spark, long_corpus)
        .filter("doc_id = 2")
        .select(*EXPECTED[query])
        .collect()
    )
    assert row.asDict() == EXPECTED[query]


def test_all_tokens_are_stored(spark, long_corpus):
    _, long_doc, next_doc = sorted(stored_tokens(spark, long_corpus).collect())
    assert next_doc.start - long_doc.start == long_doc.n_tokens > N_WORDS


def test_all_words_are_counted_and_scored(spark, long_corpus):
    docs_df = read_corpus_table(spark, long_corpus, TEXTS).filter("doc_id = 2")
    (row,) = score_texts(
        docs_df, train_class_model(docs_df, n_classes=4, rounds=0)
    ).collect()
    assert row.n_tokens == row.n_known == N_WORDS + 1


def test_detects_language_switch_at_end_of_text(spark, long_corpus):
    train_df = make_df(
        spark,
        "text string, lang string",
        [(prose(0, 500, lang), lang) for lang in ("en", "ru")],
    )
    docs_df = read_corpus_table(spark, long_corpus, TEXTS).filter("doc_id = 2")
    (row,) = with_language_predictions(
        docs_df, train_language_model(train_df, passes=4, slot_bits=16)
    ).collect()
    assert (row.lang_pred, row.segments[-1]) == (
        "en",
        (len(LONG_TEXT) - len(LONG_TEXT_SUFFIX), len(LONG_TEXT) - 1, "ru"),
    )


def test_loss_covers_entire_assistant_response(spark):
    columns = [
        "doc_id AS conv_id",
        "1 AS branch",
        "0.0 AS branch_score",
        "0 AS turn",
        "'assistant' AS role",
        "text",
    ]
    (row,) = with_audit_columns(
        format_conversations(
            make_documents_df(spark, [(1, LONG_TEXT)]).selectExpr(*columns)
        )
    ).collect()
    assert row.loss_sha256 == DIGEST
