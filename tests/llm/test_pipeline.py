"""Tests that every corpus pipeline stage takes effect and clean documents pass through unchanged."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from millwright.llm.tables import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.llm.conftest import write_corpus
from tests.llm.corpus import (
    LONG_TEXT_SUFFIX,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
)


def test_removes_only_low_quality_duplicate_and_benchmark_text(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 150) for doc_id in range(40)}
    # Synthetic low-quality documents: prose with a run of symbols after every word.
    low_quality = {
        doc_id: prose(doc_id, 150).replace(" ", "### ") for doc_id in (50, 51, 52)
    }
    unique_prefix = prose(60, 200)
    unique_suffix = prose(61, 200)
    question = prose(62, 24).removesuffix(".")
    dirty = {
        70: clean[1].replace(" ", "  "),
        71: f"{unique_prefix} {prose(2, 60)}",
        72: f"{question}; {unique_suffix}",
        73: None,
    }
    labels = [*[(doc_id, 1) for doc_id in range(30)], (50, 0), (51, 0)]
    corpus = write_corpus(
        tmp_path, {**clean, **low_quality, **dirty}.items(), labels, [("1", question)]
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded = sorted(
        (row.doc_id, tokenizer.decode(row.ids)) for row in run(spark, corpus).collect()
    )
    assert decoded == [
        *clean.items(),
        (71, f"{unique_prefix} "),
        (72, f"; {unique_suffix}"),
    ]


def test_each_stage_handles_edge_cases_and_preserves_other_columns(spark, odd_corpus):
    conflicting_columns = [
        "given",
        "kept",
        "n_words",
        "n_removed",
        "n_hit",
        "clean_text",
        "fingerprint",
        "ids",
        "a.b",
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, conflicting_columns).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for _, apply_stage in STAGES[:-1]:
        result_df = apply_stage(spark, docs_df, odd_corpus)
        rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes and 0 < len(rows) < len(
            EDGE_CASE_ROWS
        )
        assert all(row[name] == "junk" for row in rows for name in conflicting_columns)
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
    assert len(STAGES[-1][1](spark, docs_df, odd_corpus).collect()) == len(
        EDGE_CASE_ROWS
    )


def test_failed_run_resumes_unless_corpus_changed(spark, tmp_path, monkeypatch):
    stage_calls = []

    def make_spy_stage(name):
        def apply_stage(spark, docs, sf_dir):
            stage_calls.append(name)
            return (
                docs.withColumn("text", F.raise_error("stopped").cast("string"))
                if len(stage_calls) == 2
                else docs
            )

        return name, apply_stage

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [make_spy_stage("first"), make_spy_stage("second")]
    )
    corpus = write_corpus(tmp_path / "in", [(1, "one")])
    destination = str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped"):
        run(spark, corpus, destination)
    for _ in range(2):
        assert [row.text for row in run(spark, corpus, destination).collect()] == [
            "one"
        ]
    assert stage_calls == ["first", "second", "second"]

    write_corpus(tmp_path / "in", [(1, "another")])
    assert [row.text for row in run(spark, corpus, destination).collect()] == [
        "another"
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert run(spark, empty_corpus).collect() == []


def test_removes_only_duplicate_suffix_from_text_larger_than_batch(spark, long_corpus):
    digests = dict(run(spark, long_corpus).select("doc_id", "decoded_sha256").collect())
    expected_texts = {
        1: prose(12, 60, "de") + " .",
        2: LONG_TEXT.removesuffix(LONG_TEXT_SUFFIX),
    }
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }
