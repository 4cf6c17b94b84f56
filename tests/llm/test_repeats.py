"""Anchor-based span deduplication finds the same duplicates as a brute-force comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millwright.llm.queries import repeated_passages
from millwright.llm.repeats import remove_duplicate_spans
from tests.llm.corpus import make_documents_df, split_words
from tests.support import assert_same_rows, run_statement


def reference_retained_words(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {
        ngram: doc_id
        for doc_id, text in sorted(rows, reverse=True)
        for ngram in get_ngrams(text)
    }
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(removed), tuple(
            word for i, word in enumerate(split_words(text)) if i not in removed
        )


@pytest.mark.parametrize(
    "window, alphabet, crowd",
    [(13, "ab", 1000), (13, "ab", 30), (6, "abcd", 2), (1, "abc", 9)],
)
def test_dense_duplicates_match_brute_force_at_every_alignment(
    spark, window, alphabet, crowd
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(120), " ".join(rng.choices(alphabet, k=rng.randrange(70))))
        for _ in range(150)
    ]
    deduped = remove_duplicate_spans(
        make_documents_df(spark, rows), window, chunk_bytes=300, crowd=crowd
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_removed, tuple(split_words(row.text))) for row in deduped],
        reference_retained_words(rows, window),
    )


def test_removes_entire_duplicate_span_and_preserves_other_bytes(spark):
    passage = [f"w{i}" for i in range(60)]
    rows = [
        (1, "first " + " ".join(passage)),
        (2, "\tKeep  é\n" + "\r\n".join(passage[3:55]) + "  this "),
        (3, " ".join(passage[:12]) + " too  short"),
        (4, " ".join(passage).upper()),
        (5, None),
    ]
    docs_df = make_documents_df(
        spark, rows, clashing=["chunk", "others", "N_WORDS", "a.b"]
    )
    deduped = sorted(remove_duplicate_spans(docs_df).collect())
    assert [row.text for row in deduped] == [
        rows[0][1],
        "\tKeep  é\n  this ",
        rows[2][1],
        rows[3][1],
        None,
    ]
    assert [row.removed_spans for row in deduped] == [[], [(2, 54)], [], [], []]
    assert tuple(deduped[0])[2:] == ("junk", "junk", "junk", 61, 0, [])


def test_arrow_incompatible_columns_pass_through(spark):
    interval_exprs = [
        "make_ym_interval(int(doc_id), -14) AS age",
        "map(1, array(make_interval(1, 2, 3, 4, 5, 6, 7.5))) AS gaps",
    ]
    duplicate_fields_expr = "named_struct('x', 1, 'x', INTERVAL 3 YEARS) AS twins"
    docs_df = make_documents_df(spark, [(1, "a b"), (None, "c")]).selectExpr(
        "*", *interval_exprs, duplicate_fields_expr, "NULL AS nothing"
    )
    deduped_df = remove_duplicate_spans(docs_df).select(*docs_df.columns)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        *[df.selectExpr("string(struct(*))").collect() for df in (deduped_df, docs_df)]
    )


def test_heavily_duplicated_row_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(1, "a b c"), *[(2, "a b c d e f")] * 400, (3, "d e f g")]
    deduped = remove_duplicate_spans(
        make_documents_df(session, rows, clashing=["id"]), window=3, chunk_bytes=200
    )
    deduped = deduped.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [(row.doc_id, row.n_removed, tuple(split_words(row.text))) for row in deduped],
        reference_retained_words(rows, 3),
    )
    assert {row.id for row in deduped} == {"junk"}
    assert max(Counter(row.task for row in deduped).values()) < len(rows) / 3


@pytest.mark.parametrize("corpus", ["small_source", "odd_corpus", "empty_corpus"])
def test_repeated_passages_matches_reference_sql(spark, request, corpus):
    source = request.getfixturevalue(corpus)
    result_df, (columns, expected) = repeated_passages(spark, source), run_statement(
        "repeated_passages", source
    )
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def test_all_three_passes_reuse_one_scan_and_shuffle(spark, small_source):
    result_df = repeated_passages(spark, small_source)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
