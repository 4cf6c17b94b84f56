"""Token stores hold token IDs in document order, in splittable ORC files that support data skipping."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.orc as orc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwright.llm.queries import stored_tokens
from millwright.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from millwright.llm.token_files import (
    read_token_store,
    with_ids_crc32,
    write_token_store,
)
from millwright.llm.words import WordCache
from millwright.operators.skew import MIN_CHUNK_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name, word_level", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_store_returns_token_ids_in_document_order(spark, tmp_path, name, word_level):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = make_documents_df(
        session, EDGE_CASE_ROWS, clashing=["ids", "part", "tie", "start"]
    )
    write_token_store(
        docs_df, str(tmp_path), resolve_tokenizer_path(name), 2, word_level=word_level
    )
    stored = with_ids_crc32(read_token_store(session, str(tmp_path))).collect()
    stored.sort(key=lambda row: row.start)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        (key, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for key, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, tuple(row.ids)) for row in stored], expected)
    assert [row.doc_id for row in stored] == sorted(
        (key for key, _ in EDGE_CASE_ROWS), key=lambda key: (key is None, key)
    )
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in stored
    )
    assert len(list((tmp_path / "tokens").glob("*.orc"))) > 1


def test_stripes_are_read_in_parallel_and_row_groups_are_skipped(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    docs_df = make_documents_df(session, [(2 * i, prose(i, 20)) for i in range(8000)])
    write_token_store(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        word_level=True,
        stripe_bytes=100_000,
    )
    (file,) = (tmp_path / "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).row_index_stride == 1000

    def count_scanned_rows(doc_id: int) -> int:
        matched_df = read_token_store(session, str(tmp_path), [doc_id])
        assert len(matched_df.collect()) == (doc_id % 2 == 0)
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert 0 < count_scanned_rows(5000) <= 1000
    assert (
        count_scanned_rows(5001) == 0
    ), "only a Bloom filter can rule out an id between two stored ones"

    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    partition_counts = (
        read_token_store(session, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 2
        and sum(n_rows for _, n_rows in partition_counts) == 8000
    )


def test_heavily_duplicated_row_is_distributed_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "25")
    rows = [(1, "oil"), *[(2, "oil")] * 400, (3, "oil")]
    write_token_store(
        make_documents_df(session, rows, clashing=["id"]),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    stored = (
        read_token_store(session, str(tmp_path)).select("doc_id", "start").collect()
    )
    assert sorted(stored) == [(key, 2 * i) for i, (key, _) in enumerate(rows)]
    assert (
        max(orc.ORCFile(file).nrows for file in (tmp_path / "tokens").glob("*.orc"))
        < len(rows) / 4
    )


def test_word_cache_returns_correct_results_after_eviction():
    cache = WordCache(most_bytes=400)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    for size in range(1, 40):
        words = [b"the", b"x" * size]
        assert cache.results(
            pa.array(words, pa.large_binary()), compute_lengths
        ).to_pylist() == [3, size]
    assert cache_misses.count(b"the") == 1


def test_empty_corpus_produces_empty_store(spark, empty_corpus):
    assert stored_tokens(spark, empty_corpus).collect() == []
