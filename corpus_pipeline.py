"""Pipeline from raw documents to token ids: quality filter, near-dedup, substring dedup, decontamination, encoding.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns, whatever their names. Texts are never truncated, and an empty input produces an empty
output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.batches import column_named
from millwright.llm.bpe import encode_texts
from millwright.llm.decontamination import find_contamination
from millwright.llm.quality import (
    fit_quality_model,
    predict_quality,
    with_rule_statistics,
)
from millwright.llm.repeats import remove_duplicate_spans
from millwright.llm.simhash import drop_near_duplicates
from millwright.llm.tables import (
    BENCHMARK,
    BYTE_TOKENIZER,
    QUALITY_LABELS,
    TEXTS,
    read_corpus_table,
    resolve_tokenizer_path,
)
from millwright.operators.key_filter import bloom_might_contain
from millwright.sources.store import ParquetStore
from millwright.workspace import (
    list_completed_outputs,
    new_scratch_folder,
    stage,
    staging_scope,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the hard rules or the isolation forest, including null and empty texts.

    Duplicate rows get the same result.
    """
    labels_df = read_corpus_table(spark, sf_dir, QUALITY_LABELS)
    labelled_df = TEXTS.conform(docs).filter(bloom_might_contain(labels_df, ["doc_id"]))
    with staging_scope(spark):
        model = fit_quality_model(
            stage(with_rule_statistics(labelled_df).drop("text")), labels_df
        )
    return _unpack_metadata(
        predict_quality(_pack_metadata(docs), model).filter("kept"), docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ``doc_id`` in each cluster.

    Repeated rows and null texts count as duplicates.
    """
    return drop_near_duplicates(docs, shingle=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document, and drop documents that lose all their words.

    Null and empty texts are unchanged. Rows with the same ``doc_id`` are not deduplicated against each other, and
    rows with a null ``doc_id`` are excluded from matching.
    """
    deduped_df = remove_duplicate_spans(_pack_metadata(docs), window=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _unpack_metadata(deduped_df, docs, was_cut=F.col("n_removed") > 0)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every word 10-gram found in ``benchmark``, and drop documents that lose all their words.

    Null and empty texts are unchanged. Rows are processed independently, so duplicate rows get the same result.
    """
    contamination_df = find_contamination(
        _pack_metadata(docs), read_corpus_table(spark, sf_dir, BENCHMARK), window=10
    )
    clean_df = contamination_df.filter("n_hit = 0 OR n_hit < n_words").withColumn(
        "text", F.col("clean_text")
    )
    return _unpack_metadata(clean_df, docs, was_cut=F.col("n_hit") > 0)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, with SHA-256 digests of the ids and of the decoded text.

    A null text produces no tokens.
    """
    encoded_df = encode_texts(
        docs.select("doc_id", "text"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Without a ``destination``, checkpoints last only as long as the application. With one, an interrupted run
    resumes after its last completed stage, or starts over if any corpus file has changed. Every stage attempt
    writes to a new subdirectory, so nothing is overwritten or deleted.
    """
    corpus = ParquetStore(spark, sf_dir)
    output_dir = (
        f"{destination}/{_corpus_fingerprint(corpus)}"
        if destination
        else new_scratch_folder(spark)
    )
    docs = spark.read.parquet(corpus.location(TEXTS))
    for stage_name, stage_func in STAGES:
        attempt_id = min(
            list_completed_outputs(spark, f"{output_dir}/{stage_name}"), default=None
        )
        if attempt_id is None:
            attempt_id = uuid.uuid4().hex
            with staging_scope(spark):
                stage_func(spark, docs, sf_dir).write.parquet(
                    f"{output_dir}/{stage_name}/{attempt_id}"
                )
        docs = spark.read.parquet(f"{output_dir}/{stage_name}/{attempt_id}")
    return docs


def _corpus_fingerprint(corpus: ParquetStore) -> str:
    """Hash the paths, sizes and modification times of the corpus files without reading their contents."""
    table_paths = [
        corpus.location(table) for table in (TEXTS, QUALITY_LABELS, BENCHMARK)
    ]
    files_df = corpus.spark.read.load(
        table_paths, "binaryFile", recursiveFileLookup=True
    )
    return files_df.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*map(column_named, docs.drop("text").columns)).alias("given"),
    )


def _unpack_metadata(
    result_df: DataFrame, docs: DataFrame, was_cut: Column | None = None
) -> DataFrame:
    """Restore the columns packed by :func:`_pack_metadata`, recomputing ``n_chars`` where ``was_cut`` is true."""
    columns = {
        name: F.col("text") if name == "text" else F.col("given")[name]
        for name in docs.columns
    }
    if was_cut is not None and "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(was_cut, length).otherwise(columns["n_chars"])
    return result_df.select(*[column.alias(name) for name, column in columns.items()])
