"""Queries that run each operator on a full corpus with production settings and return compact reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.bpe import encode_texts
from millwright.llm.chat import format_conversations, with_audit_columns
from millwright.llm.class_model import score_texts, train_class_model
from millwright.llm.decontamination import find_contamination
from millwright.llm.hard_negatives import mine_hard_negatives
from millwright.llm.language import train_language_model, with_language_predictions
from millwright.llm.line_quality import (
    train_line_model,
    with_line_quality,
    with_line_statistics,
)
from millwright.llm.merkle import Manifest
from millwright.llm.quality import (
    fit_quality_model,
    with_rule_statistics,
    with_quality_predictions,
)
from millwright.llm.repeats import remove_duplicate_spans
from millwright.llm.reply_trees import select_top_branches, turns_to_messages
from millwright.llm.sharding import read_shards, write_shards
from millwright.llm.simhash import near_duplicate_groups
from millwright.llm.tables import (
    BENCHMARK,
    BYTE_TOKENIZER,
    CONVERSATIONS,
    DOCUMENTS,
    FULL_DOCUMENTS,
    QUALITY_LABELS,
    TEXTS,
    WORD_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
)
from millwright.llm.token_files import (
    read_token_store,
    with_ids_crc32,
    write_token_store,
)
from millwright.workspace import new_scratch_folder, stage

END_OF_DOCUMENT_ID = 2
ANCHOR_ID_MODULUS = 50
MIN_GOOD_SCORE = 0.3


def stored_tokens(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write word-level token ids as ORC, then read them back to report each document's offset and checksum."""
    output_path = destination or new_scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    write_token_store(
        read_corpus_table(spark, source, TEXTS),
        output_path,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        word_level=True,
    )
    return with_ids_crc32(read_token_store(spark, output_path)).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate spans of 13+ words, and report each document's removed word count and a digest of the rest."""
    deduplicated = remove_duplicate_spans(
        read_corpus_table(spark, source, TEXTS), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(_text_or_empty(), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash over 4-word shingles and its near-duplicate group (Hamming distance up to 4)."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, source, TEXTS), shingle=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    docs = read_corpus_table(spark, source, TEXTS)
    benchmark = read_corpus_table(spark, source, BENCHMARK)
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def class_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a class bigram model trained on four fifths of them."""
    docs = read_corpus_table(spark, source, TEXTS)
    held_out = _is_held_out(folds=5)
    model = train_class_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_shards(
    spark: SparkSession, source: str, destination: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Write shards clustered by language, source and size, then read them back to report each document's position.

    Shards are balanced by row count, so ``law`` is ``rows``. Adding a shard moves every boundary, so ``grown_shard``
    is null.
    """
    output_path = destination or new_scratch_folder(spark)
    docs = read_corpus_table(spark, source, DOCUMENTS).withColumn(
        "size", F.octet_length(_text_or_empty()).cast("long") + 1
    )
    dimensions = ["lang", "source", "size"]
    write_shards(
        docs,
        output_path,
        dimensions,
        ties=["text", "doc_id"],
        n_shards=n_shards,
        row_bytes=F.col("size"),
    )
    return read_shards(spark, output_path).select(
        "doc_id",
        "size",
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hilbert_index",
    )


def byte_pair_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document with the byte-level tokenizer, and report digests of both."""
    docs = read_corpus_table(spark, source, TEXTS)
    encoded = encode_texts(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's statistics and whether it passes the hard rules and a forest calibrated on ``labels``."""
    statistics = stage(
        with_rule_statistics(read_corpus_table(spark, source, TEXTS)).drop("text")
    )
    model = fit_quality_model(
        statistics, read_corpus_table(spark, source, QUALITY_LABELS)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_quality_predictions(statistics, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def formatted_conversations(
    spark: SparkSession, source: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including ``extra_turns``, and report digests computed from the texts and masks."""
    turns = read_corpus_table(spark, source, CONVERSATIONS)
    if extra_turns is not None:
        turns = turns.unionByName(CONVERSATIONS.conform(extra_turns))
    audited = with_audit_columns(
        format_conversations(select_top_branches(turns_to_messages(turns)))
    )
    formatted_chars = F.length("formatted").cast("long").alias("formatted_chars")
    return audited.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        formatted_chars,
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a CRF trained on two thirds of the documents."""
    docs = read_corpus_table(spark, source, DOCUMENTS)
    held_out = _is_held_out(folds=3)
    predictions = with_language_predictions(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    n_segments = F.size("segments").cast("long").alias("n_segments")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_segments
    )


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine the top 3 hard negatives for each of the top 5 positives of every 50th id.

    A negative must score between 50% and 95% of its positive.
    """
    negatives = mine_hard_negatives(
        embeddings,
        F.col("vec_id") % ANCHOR_ID_MODULUS == 0,
        5,
        3,
        percent=(50, 95),
        scale=256,
    )
    return negatives.drop("positive_rank")


def line_quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a line-level CRF trained on four fifths of the labels."""
    statistics = stage(
        with_line_statistics(read_corpus_table(spark, source, TEXTS)).drop("text")
    )
    held_out = _is_held_out(folds=5, fold=0)
    model = train_line_model(
        statistics, read_corpus_table(spark, source, QUALITY_LABELS).filter(~held_out)
    )
    return with_line_quality(statistics, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
        F.size("line_scores").cast("long").alias("n_lines"),
    )


def verified_documents(
    spark: SparkSession,
    source: str,
    docs_copy: DataFrame | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Write a Merkle manifest with a subroot per language, and verify ``docs_copy`` (default: the source documents)."""
    docs = read_corpus_table(spark, source, FULL_DOCUMENTS)
    manifest = Manifest(
        spark,
        destination or new_scratch_folder(spark),
        FULL_DOCUMENTS.columns,
        part="lang",
        arity=8,
    )
    manifest.write(docs)
    results = manifest.verify(docs if docs_copy is None else docs_copy)
    proof_digest = F.sha2(F.array_join("proof.siblings", ""), 256).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def _is_held_out(folds: int, fold: int = 1) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
