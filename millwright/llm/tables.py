"""Corpus table schemas and tokenizer path resolution."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType

from millwright.sources.schemas import INT, LONG, TEXT, Table
from millwright.sources.store import ParquetStore

DOCUMENTS = Table("documents", doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)
FULL_DOCUMENTS = Table(
    "documents", doc_id=LONG, source=TEXT, lang=TEXT, n_chars=LONG, text=TEXT
)
TEXTS = Table("documents", doc_id=LONG, text=TEXT)
QUALITY_LABELS = Table("labels", doc_id=LONG, quality=INT)
BENCHMARK = Table("benchmark", item_id=TEXT, text=TEXT)
CONVERSATIONS = Table("conversations", conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)
EMBEDDINGS = Table(
    "embeddings", vec_id=LONG, embedding=ArrayType(DoubleType()), label=LONG
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, corpus_dir: str, table: Table) -> DataFrame:
    """Read a table from ``corpus_dir``, selecting and casting columns to match its declared schema."""
    return table.conform(
        spark.read.parquet(ParquetStore(spark, corpus_dir).location(table))
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)
