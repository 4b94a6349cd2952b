"""The corpus pipeline: documents in, piece ids for training out.

Each stage is one operator of ``vellum.llm`` applied to everything the stage
before it kept.  All stages but the last return the columns that they got, whatever
their names.  Rows are told apart whatever their ids, so null and repeated ids do no harm.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.columns import free_name
from vellum.llm.decontamination import find_benchmark_items
from vellum.llm.near_duplicates import drop_near_duplicates
from vellum.llm.pieces import encode_pieces, load_transducer
from vellum.llm.quality_rules import judge_quality
from vellum.llm.secret_scan import scan_secrets
from vellum.session import work_path
from vellum.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts fail for having no words.  Repeated rows pass or fail together.
    """
    verdict = free_name(docs, "quality")
    return judge_quality(docs).where(F.col(verdict)["kept"]).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, repeated rows included.

    Null and empty texts are copies only of others with the same id.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark; null and empty texts hold none."""
    found = free_name(docs, "benchmark_items")
    return find_benchmark_items(docs, read_table(spark, folder, "benchmark")).where(F.size(found) == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark; null texts stay null."""
    found = free_name(docs, "secrets")
    clean = scan_secrets(docs).withColumn("text", F.coalesce(F.col(found)["redacted"], F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col(found)["redacted"].isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return clean.select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, none for a null or empty text.

    The model file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    transducer = load_transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(docs.select("doc_id", "text"), transducer).select("doc_id", "pieces.ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("piece_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``, each written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
