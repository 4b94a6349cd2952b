"""The corpus operators applied to a folder of tables, each to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.balanced_shards import assign_shards
from vellum.llm.chat_format import format_chats
from vellum.llm.decontamination import find_benchmark_items
from vellum.llm.license_scan import scan_licences
from vellum.llm.near_duplicates import near_duplicate_groups
from vellum.llm.pieces import encode_pieces, load_transducer
from vellum.llm.quality_classifier import classify_quality
from vellum.llm.quality_rules import judge_quality
from vellum.llm.ranked_search import search
from vellum.llm.secret_scan import BASE_KINDS, scan_secrets
from vellum.llm.token_shards import read_token_digests, write_token_shards
from vellum.llm.vector_search import top_k
from vellum.session import work_path
from vellum.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule verdict and whether to keep each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"]
    return judge_quality(docs).select("doc_id", *[f"quality.{f}" for f in fields])


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licence.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents: one row per document and item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_items").alias("found")).select("doc_id", "found.*")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts per pattern, and the spans of every kind."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets.spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.col("secrets.base_sha256").alias("base_sha256"),
        F.col("secrets.written").alias("spans"),
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives its text back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    transducer = load_transducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = encode_pieces(docs, transducer)
    return found.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.ids", "pieces.restored")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, on four-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, width=4)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids written to shards, and each document's place and checksum read back from them."""
    path = work_path(spark, "token-shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_shards(read_table(spark, folder, "documents"), tokenizer, path)
    return read_token_digests(spark, path)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal document counts that keep equal texts together."""
    placed = assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of each document; its source is the host, its language section the path."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return classify_quality(docs, read_table(spark, folder, "labels"), F.col("source"), F.col("lang"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations' turns with recovered roles, in canonical form."""
    return format_chats(read_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    return top_k(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item's words best."""
    return search(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
