"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each text becomes a set of word shingles.  Texts with equal sets are one
   node from here on, so exact copies cost nothing more, however many there are.
2. MinHash signatures are cut into bands; nodes that share a band are candidates.
   With ``BANDS`` bands of ``BAND_ROWS`` values a pair 0.8 alike shares none with
   odds of about one in 100,000.
3. Candidates that hang together form a cluster.  Clusters are compared in cells
   of bounded size, a large one block against block, so no group is ever
   gathered in one task and no pairs are written out.
4. In a cell, signatures are compared a batch at a time.  After each batch a
   pair is dropped if the posterior chance that it is similar enough has fallen
   under ``MISS_PROBABILITY``.  Pairs that last are checked on their full sets.
5. A cell returns links that join all its similar texts, not every link.  The
   connected components of these links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.columns import free_name
from vellum.llm.shingles import shingle_set
from vellum.operators.graphs import connected_components
from vellum.session import work_path

BANDS, BAND_ROWS = 48, 7
SHINGLE_WORDS = 5
# 100 * shared shingles must reach this many times the shingles of both texts.
MIN_PERCENT = 80
MISS_PROBABILITY = 1e-6
BATCHES = (24, 48, 96, 192, 336)
# What one block of a cluster holds at most, on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 4096, 2_000_000

_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        part = low[at : at + 1024, None] * _FACTORS + _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band, different from band to band."""
    rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    keys = (rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) ^ (np.arange(BANDS, dtype=np.uint64) << np.uint64(58))
    return (keys * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def least_matches(percent: int, miss: float) -> dict[int, int]:
    """Matching values that a pair needs after each batch to stay in.

    With a uniform prior, the chance that similarity is at least ``t`` after
    ``m`` matches of ``n`` is that of at most ``m`` successes in ``n + 1``
    trials of chance ``t``.
    """
    t, needed = percent / 100, {}
    for n in BATCHES:
        chance, m = (1 - t) ** (n + 1), 0
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed[n] = m
    return needed


def link_cell(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a cell, as pairs of positions.

    ``blocks`` tells which of the cell's two blocks a set is from; if there are
    two, only sets of different blocks are compared.
    """
    needed = least_matches(percent, MISS_PROBABILITY)
    order = np.argsort([len(s) for s in sets], kind="stable")[::-1]
    sizes = np.array([len(sets[i]) for i in order])
    signatures = np.stack([minhash(sets[i]) for i in order])
    side = blocks[order]
    two = len(np.unique(side)) > 1
    group, links = np.arange(len(order)), []
    for i in range(len(order) - 1):
        later = np.arange(i + 1, len(order))
        rest = later[(group[later] != group[i]) & (100 * sizes[later] >= percent * sizes[i])]
        if two:
            rest = rest[side[rest] != side[i]]
        matches, done = np.zeros(len(rest), dtype=np.int64), 0
        for n in BATCHES:
            if not len(rest):
                break
            matches += (signatures[rest, done:n] == signatures[i, done:n]).sum(axis=1)
            stay = matches >= needed[n]
            rest, matches, done = rest[stay], matches[stay], n
        for j in rest:
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def _sign(width: int):
    @F.pandas_udf("n_shingles bigint, set_key binary, bands array<bigint>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = (shingle_set(t, width) for t in texts)
            rows = [(len(s), set_key(s), band_keys(minhash(s)) if len(s) else []) for s in sets]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])

    return sign


def _cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of each cell together, from rows sorted by cell."""
    held = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        cell = held["cluster"].astype(str) + held["low"].map(":{}".format) + held["high"].map(":{}".format)
        starts = np.flatnonzero((cell != cell.shift()).to_numpy())
        for a, b in zip(starts, starts[1:]):
            yield held.iloc[a:b]
        held = held.iloc[starts[-1] :] if len(starts) else None
    if held is not None and len(held):
        yield held


def _linker(width: int, percent: int):
    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in _cells(frames):
            nodes = cell["node"].to_numpy()
            if len(nodes) > 1:
                links = link_cell([shingle_set(t, width) for t in cell["text"]], cell["block"].to_numpy(), percent)
                if links:
                    yield pd.DataFrame([(nodes[a], nodes[b]) for a, b in links], columns=["u", "v"])

    return link


def _stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _least(doc_id: str, row: str) -> Column:
    """The least id and its first row; rows without an id come last."""
    return F.min(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"), F.col(row).alias("row")))


def _group_rows(source: DataFrame, width: int, percent: int) -> DataFrame:
    """The group of each row of ``source``, a written table with ``row`` (unique), ``doc_id`` and ``text``."""
    spark = source.sparkSession
    signed = source.select("row", "doc_id", _sign(width)("text").alias("s")).select("row", "doc_id", "s.*")
    # Rows without words are copies of each other only if they have the same id.
    blank = F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.concat(F.lit("row "), F.col("row").cast("string")))
    signed = _stage(signed.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")).otherwise(F.encode(blank, "UTF-8"))), "signed")

    nodes = signed.groupBy("set_key").agg(_least("doc_id", "row").alias("first"), F.max("n_shingles").alias("n_shingles"))
    nodes = _stage(nodes.select("set_key", "n_shingles", F.col("first.row").alias("node"), F.col("first.doc_id").alias("least_id")), "texts")
    first = signed.join(nodes, signed["row"] == nodes["node"], "left_semi")
    # Dealt out by band once, for both the count and the join.
    banded = first.select(F.col("row").alias("node"), F.explode("bands").alias("band")).repartition("band")
    shared = banded.groupBy("band").agg(F.min("node").alias("u"), F.max("node").alias("_last")).where("u < _last")
    candidates = banded.join(shared, "band").where("u < node").select("u", F.col("node").alias("v")).distinct()
    clusters = connected_components(spark, candidates)

    members = _stage(clusters.select("node", F.col("component").alias("cluster")).join(nodes.select("node", "n_shingles"), "node"), "members")
    size = F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = members.groupBy("cluster").agg(F.ceil(size).cast("int").alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cells = (
        source.join(placed.hint("merge"), source["row"] == placed["node"])  # grows with the corpus: never broadcast
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "block", "text")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
    )
    links = cells.mapInPandas(_linker(width, percent), "u bigint, v bigint")
    linked = connected_components(spark, links).select("node", "component").join(nodes.select("node", "least_id"), "node")
    firsts = linked.groupBy("component").agg(_least("least_id", "node").alias("first"))
    groups = linked.select("node", "component").join(firsts, "component").select("node", "first")

    alone = F.struct(F.col("least_id").isNull().alias("unnamed"), F.col("least_id").alias("doc_id"), F.col("node").alias("row"))
    named = nodes.join(groups, "node", "left").select("set_key", F.coalesce("first", alone).alias("first"))
    return (
        signed.drop("bands")
        .join(named, "set_key")
        .select("row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per document with the group that its text belongs to.

    Columns ``doc_id``, ``n_shingles`` (size of the text's set of
    ``width``-word shingles), ``component_id`` (the least id that similar texts
    connect it to, its own included; null if none of them has one) and ``kept``
    (true for one row of each group, one with that id).  A text with fewer words
    is one shingle.  A null, empty or blank text has none and is grouped only
    with others of its id.  Every row comes back, and ids play no part in
    finding groups: different texts with one id, or without, are different
    documents.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return _group_rows(_stage(source, "documents"), width, percent).drop("row")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that are near-duplicates of one that stays.

    One row of each group stays, of those with the least id, and every row that
    has no near-duplicate, whatever its id.
    """
    row = free_name(docs, "_row")
    numbered = _stage(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    source = numbered.select(F.col(row).alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    dropped = _group_rows(source, SHINGLE_WORDS, MIN_PERCENT).where(~F.col("kept")).select(F.col("row").alias(row))
    return numbered.join(dropped.hint("merge"), row, "left_anti").select(docs.columns)
