"""Ranked lexical search: the best documents for each query text, by Block-Max MaxScore.

A term is weighted by how few documents hold it, and its part of a document's
score grows with its count there and shrinks with the document's length.  All
scores are 64-bit integers, so results don't depend on the order of additions.

1. One pass over the documents counts the queries' terms in each whole text.
2. Documents are dealt into shards.  A shard's index holds, for each term, its
   postings in compressed blocks, each with the highest score part in it.
3. Each shard answers every query.  Term lists are ordered by their highest
   part.  Documents that stand only in lists whose parts can't add up to a place
   among the best so far are never looked at.  The other lists (the essential
   ones) give candidates, and the block maxima of the rest rule most of these out
   before a block is unpacked.
4. The best of all shards are merged.

Queries are taken in passes of bounded size, each with its own pass over the
documents; only the queries' terms and one row of counts for each reach the driver.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import work_path

# Score parts of a term: WEIGHT_SCALE * count / (COUNT_SCALE * count + LENGTH_SCALE * m), where m is
# 100 for a document of average length, of which LENGTH_SHARE depends on the length.
WEIGHT_SCALE, COUNT_SCALE, LENGTH_SCALE, LENGTH_SHARE = 1_000_000_000, 1_000, 12, 25

SHARD_DOCUMENTS = 32_768
BLOCK_POSTINGS = 128
WINDOW_DOCUMENTS = 4_096
TERMS_PER_PASS = 1_000_000

# Terms in UTF-8: runs of digits, letters and non-ASCII characters.
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text, with A-Z lowered; none for a null text."""
    return _TERM.findall(text.translate(_LOWER)) if text else []


def search(documents: DataFrame, queries: DataFrame, best: int = 20, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``best`` documents for each row of ``queries``: its id, ``rank`` from 1, the document's id and ``score``.

    Only documents with a score above 0 are returned, fewer than ``best`` where
    there are fewer.  Equal scores are ordered by id, rows without one last.  Rows
    are told apart whatever their ids: equal documents are ranked one after the
    other, and a query that comes twice is answered twice.  Texts without terms,
    null or empty ones included, find nothing and are never found.
    """
    spark = documents.sparkSession
    asked = _written(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id).alias("id"), F.col(text).cast("binary").alias("text")))
    characters = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = int(characters // TERMS_PER_PASS) + 1
    found = []
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).select("query", "text").collect()
        found.append(_search_pass(documents, {r["query"]: Counter(terms_of(r["text"])) for r in rows}, best, doc_id, text))
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"), "row")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    ids = asked.select("query", "id")
    return ranked.join(ids, "query").select(F.col("id").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")


def _written(df: DataFrame) -> DataFrame:
    path = work_path(df.sparkSession, "search")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _search_pass(documents: DataFrame, queries: dict[int, Counter], best: int, doc_id: str, text: str) -> DataFrame:
    """The best documents of each shard for each query."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in queries.values() for t in terms}))}
    source = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("bigint").alias("doc"), F.col(text).cast("binary").alias("text"))
    counted = _written(source.mapInArrow(_counter(vocabulary), "row bigint, doc bigint, length bigint, terms array<int>, counts array<int>"))
    n, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros(len(vocabulary), np.int64)
    for term, documents_with in held.items():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * documents_with + 1)))
    shards = max(1, -(-n // SHARD_DOCUMENTS))
    dealt = counted.where(F.size("terms") > 0).withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    index = dealt.groupBy("shard").applyInArrow(_indexer(n, total, weights), _INDEX)
    wanted = {q: {vocabulary[t]: times for t, times in terms.items()} for q, terms in queries.items()}
    return _written(index.groupBy("shard").applyInArrow(_searcher(wanted, best), "query bigint, row bigint, doc bigint, score bigint"))


def _counter(vocabulary: dict[bytes, int]):
    """Count the terms of ``vocabulary`` in each text that has any term."""

    def count(batches):
        for batch in batches:
            rows, docs, lengths, terms, counts = [], [], [], [], []
            for row, doc, text in zip(batch["row"].to_pylist(), batch["doc"].to_pylist(), batch["text"]):
                words = terms_of(text.as_py())
                if words:
                    known = Counter(words)
                    known = {vocabulary[w]: c for w, c in known.items() if w in vocabulary}
                    rows.append(row), docs.append(doc), lengths.append(len(words))
                    terms.append(list(known)), counts.append(list(known.values()))
            columns = [pa.array(rows, pa.int64()), pa.array(docs, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc", "length", "terms", "counts"])

    return count


# --------------------------------------------------------------------------- index

# Postings of term -1 are the shard's documents themselves: row numbers and ids, by place.
_INDEX = "shard int, term int, first int, last int, highest bigint, postings binary"
_NO_ID = np.iinfo(np.int64).max


def _pack(*columns: np.ndarray) -> bytes:
    return zlib.compress(np.concatenate([c.astype(np.int64) for c in columns]).tobytes(), 1)


def _unpack(postings: bytes) -> tuple[np.ndarray, np.ndarray]:
    first, second = np.frombuffer(zlib.decompress(postings), np.int64).reshape(2, -1)
    return first, second


def _indexer(n: int, total: int, weights: np.ndarray):
    """Turn a shard's documents into posting blocks with their highest score parts."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("row", "ascending")])  # null ids last
        sizes = np.diff(table["terms"].combine_chunks().offsets.to_numpy())
        place = np.repeat(np.arange(len(sizes)), sizes)
        terms = table["terms"].combine_chunks().flatten().to_numpy()
        counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = (100 - LENGTH_SHARE) + (LENGTH_SHARE * table["length"].to_numpy() * n) // total
        parts = weights[terms] * ((WEIGHT_SCALE * counts) // (COUNT_SCALE * counts + LENGTH_SCALE * m[place]))
        order = np.lexsort((place, terms))
        terms, place, parts = terms[order], place[order], parts[order]
        bounds = np.flatnonzero(np.diff(terms, prepend=-1, append=-1))
        blocks = [("shard", -1, 0, len(sizes) - 1, 0, _pack(table["row"].to_numpy(), table["doc"].fill_null(_NO_ID).to_numpy()))]
        for start, end in zip(bounds[:-1], bounds[1:]):
            for at in range(start, end, BLOCK_POSTINGS):
                cut = slice(at, min(at + BLOCK_POSTINGS, end))
                blocks.append(("shard", terms[at], place[cut][0], place[cut][-1], parts[cut].max(), _pack(place[cut], parts[cut])))
        _, term, first, last, highest, postings = zip(*blocks)
        columns = [pa.array([key[0].as_py()] * len(blocks), pa.int32()), *[pa.array(c, pa.int32()) for c in (term, first, last)], pa.array(highest, pa.int64()), pa.array(postings, pa.binary())]
        return pa.Table.from_arrays(columns, ["shard", "term", "first", "last", "highest", "postings"])

    return build


# --------------------------------------------------------------------------- search


@dataclass
class TermList:
    """The posting blocks of one term, unpacked when first needed."""

    first: np.ndarray
    last: np.ndarray
    highest: np.ndarray
    packed: list[bytes]
    unpacked: dict[int, tuple[np.ndarray, np.ndarray]]

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.unpacked:
            self.unpacked[number] = _unpack(self.packed[number])
        return self.unpacked[number]


def best_documents(lists: list[tuple[TermList, int]], documents: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``best`` documents for term lists with their number of mentions in the query.

    Documents stand in the order that breaks ties, so of equal scores the first are kept.
    """
    lists = sorted(lists, key=lambda entry: entry[0].highest.max() * entry[1])
    reach = np.cumsum([0] + [int(t.highest.max()) * times for t, times in lists])  # of the lists before each
    top_places, top_scores, enough = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for low in range(0, documents, WINDOW_DOCUMENTS):
        high = min(low + WINDOW_DOCUMENTS, documents)
        essential = int(np.searchsorted(reach[1:], enough))  # lists before it can't reach ``enough`` together
        scores = np.zeros(high - low, np.int64)
        for term, times in lists[essential:]:
            for b in range(np.searchsorted(term.last, low), np.searchsorted(term.first, high)):
                places, parts = term.block(b)
                inside = (places >= low) & (places < high)
                scores[places[inside] - low] += parts[inside] * times
        candidates = np.flatnonzero(scores)
        found = scores[candidates]
        for i in range(essential - 1, -1, -1):
            term, times = lists[i]
            hopeful = found + reach[i + 1] >= enough
            candidates, found = candidates[hopeful], found[hopeful]
            if not len(candidates):
                break
            block = np.minimum(np.searchsorted(term.last, candidates + low), len(term.last) - 1)
            most = np.where((term.first[block] <= candidates + low) & (candidates + low <= term.last[block]), term.highest[block] * times, 0)
            hopeful = found + most + reach[i] >= enough
            candidates, found, block, most = candidates[hopeful], found[hopeful], block[hopeful], most[hopeful]
            for b in np.unique(block[most > 0]):
                places, parts = term.block(b)
                mine = np.flatnonzero((block == b) & (most > 0))
                at = np.minimum(np.searchsorted(places, candidates[mine] + low), len(places) - 1)
                found[mine] += np.where(places[at] == candidates[mine] + low, parts[at] * times, 0)
        top_places, top_scores = np.concatenate([top_places, candidates + low]), np.concatenate([top_scores, found])
        keep = np.lexsort((top_places, -top_scores))[:best]
        top_places, top_scores = top_places[keep], top_scores[keep]
        if len(keep) == best:
            enough = int(top_scores[-1]) + 1  # later documents lose ties
    return top_places, top_scores


def _searcher(queries: dict[int, dict[int, int]], best: int):
    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("term", "ascending"), ("first", "ascending")])
        terms, first, last, highest = (table[c].to_numpy() for c in ("term", "first", "last", "highest"))
        postings = table["postings"].to_pylist()
        rows, docs = _unpack(postings[0])
        bounds = np.flatnonzero(np.diff(terms, prepend=-2, append=-2))
        lists = {int(terms[a]): TermList(first[a:b], last[a:b], highest[a:b], postings[a:b], {}) for a, b in zip(bounds[1:-1], bounds[2:])}
        found = []
        for query, wanted in queries.items():
            known = [(lists[t], times) for t, times in wanted.items() if t in lists]
            if known:
                places, scores = best_documents(known, len(rows), best)
                found.append((np.full(len(places), query), rows[places], docs[places], scores))
        query, row, doc, score = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        columns = [pa.array(query), pa.array(row), pa.array(doc, mask=doc == _NO_ID), pa.array(score)]
        return pa.Table.from_arrays(columns, ["query", "row", "doc", "score"])

    return answer
