"""Benchmark decontamination: find benchmark items inside longer texts.

A text is read in windows of as many words as an item has; a text with fewer
words is one window, so an item that lacks its end is found too.  Windows and items
get 64-bit SimHash fingerprints of their word shingles.  The items'
fingerprints are indexed by block: two fingerprints that differ in at most
``RADIUS`` bits differ in few bits of at least one block, so looking up each
block's near values finds every item within the radius.  Each find is then
verified by the exact weighted similarity of the two shingle multisets.

Fingerprints 0.8 alike may differ in so many bits that blocks alone rule out few
items, so two exact conditions come first.  A window needs enough shingles that
occur in any item.  And it must hold one of the item's rarest shingles: what is 0.8
alike can't lack all of the rarest fifth.  Only windows around those are compared
with the item, which keeps time and memory near the size of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.columns import free_name
from vellum.llm.shingles import shingle_hashes, word_hashes
from vellum.session import work_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Items 0.8 alike differ in about 10 of 64 bits; 23 or more have odds below one in 100,000.
RADIUS = 23
BLOCKS = 8
# Which differences of two blocks leave room for fingerprints within the radius.
NEAR_BYTES = np.array([bin(v).count("1") <= RADIUS // BLOCKS for v in range(256)])
# Windows whose fingerprints are held at a time.
WINDOWS_AT_ONCE = 4_096
# Items looked up in one pass over the documents: a few hundred MB of index at most.
ITEMS_PER_PASS = 20_000

MATCH_TYPE = "array<struct<item_id:bigint,first_word:int,n_words:int,similarity:double>>"


def fingerprints(shingles: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every run of ``width`` consecutive shingles."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.zeros((len(bits) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(sums[width:] - sums[:-width] > 0, axis=1).view("<u8").ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total weight of two shingle multisets; a shingle weighs as often as it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(place[: len(a)], minlength=len(values))
    y = np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Benchmark items of one length, indexed by rare shingle and by fingerprint block."""

    def __init__(self, n_words: int, items: list[tuple[int, np.ndarray]]):
        self.n_words, self.items = n_words, items
        self.width = min(SHINGLE_WORDS, n_words)
        self.n_shingles = n_words - self.width + 1
        self.prints = np.array([fingerprints(s, self.n_shingles)[0] for _, s in items], dtype="<u8")
        self.blocks = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        # A match lacks at most this many of an item's shingles, so it holds one of the rarest of one more.
        rare = int(self.n_shingles * (1 - MIN_SIMILARITY) + 1e-9) + 1
        shingles = np.concatenate([s for _, s in items])
        values, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        frequency = counts[place].reshape(len(items), -1)
        chosen = np.argsort(frequency, axis=1, kind="stable")[:, :rare]
        keys = np.take_along_axis(shingles.reshape(len(items), -1), chosen, axis=1).ravel()
        owners = np.repeat(np.arange(len(items)), chosen.shape[1])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]

    def candidates(self, shingles: np.ndarray, hits: np.ndarray) -> dict[int, np.ndarray]:
        """For each item with a rare shingle in the text, where such shingles stand."""
        places = np.flatnonzero(hits)
        low, high = np.searchsorted(self.keys, shingles[places]), np.searchsorted(self.keys, shingles[places], side="right")
        found = defaultdict(list)
        for at, a, b in zip(places[high > low], low[high > low], high[high > low]):
            for owner in self.owners[a:b]:
                found[int(owner)].append(at)
        return {owner: np.unique(at) for owner, at in found.items()}

    def search(self, shingles: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Item, first word and similarity of the best matching window for each item found."""
        size = min(self.n_shingles, len(shingles))
        if size < self.n_shingles * MIN_SIMILARITY - 1e-9:
            return
        total = np.concatenate([[0], np.cumsum(hits)])
        # With k known shingles of m, a window is at most k / (m + n - k) like any item of n.
        known = total[size:] - total[:-size]
        enough = known * (1 + MIN_SIMILARITY) >= (size + self.n_shingles) * MIN_SIMILARITY - 1e-9
        if not enough.any():
            return
        for item, places in self.candidates(shingles, hits).items():
            best = 0, 0.0
            # Windows that hold one of the places, in stretches without a gap.
            for stretch in np.split(places, np.flatnonzero(np.diff(places) >= size) + 1):
                first, last = max(int(stretch[0]) - size + 1, 0), min(int(stretch[-1]), len(enough) - 1)
                for start in range(first, last + 1, WINDOWS_AT_ONCE):
                    stop = min(start + WINDOWS_AT_ONCE, last + 1)
                    if best[1] < 1.0 and enough[start:stop].any():
                        best = max(best, self._best_window(shingles, item, start, stop, size, enough), key=lambda b: b[1])
            if best[1] >= MIN_SIMILARITY:
                yield self.items[item][0], *best

    def _best_window(self, shingles: np.ndarray, item: int, start: int, stop: int, size: int, enough: np.ndarray) -> tuple[int, float]:
        """The window most like the item among those that start in a stretch of the text."""
        prints = fingerprints(shingles[start : stop + size - 1], size)
        near = (NEAR_BYTES[prints.view(np.uint8).reshape(-1, BLOCKS) ^ self.blocks[item]]).any(axis=1)
        distance = np.bitwise_count(prints ^ self.prints[item])
        windows = np.flatnonzero(near & (distance <= RADIUS) & enough[start:stop])
        best = 0, 0.0
        for w in windows[np.argsort(distance[windows], kind="stable")]:
            likeness = weighted_similarity(shingles[start + w : start + w + size], self.items[item][1])
            if likeness > best[1]:
                best = int(start + w), likeness
            if likeness == 1.0:
                break
        return best


class KnownShingles:
    """All items' shingles of one width; most others are ruled out by their first 20 bits."""

    def __init__(self, shingles: np.ndarray):
        self.sorted = np.unique(shingles)
        self.sieve = np.zeros(1 << 20, dtype=bool)
        self.sieve[self.sorted >> np.uint64(44)] = True

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        hits = self.sieve[shingles >> np.uint64(44)]
        maybe = np.flatnonzero(hits)
        if len(maybe):
            places = np.minimum(np.searchsorted(self.sorted, shingles[maybe]), len(self.sorted) - 1)
            hits[maybe] = self.sorted[places] == shingles[maybe]
        return hits


def build_indexes(items: list[tuple[int, str]]) -> list[tuple[int, KnownShingles, list[ItemIndex]]]:
    """For each shingle width: all items' shingles, and one index per item length."""
    by_length = defaultdict(list)
    for item_id, text in items:
        words = word_hashes(text)
        if len(words):
            by_length[len(words)].append((item_id, shingle_hashes(words, SHINGLE_WORDS)))
    by_width = defaultdict(list)
    for n_words, same in sorted(by_length.items()):
        by_width[min(SHINGLE_WORDS, n_words)].append(ItemIndex(n_words, same))
    return [(w, KnownShingles(np.concatenate([s for x in found for _, s in x.items])), found) for w, found in by_width.items()]


def find_items(text: str | None, indexes: list[tuple[int, KnownShingles, list[ItemIndex]]]) -> list[dict]:
    """Benchmark items in a whole text, each with its best window."""
    words, found = word_hashes(text), []
    for width, known, same in indexes:
        if len(words) < width:
            continue
        shingles = shingle_hashes(words, width)
        hits = known.holds(shingles)
        if hits.any():
            for index in same:
                for item_id, start, likeness in index.search(shingles, hits):
                    found.append({"item_id": item_id, "first_word": start, "n_words": min(index.n_words, len(words)), "similarity": likeness})
    return sorted(found, key=lambda m: (m["first_word"], m["item_id"]))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with an array column ``benchmark_items`` (``benchmark_items_`` if taken).

    Each entry names an item whose words stand in the text with a weighted
    similarity of 0.8 or more on five-word shingles, and where.  Every row
    comes back once; null and empty texts hold no item, and neither do items
    without words match anything.  Repeated items are all reported.

    A benchmark of more than ``ITEMS_PER_PASS`` items is read in several passes, each
    with a job of its own over the texts, so that neither the driver nor a task holds
    more items than that.
    """
    name = free_name(docs, "benchmark_items")
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    if passes == 1:
        return docs.withColumn(name, _searcher(items)(F.col(text)))
    row = free_name(docs, "_row")
    numbered = _stage(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    found = None
    for k in range(passes):
        search = _searcher(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k))
        matches = numbered.select(F.col(row).alias("_found"), F.explode(search(F.col(text))).alias("match"))
        matches = _stage(matches, f"pass-{k}")
        found = matches if found is None else found.unionByName(matches)
    place = F.struct("match.first_word", "match.item_id", "match")
    matches = found.groupBy("_found").agg(F.transform(F.sort_array(F.collect_list(place)), lambda m: m["match"]).alias(name))
    joined = numbered.join(matches, F.col(row) == F.col("_found"), "left").drop(row, "_found")
    return joined.withColumn(name, F.coalesce(name, F.array().cast(MATCH_TYPE)))


def _stage(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, f"benchmark-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _searcher(items: DataFrame):
    indexes = build_indexes([(r["id"], r["text"]) for r in items.collect()])

    @F.pandas_udf(MATCH_TYPE)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_items(t, indexes) for t in texts], dtype=object)

    return search
