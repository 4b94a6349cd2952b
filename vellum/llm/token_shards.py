"""Token-id shards: raw id payloads with a minimal perfect hash index.

Documents are written in ascending order of their id, as one row per block of a
Parquet dataset.  A block holds

* ``payload``: the ids of its documents back to back, little-endian, two bytes
  each if the vocabulary allows it (``id_bytes``);
* ``doc_ids`` and ``offsets``: its documents in order, and where the ids of each
  begin; ``n_ids``: how many ids there are;
* ``seeds``, ``fingerprints``, ``places``: a minimal perfect hash of the keys.  A
  key's bucket gives a seed, the seed gives its slot, and the slot holds the
  key's fingerprint and its document's place in the block.  A lookup reads one
  entry of each, however many documents there are; a key that isn't there shows
  by its fingerprint;
* ``task``, ``start``: where the block stands among all blocks.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A block is closed once it holds this many ids or documents.
BLOCK_IDS, BLOCK_DOCS = 2_000_000, 10_000
# Text that is encoded together, so that what it repeats is encoded once.
PIECE_BYTES = 16 << 20
# What stands between two spaces or line feeds, with the space before it.
STRETCH = re.compile(r" ?\S+")
# How byte-level tokenizers of this family cut a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
MASK = (1 << 64) - 1

BLOCK_SCHEMA = (
    "task int, start bigint, n_ids bigint, first_id bigint, last_id bigint, id_bytes int, doc_ids array<bigint>, offsets array<bigint>,"
    "seeds array<int>, fingerprints array<bigint>, places array<int>, payload binary"
)


def key_hash(key: int, seed: int = 0) -> int:
    h = (key * 0x9E3779B97F4A7C15 + seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & MASK
    h = ((h ^ (h >> 30)) * 0xBF58476D1CE4E5B9) & MASK
    h = ((h ^ (h >> 27)) * 0x94D049BB133111EB) & MASK
    return h ^ (h >> 31)


def build_index(keys: dict[int, int]) -> tuple[list[int], list[int], list[int]]:
    """Seeds, fingerprints and places of a minimal perfect hash over ``keys`` (key to place).

    Buckets are placed largest first, each with the first seed that sends its
    keys to free slots.  A bucket of one key names its slot outright, as a
    negative seed.
    """
    n = len(keys)
    buckets: list[list[int]] = [[] for _ in range(n // 3 + 1)]
    for key in keys:
        buckets[key_hash(key) % len(buckets)].append(key)
    seeds, owner = [0] * len(buckets), [None] * n
    free = 0
    for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
        if len(buckets[b]) == 1:
            while owner[free] is not None:
                free += 1
            owner[free], seeds[b] = buckets[b][0], -free - 1
        elif buckets[b]:
            seed = 1
            while True:
                slots = {key_hash(key, seed) % n for key in buckets[b]}
                if len(slots) == len(buckets[b]) and all(owner[s] is None for s in slots):
                    break
                seed += 1
            for key in buckets[b]:
                owner[key_hash(key, seed) % n] = key
            seeds[b] = seed
    return seeds, [key_hash(key) >> 32 for key in owner], [keys[key] for key in owner]


def find_place(key: int, seeds, fingerprints, places) -> int | None:
    """The place of ``key``'s first document in its block, or None if the block has no such key."""
    if not len(places):
        return None
    seed = int(seeds[key_hash(key) % len(seeds)])
    slot = -seed - 1 if seed < 0 else key_hash(key, seed) % len(places)
    return int(places[slot]) if int(fingerprints[slot]) == key_hash(key) >> 32 else None


def _pick(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of ``ids`` with the numbers ``which`` one after the other, and where each begins and the last ends."""
    begins, sizes = starts[which], (ends - starts)[which]
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.repeat(begins - cuts[:-1], sizes) + np.arange(cuts[-1])], cuts


class StretchEncoder:
    """Encodes texts with a byte-level ``tokenizers`` file, each different word once.

    Such a tokenizer cuts a text into words, each with the single space before
    it, and encodes word by word.  So a text's ids are those of its stretches
    between spaces, and theirs those of their words.  Only different words go
    through the tokenizer, already cut and in its own alphabet of bytes, which
    saves most of its time.  Texts with any other white space are encoded whole,
    and so are all texts if the file's settings are others.
    """

    def __init__(self, tokenizer: str, dtype: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.word_tokenizer, self.dtype = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer), dtype
        self.word_tokenizer.pre_tokenizer = None
        settings = json.loads(tokenizer)
        cutter = settings["pre_tokenizer"] or {}
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.by_word = settings["normalizer"] is None and cutter.get("type") == "ByteLevel" and cutter.get("use_regex") and not cutter.get("add_prefix_space")
        self.by_word = self.by_word and all(re.fullmatch("[!-~]+", t) for t in self.special)
        # These characters hold every byte that UTF-8 uses.
        sample = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)]))
        ((written, _),) = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(sample)
        self.alphabet = dict(zip(sample.encode(), written))
        self.line_feed = self._whole("\n")[0]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.dtype)

    def _encode_words(self, words: list[str]) -> np.ndarray:
        """Ids of the words, with that of a line feed after each."""
        feed, found = self.alphabet[ord("\n")], []
        for at in range(0, len(words), 4096):
            written = "\n".join(words[at : at + 4096]).encode().decode("latin-1").translate(self.alphabet).split(feed)
            cut = [part for word in written for part in (word, feed)]
            found += self.word_tokenizer.encode_batch_fast([cut], is_pretokenized=True, add_special_tokens=False)[0].ids
        return np.array(found, dtype=self.dtype)

    def _encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all stretches in one array, and where those of each begin and end; -1 for one that needs its whole text."""
        special = [t for t in self.special if t in "\n".join(stretches)]
        plain = [i for i, s in enumerate(stretches) if STRETCH.fullmatch(s) and not any(t in s for t in special)]
        # Every stretch ends with a line feed, which is word 0.
        words = WORDS.findall("".join([stretches[i] + "\n" for i in plain]))
        numbers = {w: i for i, w in enumerate(dict.fromkeys(["\n", *words]))}
        ids = np.concatenate([np.array([self.line_feed], dtype=self.dtype), self._encode_words(list(numbers)[1:])])
        feeds = np.flatnonzero(ids == self.line_feed)
        which = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
        ids, cuts = _pick(ids, np.concatenate([[0], feeds[:-1] + 1]), np.concatenate([[1], feeds[1:]]), which)
        last = cuts[np.flatnonzero(which == 0)]
        starts, ends = np.full(len(stretches), -1), np.full(len(stretches), -1)
        starts[plain], ends[plain] = np.concatenate([[0], last + 1])[:-1], last
        if "\n" in stretches and len(last):
            at = stretches.index("\n")
            starts[at], ends[at] = last[0], last[0] + 1
        return ids, starts, ends

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as bytes; null has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word or not len(texts):
            return [self._whole(t).tobytes() for t in texts.to_pylist()]
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
        parts = pc.split_pattern(marked, "\0")
        coded, cuts = parts.flatten().dictionary_encode(), np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
        # Joined and split again, as a single string leaves Arrow much faster than many.
        different = coded.dictionary.cast(pa.string())
        stretches = pc.binary_join(pa.ListArray.from_arrays([0, len(different)], different), "\0")[0].as_py().split("\0")
        ids, starts, ends = self._encode_stretches(stretches)
        which = coded.indices.to_numpy()
        joined, after = _pick(ids, starts, ends, which)
        limits = after[cuts].tolist()
        out = [joined[a:b].tobytes() for a, b in zip(limits, limits[1:])]
        odd = np.searchsorted(cuts, np.flatnonzero(starts[which] < 0), side="right") - 1
        for i in {*odd.tolist(), *np.flatnonzero(pc.match_substring(texts, "\0").to_numpy(zero_copy_only=False)).tolist()}:
            out[i] = self._whole(texts[i].as_py()).tobytes()
        return out


def _in_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with some ``PIECE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    piece = (np.cumsum(sizes) - sizes) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, dtype: str) -> StretchEncoder:
    """The encoder of this process, as loading the file takes a while."""
    return StretchEncoder(tokenizer, dtype)


def _writer(tokenizer: str, id_bytes: int, end_id: int):
    dtype = f"<u{id_bytes}"
    end = np.array([end_id], dtype=dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, start = _encoder(tokenizer, dtype), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        payloads: list[bytes] = []

        def block() -> pa.RecordBatch:
            keys: dict[int, int] = {}
            for place, key in enumerate(doc_ids):
                if key is not None:
                    keys.setdefault(key, place)
            seeds, fingerprints, places = build_index(keys)
            row = {
                "task": task, "start": start, "n_ids": size, "first_id": min(keys, default=None), "last_id": max(keys, default=None), "id_bytes": id_bytes,
                "doc_ids": doc_ids, "offsets": [end - len(p) // id_bytes for p, end in zip(payloads, accumulate(len(p) // id_bytes for p in payloads))],
                "seeds": seeds, "fingerprints": fingerprints, "places": places, "payload": b"".join(payloads),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SCHEMA)

        size = 0
        for batch in batches:
            for piece in _in_pieces(batch):
                for key, data in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1))):
                    doc_ids.append(key)
                    payloads.append(data + end)
                    size += len(data) // id_bytes + 1
                    if size >= BLOCK_IDS or len(doc_ids) >= BLOCK_DOCS:
                        yield block()
                        start, size, doc_ids, payloads = start + size, 0, [], []
        if doc_ids:
            yield block()

    return write


_ARROW_SCHEMA = pa.schema(
    [
        ("task", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("id_bytes", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
        ("seeds", pa.list_(pa.int32())), ("fingerprints", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("payload", pa.binary()),
    ]
)


def write_token_shards(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the ids to ``path``.

    Documents stand in ascending order of id, those without an id first, and
    rows with the same id by their texts' hash.  Null and empty texts consist
    of the end id alone.  The driver reads ``tokenizer_path``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    from tokenizers import Tokenizer

    id_bytes = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    chosen = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = chosen.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_writer(tokenizer, id_bytes, end_id), BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


class Block:
    """One block of a shard, read through its index."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], dtype=f"<u{row['id_bytes']}")
        self.doc_ids, self.offsets = row["doc_ids"], [*row["offsets"], row["n_ids"]]
        self.index = row["seeds"], row["fingerprints"], row["places"]

    def find(self, key: int) -> Iterator[int]:
        """Places of the documents with this id, which stand side by side; none if the block has no such id."""
        place = find_place(key, *self.index)
        while place is not None and place < len(self.doc_ids) and self.doc_ids[place] == key:
            yield place
            place += 1

    def token_ids(self, place: int) -> np.ndarray:
        return self.ids[self.offsets[place] : self.offsets[place + 1]]


_DIGESTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _read_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            (row,) = batch.slice(i, 1).to_pylist()
            block, found = Block(row), []
            # Documents without an id have no key; they stand first.
            unnamed = [place for place, key in enumerate(block.doc_ids) if key is None]
            for key, place in [*((None, p) for p in unnamed), *((k, p) for k in dict.fromkeys(block.doc_ids) if k is not None for p in block.find(k))]:
                ids = block.token_ids(place)
                found.append((key, row["start"] + row["before"] + block.offsets[place], len(ids), zlib.crc32(ids.astype("<u4"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _DIGESTS.types)], schema=_DIGESTS)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: where its ids start, how many there are, and their CRC-32 as 32-bit integers.

    Each document is looked up by its id through its block's index.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("task").agg(F.sum("n_ids").alias("n"))
    # One row for each task that wrote, so small enough for one window and to broadcast.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(before), "task").mapInArrow(_read_digests, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def fetch_token_ids(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """Ids of the documents named by ``keys``, one row per document found: ``doc_id``, ``ids``.

    Only blocks whose range of ids holds a key are read; in each, the index
    says where the document's ids stand.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                found = [(key, block.token_ids(place).astype(np.int64)) for key in keys for place in block.find(key)]
                if found:
                    names, ids = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(ids, pa.list_(pa.int64()))], ["doc_id", "ids"])

    near = F.exists(F.array(*[F.lit(k).cast("bigint") for k in keys]), lambda k: k.between(F.col("first_id"), F.col("last_id")))
    return spark.read.parquet(path).where(near).mapInArrow(fetch, "doc_id bigint, ids array<bigint>")
