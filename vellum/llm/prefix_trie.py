"""Conversation prefix trie: which openings conversations share, and what sharing them saves.

Each distinct sequence of first turns is a node.  Conversations become rows of
turn ids (128-bit digests of role and text), which Spark sorts into range shards.
Within a shard the ids form a padded matrix.  In its sorted order the members of a
node stand together: a column changes from one row to the next exactly where a
node of that depth, and so of every greater one, starts.  Adding up between those
marks, depth by depth, gives every figure of every node.

Only nodes on the border of two shards are seen in parts.  How much the rows at
each border have in common is worked out first, so shards know which nodes these
are; their parts are added up at the end.

A shard holds ids, never texts.  The ids of one conversation must fit a task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import work_path

SHARD_TURNS = 500_000
BAND_COLUMNS = 64
ENDS_PER_PIECE = 100_000

_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, f"trie-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text), one row each.

    A conversation's turns are ordered by ``turn``, null first, equal ones in a
    fixed order of their contents.  A null role or text counts as empty.  Rows
    without ``conv_id`` belong to no conversation.  ``conversations`` may name
    further ones, without turns: they end at the root.  No conversations, no nodes.

    Columns: ``conv_id``, the node's smallest member; ``depth``; ``parent_conv_id``
    (null for the root); ``n_convs``, conversations that start with its turns;
    ``n_children``; ``n_leaves``, nodes without children below it or itself;
    ``saved_tokens``, characters that its subtree's turns need not be stored again;
    ``ends_sha256``, the digest of the ids of conversations that end here,
    ascending and joined by commas.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.length(F.coalesce("role", F.lit(""))).cast("string"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256)
    half = lambda start: F.shiftleft(F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint"), 31) + F.shiftright(F.conv(F.substring(digest, start + 8, 8), 16, 10).cast("bigint"), 1)
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct(F.col("turn").cast("bigint").alias("turn"), half(1).alias("a"), half(17).alias("b"), F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("characters")).alias("t"),
    )
    if conversations is not None:
        silent = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(said.schema["t"].dataType).alias("t"))
        said = said.unionByName(silent)
    # Nulls are left out of the lists, so conversations without turns get empty ones.
    rows = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    rows = _written(rows.select("conv_id", F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("ids"), F.col("t.characters").alias("characters")), "rows")

    total = rows.agg(F.sum(F.size("characters") + 1)).first()[0] or 0
    sharded = rows.repartitionByRange(int(total // SHARD_TURNS) + 1, "ids", "conv_id").withColumn("shard", F.spark_partition_id())
    sharded = _written(sharded, "shards")
    borders = {r["shard"]: (r["before"], r["after"]) for r in _borders(sharded).collect()}
    parts = _written(sharded.groupBy("shard").applyInArrow(lambda key, table: shard_nodes(table, *borders[key[0].as_py()]), _PART), "parts")
    return _joined(parts)


def _borders(sharded: DataFrame) -> DataFrame:
    """For each shard, how many turns its first row shares with the row before it, and its last row with the one after it; -1 at the ends."""
    edge = F.struct("ids", "conv_id")
    edges = sharded.groupBy("shard").agg(F.min(edge)["ids"].alias("first"), F.max(edge)["ids"].alias("last"))
    # One row for each shard.
    order = Window.orderBy("shard")
    edges = edges.withColumn("previous", F.lag("last").over(order)).withColumn("next", F.lead("first").over(order))

    def shared(a: str, b: str):
        differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        same = F.when(differs == 0, F.size(a)).otherwise(differs - 1)
        return F.when(F.col(a).isNull() | F.col(b).isNull(), F.lit(-1)).otherwise(F.floor(same / 2)).cast("int")

    return edges.select("shard", shared("first", "previous").alias("before"), shared("last", "next").alias("after"))


# --------------------------------------------------------------------------- one shard

# Nodes, or parts of them: those with ``node`` are on a border, and so are the parents named in ``parent``.
_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART = f"node string, parent string, conv_id bigint, depth bigint, parent_conv_id bigint, {', '.join(f'{c} bigint' for c in _FIGURES)}, ends_sha256 string, ends string, shard int, piece int"
_COLUMNS = [c.strip().split(" ")[0] for c in _PART.split(",")]


class TurnMatrix:
    """Rows of turn ids of different lengths, as padded matrices of some columns at a time."""

    def __init__(self, table: pa.Table):
        ids = table["ids"].combine_chunks()
        self.pairs = ids.flatten().to_numpy().reshape(-1, 2)
        self.starts = ids.offsets.to_numpy()[:-1].astype(np.int64) // 2
        self.starts -= self.starts[0]
        self.sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64) // 2
        order = np.lexsort((self.pairs[:, 1], self.pairs[:, 0]))
        new = np.any(np.diff(self.pairs[order], axis=0, prepend=self.pairs[order][:1]) != 0, axis=1)
        self.numbers = np.zeros(len(order), np.int64)
        self.numbers[order] = np.cumsum(new) + 1  # 0 is for padding

    def band(self, rows: np.ndarray, start: int) -> np.ndarray:
        at = start + np.arange(BAND_COLUMNS)
        inside = at < self.sizes[rows][:, None]
        out = np.zeros(inside.shape, np.int64)
        out[inside] = self.numbers[(self.starts[rows][:, None] + at)[inside]]
        return out

    def sorted_rows(self, conv: np.ndarray) -> np.ndarray:
        """Row order by turns, then conversation: from the last columns to the first, each band keeping the order of the one after it."""
        order = np.argsort(conv, kind="stable")
        for start in range((int(self.sizes.max(initial=0)) - 1) // BAND_COLUMNS * BAND_COLUMNS, -1, -BAND_COLUMNS):
            longer = self.sizes[order] > start
            rows = order[longer]
            order = np.concatenate([order[~longer], rows[np.lexsort(self.band(rows, start).T[::-1])]])
        return order

    def shared_turns(self, order: np.ndarray) -> np.ndarray:
        """How many first turns each row shares with the row before it, 0 for the first."""
        shared, same = np.zeros(len(order), np.int64), np.arange(1, len(order))
        for start in range(0, int(self.sizes.max(initial=0)), BAND_COLUMNS):
            above, here = self.band(order[same - 1], start), self.band(order[same], start)
            changed = np.logical_or.accumulate((above != here) | (here == 0), axis=1)
            shared[same] += (~changed).sum(axis=1)
            same = same[~changed[:, -1]]
        return shared


def shard_nodes(table: pa.Table, before: int, after: int) -> pa.Table:
    """The nodes of a shard whose first and last row share ``before`` and ``after`` turns with the neighbouring shards."""
    conv, shard = table["conv_id"].to_numpy(), table["shard"][0].as_py()
    matrix = TurnMatrix(table)
    order = matrix.sorted_rows(conv)
    shared = matrix.shared_turns(order)
    shared[0] = before
    conv, sizes, starts = conv[order], matrix.sizes[order], matrix.starts[order]
    characters = np.concatenate([[0], np.cumsum(table["characters"].combine_chunks().flatten().to_numpy())]).astype(np.int64)
    last = len(conv) - 1
    leaf = np.append(shared[1:], after) < sizes
    paths = [_path_names(matrix.pairs[starts[r] : starts[r] + sizes[r]], limit) for r, limit in ((0, before), (last, after))]

    out = {c: [] for c in _COLUMNS}
    rows, above = np.arange(len(conv)), None
    for depth in range(int(sizes.max()) + 1):
        rows = rows[sizes[rows] >= depth]
        marks = shared[rows] < depth
        marks[0] = True
        first = np.flatnonzero(marks)
        add = lambda values: np.add.reduceat(values.astype(np.int64), first)
        kept = np.where(shared[rows] >= depth, characters[starts[rows] + np.maximum(shared[rows], depth)] - characters[starts[rows] + max(depth - 1, 0)], 0)
        least, ends = np.minimum.reduceat(conv[rows], first), add(sizes[rows] == depth)
        names = np.full(len(first), None, object)
        if rows[0] == 0 and before >= depth:
            names[0] = paths[0][depth]
        if rows[-1] == last and after >= depth:
            names[-1] = paths[1][depth]
        if above is None:
            parent, parent_name = np.full(len(first), None, object), np.full(len(first), None, object)
        else:
            of = np.searchsorted(above[0], rows[first], side="right") - 1
            parent, parent_name = above[1][of].astype(object), above[2][of]
        listed = [conv[rows[f : f + e]] for f, e in zip(first, ends)]
        pieces = [_joined_ids(ids[:ENDS_PER_PIECE]) if name is not None else None for name, ids in zip(names, listed)]
        digests = [hashlib.sha256(_joined_ids(ids).encode()).hexdigest() if len(ids) and name is None else _NO_ENDS for name, ids in zip(names, listed)]
        figures = [add(np.ones(len(rows))), add((sizes[rows] > depth) & (shared[rows] <= depth)), add(leaf[rows]), add(kept)]
        values = [names, parent_name, least, np.full(len(first), depth), parent, *figures, digests, pieces, np.full(len(first), shard), np.zeros(len(first), np.int64)]
        for column, part in zip(_COLUMNS, values):
            out[column].extend(part)
        for name, ids, smallest in zip(names, listed, least):
            # More of a border node's ids, without adding to its figures.
            for piece in range(1, -(-len(ids) // ENDS_PER_PIECE) if name is not None else 0):
                text = _joined_ids(ids[piece * ENDS_PER_PIECE : (piece + 1) * ENDS_PER_PIECE])
                for column, value in zip(_COLUMNS, [name, None, smallest, depth, None, 0, 0, 0, 0, _NO_ENDS, text, shard, piece]):
                    out[column].append(value)
        above = rows[first], least, names
    kinds = {"node": pa.string(), "parent": pa.string(), "ends_sha256": pa.string(), "ends": pa.string(), "shard": pa.int32(), "piece": pa.int32()}
    return pa.table({c: pa.array(out[c], kinds.get(c, pa.int64())) for c in _COLUMNS})


def _joined_ids(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _path_names(pairs: np.ndarray, deepest: int) -> list[str]:
    """Names of the nodes from the root down to ``deepest`` on a conversation's path."""
    digest = hashlib.sha256()
    names = [digest.hexdigest()]
    for pair in pairs[: max(deepest, 0)]:
        digest.update(pair.astype("<i8").tobytes())
        names.append(digest.hexdigest())
    return names


# --------------------------------------------------------------------------- recombination


def _joined(parts: DataFrame) -> DataFrame:
    """Add up the parts of border nodes and give their children the right parent."""
    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES, "ends_sha256"]
    split = parts.where(F.col("node").isNotNull())
    sums = split.groupBy("node").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in _FIGURES])
    # Shards and pieces in order give a node's ids in order; they pass through the digest piece by piece.
    ends = split.where("ends <> ''").select("node", "shard", "piece", "ends").repartition("node").sortWithinPartitions("node", "shard", "piece")
    sums = sums.join(ends.mapInArrow(_digest_ends, "node string, ends_sha256 string"), "node", "left")
    border = _written(sums.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))), "border")
    parents = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("least"))
    whole = parts.where(F.col("node").isNull()).select("parent", *columns)
    nodes = whole.unionByName(border.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select("parent", *columns))
    return nodes.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("least", "parent_conv_id")).select(*columns)


def _digest_ends(batches):
    node, digest = None, None
    for batch in batches:
        names, digests = [], []
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if name != node:
                if node is not None:
                    names.append(node), digests.append(digest.hexdigest())
                node, digest = name, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
