"""Exact top-k search by inner product, over an M-tree of pages.

Vectors are turned into whole numbers first, so scores are exact.  An added
coordinate gives all of them the same length M; a query is stretched to length M.
Between such points a larger inner product is a smaller distance, and distances
obey the triangle inequality, which is what the tree's stored radii rely on.

1. A bounded sample gives the routing objects of the top level.  Each vector goes
   to the region of the nearest one; large regions are cut into parts.
2. Each part is an inner node whose pages hold nearby vectors, each page with its
   centre, covering radius and distance to the region's routing object, and each
   vector with its distance to the centre.
3. A query's k-th best score within the sample is a first bound.  It is sent only
   to regions that may hold better ones.  In each part it visits its most promising
   page first and stops when no page left can beat its k-th best score so far.
   Stored distances rule out pages and vectors before their distance is worked out.
4. The best of all parts are merged.

Queries go through the tree in blocks, so no task holds more than one part and one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import work_path

SCALE = 256

# Rows of the sample that gives routing objects and first bounds.
SAMPLE_ROWS = 1_024
# Numbers (rows x dimensions) in one part of a region; vectors in one page; queries in one block.
PART_NUMBERS = 2_000_000
PAGE_VECTORS = 256
BLOCK_QUERIES = 1_024


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, f"vectors-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the highest scores for each row where ``is_query`` holds.

    A score is the inner product of the vectors with every component x turned into
    floor(256 * x).  Columns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; fewer than ``k`` rows where there are fewer vectors.  Equal scores
    are ordered by id, rows without one last.  Only the query's own row is left
    out: an equal row, or another one with its id, is found like any other.

    Vectors that are null, or hold a null or a component that isn't finite, take no
    part.  A shorter vector counts as filled up with zeros.  Squared lengths must
    fit 64-bit integers, else the search stops with an error.
    """
    whole = F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(F.lit(SCALE) * x))
    sound = F.coalesce(F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))
    rows = vectors.where(sound).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole.alias("values")
    )
    rows = _written(rows, "whole")
    length = F.aggregate("values", F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    n, queries, longest, dims = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(length), F.max(F.size("values"))).first()
    tree = Tree(longest or 0, max(dims or 0, 1), k)

    sample = rows.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("row", "values").collect()
    tree.sample_rows = np.array([r["row"] for r in sample], np.int64)
    tree.sample = tree.matrix([r["values"] for r in sample])
    rows_per_part = max(PART_NUMBERS // tree.dims, k)
    tree.regions = min(-(-n // rows_per_part), len(sample)) or 1

    placed = _written(rows.mapInArrow(tree.place, "row bigint, id bigint, asks boolean, values array<bigint>, region int, to_region double"), "placed")
    sizes = {r["region"]: r for r in placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.max("to_region").alias("radius")).collect()}
    tree.radii = np.array([sizes[i]["radius"] if i in sizes else -1.0 for i in range(tree.regions)])
    parts = F.array(*[F.lit(-(-sizes[i]["n"] // rows_per_part) if i in sizes else 0) for i in range(tree.regions)])
    in_region = F.get(parts, F.col("region"))
    part = F.pmod(F.xxhash64("row"), in_region).cast("int")
    nodes = placed.withColumn("part", part).groupBy("region", "part").applyInArrow(lambda key, rows: tree.page(rows), _NODE)
    nodes = _written(nodes, "tree")

    blocks = -(-queries // BLOCK_QUERIES) or 1
    asked = placed.where("asks").mapInArrow(tree.route, "row bigint, id bigint, bound bigint, values array<bigint>, region int")
    asked = _written(asked.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")), "asked")
    wanted = asked.groupBy("region").agg(F.collect_set("block").alias("blocks"))
    cell = ["region", "part", "block"]
    held = nodes.join(wanted, "region").withColumn("block", F.explode("blocks")).drop("blocks").withColumn("bound", F.lit(None).cast("bigint"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), (in_region - 1).cast("int"))))
    found = held.unionByName(asked, allowMissingColumns=True).groupBy(*cell).applyInArrow(lambda key, rows: tree.search(key[0].as_py(), rows), "query bigint, query_id bigint, row bigint, id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


# A vector in the tree: its page, its distance to the page's centre (0 and ``centre`` for the centre itself).
_NODE = "region int, part int, page int, centre boolean, to_region double, to_centre double, row bigint, id bigint, values array<bigint>"

_NO_ID = np.iinfo(np.int64).max


class Tree:
    """What all tasks know of the tree: the common length, the sample and the regions."""

    def __init__(self, longest: int, dims: int, k: int):
        if longest >= 1 << 62:
            raise ValueError("the vectors are too long for 64-bit scores")
        self.square, self.dims, self.k = max(longest, 1), dims, k
        # Below 2**53 all sums are exact as doubles, whose products are much faster.
        self.kind = np.float64 if self.square < 1 << 53 else np.int64
        self.slack = 1e-9 * self.square + 1e-6

    def matrix(self, values) -> np.ndarray:
        """Rows of whole numbers, filled up with zeros."""
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else pa.array(values, pa.list_(pa.int64()))
        out = np.zeros((len(values), self.dims), np.int64)
        flat, sizes = values.flatten().to_numpy(), np.diff(values.offsets.to_numpy())
        out[np.arange(self.dims) < sizes[:, None]] = flat
        return out.astype(self.kind)

    def _added(self, m: np.ndarray) -> np.ndarray:
        """The coordinate that gives each row the common length."""
        return np.sqrt(np.maximum(self.square - np.einsum("ij,ij->i", m, m).astype(float), 0))

    def _between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances between vectors, each with its added coordinate."""
        inner = (a @ b.T).astype(float) + np.outer(self._added(a), self._added(b))
        return np.sqrt(np.maximum(2 * self.square - 2 * inner, 0))

    def _stretch(self, queries: np.ndarray) -> np.ndarray:
        """Factor that brings each query to the common length; 1 for a query of zeros."""
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries).astype(float))
        return np.sqrt(self.square) / np.where(norms > 0, norms, np.sqrt(self.square))

    def _to_queries(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Distances of stretched queries to vectors."""
        inner = (queries @ points.T).astype(float) * self._stretch(queries)[:, None]
        return np.sqrt(np.maximum(2 * self.square - 2 * inner, 0))

    def _most(self, least_distance: np.ndarray, stretch: np.ndarray) -> np.ndarray:
        """The highest score that a vector at this distance or farther can have, rounding errors allowed for."""
        return (self.square - np.maximum(least_distance, 0) ** 2 / 2 + self.slack) / stretch + self.slack

    # ---------------------------------------------------------------- building

    def place(self, batches):
        """Add the region of the nearest routing object and the distance to it."""
        routing = self.sample[: self.regions]
        for batch in batches:
            m = self.matrix(pa.chunked_array([batch["values"]]))
            distance = self._between(m, routing) if len(m) else np.zeros((0, 1))
            region = distance.argmin(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(region), pa.array(distance[np.arange(len(m)), region])], [*batch.schema.names, "region", "to_region"]
            )

    def page(self, table: pa.Table) -> pa.Table:
        """Deal the vectors of a part into pages around centres taken evenly along their distances to the routing object."""
        m, to_region = self.matrix(table["values"]), table["to_region"].to_numpy()
        pages = -(-len(m) // PAGE_VECTORS)
        centres = np.argsort(to_region, kind="stable")[np.arange(pages) * len(m) // pages]
        distance = self._between(m, m[centres])
        distance[centres, np.arange(pages)] = -1  # a centre stays in its own page, whatever equals it
        page = distance.argmin(axis=1)
        is_centre = np.zeros(len(m), bool)
        is_centre[centres] = True
        to_centre = np.maximum(distance[np.arange(len(m)), page], 0)
        columns = [table["region"], table["part"], pa.array(page, pa.int32()), pa.array(is_centre), table["to_region"], pa.array(to_centre), table["row"], table["id"], table["values"]]
        return pa.Table.from_arrays(columns, ["region", "part", "page", "centre", "to_region", "to_centre", "row", "id", "values"])

    # ---------------------------------------------------------------- searching

    def route(self, batches):
        """One row for each region that may hold one of a query's best, with the query's k-th best score in the sample."""
        for batch in batches:
            q = self.matrix(pa.chunked_array([batch["values"]]))
            scores = q @ self.sample.T
            own = batch["row"].to_numpy()[:, None] == self.sample_rows
            lowest = np.iinfo(np.int64).min
            scores = np.where(own, lowest, scores.astype(np.int64))
            bound = np.full(len(q), lowest)
            if len(self.sample) > self.k:
                bound = np.partition(scores, -self.k, axis=1)[:, -self.k]
            nearest = self._to_queries(q, self.sample[: self.regions]) - self.radii
            query, region = np.nonzero((self._most(nearest, self._stretch(q)[:, None]) >= bound[:, None]) & (self.radii >= 0))
            rows = batch.take(pa.array(query))
            columns = [rows["row"], rows["id"], pa.array(bound[query]), rows["values"], pa.array(region, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "bound", "values", "region"])

    def search(self, region: int, table: pa.Table) -> pa.Table:
        """The k best vectors of a part for each query of a block."""
        asks = table["bound"].is_valid()
        queries, held = table.filter(asks), table.filter(pc.invert(asks)).sort_by([("page", "ascending"), ("to_centre", "ascending"), ("row", "ascending")])
        q, m = self.matrix(queries["values"]), self.matrix(held["values"])
        own, rows, ids = queries["row"].to_numpy(), held["row"].to_numpy(), held["id"].fill_null(_NO_ID).to_numpy()
        best = _Best(len(q), self.k, queries["bound"].to_numpy())

        to_centre, centre = held["to_centre"].to_numpy(), np.flatnonzero(held["centre"].to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(np.diff(held["page"].to_numpy(), prepend=-1))
        ends = np.append(starts[1:], len(m))
        radius = to_centre[ends - 1]
        stretch, routing = self._stretch(q), self.sample[[region]]
        # A page's distance to the routing object bounds its distance to a query before that is worked out.
        far = np.abs(self._to_queries(q, routing) - held["to_region"].to_numpy()[centre]) - radius
        worth = self._most(far, stretch[:, None]) >= best.bound[:, None]
        to_page = np.where(worth, self._to_queries(q, m[centre]), np.inf)
        most = np.where(worth, self._most(to_page - radius, stretch[:, None]), -np.inf)
        visits = np.argsort(-most, axis=1, kind="stable")
        active = np.arange(len(q))
        for turn in range(len(starts)):
            active = active[most[active, visits[active, turn]] >= best.bound[active]]
            if not len(active):
                break
            pages = visits[active, turn]
            for page in np.unique(pages):
                mine, at = active[pages == page], slice(starts[page], ends[page])
                # The same for vectors, by their distance to the centre.
                near = self._most(np.abs(to_page[mine, page][:, None] - to_centre[at]), stretch[mine][:, None]) >= best.bound[mine][:, None]
                members = np.flatnonzero(near.any(axis=0)) + starts[page]
                scores = (q[mine] @ m[members].T).astype(np.int64)
                best.offer(mine, scores, own[mine][:, None] != rows[members], ids[members], rows[members])
        query, place = np.nonzero(best.taken)
        found = best.ids[query, place]
        columns = [pa.array(own[query]), queries["id"].take(pa.array(query)), pa.array(best.rows[query, place]), pa.array(found, mask=found == _NO_ID), pa.array(best.scores[query, place])]
        return pa.Table.from_arrays(columns, ["query", "query_id", "row", "id", "score"])


class _Best:
    """The k best vectors found so far for each query, and the score that a further one must reach."""

    def __init__(self, queries: int, k: int, bound: np.ndarray):
        self.k, self.bound = k, bound.copy()
        self.scores, self.ids, self.rows = (np.zeros((queries, k), np.int64) for _ in range(3))
        self.taken = np.zeros((queries, k), bool)

    def offer(self, mine: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        wide = lambda old, new: np.concatenate([old[mine], np.broadcast_to(new, scores.shape)], axis=1)
        taken, scores_, ids_, rows_ = wide(self.taken, allowed), wide(self.scores, scores), wide(self.ids, ids), wide(self.rows, rows)
        order = np.lexsort((rows_, ids_, -scores_, ~taken), axis=1)[:, : self.k]
        pick = lambda a: np.take_along_axis(a, order, axis=1)
        self.taken[mine], self.scores[mine], self.ids[mine], self.rows[mine] = pick(taken), pick(scores_), pick(ids_), pick(rows_)
        full = mine[self.taken[mine].all(axis=1)]
        self.bound[full] = np.maximum(self.bound[full], self.scores[full, -1])
