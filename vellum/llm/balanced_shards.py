"""Sharding by balanced label propagation.

Documents with equal texts are neighbours.  Shards start out dealt by hash; then
all documents with one text move to the shard where most of them are, as far as
the shard's quota allows.  Quota is given out to whole texts, those with the most
documents first.  What a shard can't take goes where there is room, and a text is
divided only if no shard has room for all of it.  Each division fills a shard, so
fewer texts are divided than there are shards.  As equal texts then agree on their
shard, further rounds would change nothing.  Shard sizes differ by one at most.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import work_path

# Places in an order are worked out in so many parts: by neighbourhood, and by row within it.
PARTS, SALTS = 128, 16


def _stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(rows: DataFrame, by: str, name: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within each value of ``by``.

    Neighbours are kept close together.  Rows are numbered in parts, and each
    part starts where the one before it ends, so no value of ``by`` is ordered
    in one task.  There are a fixed number of parts at most for each value of ``by``.
    """
    part = ["_near", "_salt"]
    rows = rows.withColumns(
        {
            "_near": F.pmod(F.xxhash64("neighbours"), F.lit(PARTS)),
            "_salt": F.pmod(F.xxhash64("row"), F.lit(SALTS)),
        }
    )
    counts = rows.groupBy(by, *part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(by).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(by, *part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(by, *part).orderBy("neighbours", "row"))
    numbered = rows.withColumn(name, within - 1).join(starts, [by, *part])
    return numbered.withColumn(name, (F.col(name) + F.col("_start")).cast("bigint")).drop("_start", *part)


def deal_quotas(counts: dict[tuple[int, int], int], quotas: list[int]) -> dict[tuple[int, int], tuple[int, list[tuple[int, int]]]]:
    """Where texts go, given how many there are of each size and wanted shard.

    For each size and wanted shard: how many of the texts stay whole, and the
    stretches (end, shard) that their documents, laid end to end, are cut into.
    """
    room, stretches, whole = list(quotas), defaultdict(list), {}
    waiting = defaultdict(dict)
    for (size, wanted), count in sorted(counts.items()):
        waiting[size][wanted] = count

    def give(kind: tuple[int, int], documents: int, shard: int) -> None:
        if documents:
            room[shard] -= documents
            end = stretches[kind][-1][0] if stretches[kind] else 0
            stretches[kind].append((end + documents, shard))

    for size in sorted(waiting, reverse=True):
        left = waiting[size]
        for wanted, count in left.items():
            stay = min(count, room[wanted] // size)
            give((size, wanted), stay * size, wanted)
            left[wanted] = count - stay
        for wanted, count in left.items():
            for shard in sorted(range(len(room)), key=lambda s: -room[s]) if count else []:
                moved = min(count, room[shard] // size)
                give((size, wanted), moved * size, shard)
                count -= moved
            whole[size, wanted] = counts[size, wanted] - count
            for _ in range(count):
                rest = size
                for shard in sorted(range(len(room)), key=lambda s: -room[s]):
                    part = min(rest, room[shard])
                    give((size, wanted), part, shard)
                    rest -= part
    return {kind: (whole[kind], stretches[kind]) for kind in counts}


def _propagate(rows: DataFrame, quotas: list[int]) -> DataFrame:
    """Move rows to their neighbours' shards, within the quotas."""
    spark, n = rows.sparkSession, len(quotas)
    votes = rows.groupBy("neighbours", "shard").agg(F.count(F.lit(1)).alias("votes"), F.min("row").alias("row"))
    # The most votes win, then the lower shard: both in one number.
    best = F.max(F.col("votes") * n + (n - 1 - F.col("shard")))
    texts = votes.groupBy("neighbours").agg(F.min("row").alias("row"), F.sum("votes").alias("size"), (n - 1 - best % n).alias("wanted"))
    texts = _stage(texts.withColumn("kind", F.col("size") * n + F.col("wanted")), "texts")

    # Texts of one size are alike to the quotas, and N documents have fewer than sqrt(2 N) different sizes.
    counts = {divmod(r["kind"], n): r["count"] for r in texts.groupBy("kind").count().collect()}
    plan = [
        (size * n + wanted, whole, [end for end, _ in cuts], [shard for _, shard in cuts])
        for (size, wanted), (whole, cuts) in deal_quotas(counts, quotas).items()
    ]
    plan = spark.createDataFrame(plan, "kind bigint, whole bigint, ends array<bigint>, shards array<int>")
    placed = number_rows(texts, "kind", "place").join(plan, "kind")
    placed = placed.withColumn("first", F.col("place") * F.col("size"))

    def shard_at(document):
        return F.get("shards", F.size(F.filter("ends", lambda end: end <= document))).alias("shard")

    is_whole = F.col("place") < F.col("whole")
    placed = _stage(placed.select("neighbours", "row", "size", "first", "ends", "shards", is_whole.alias("is_whole"), shard_at(F.col("first"))), "placed")
    alone = placed.where("size = 1").select("row", "neighbours", "shard")
    together = rows.drop("shard").join(placed.where("size > 1 and is_whole").select("neighbours", "shard"), "neighbours")
    divided = F.broadcast(placed.where("not is_whole").select("neighbours", "first", "ends", "shards"))  # fewer than shards
    divided = number_rows(rows.drop("shard").join(divided, "neighbours"), "neighbours", "number")
    divided = divided.select("row", "neighbours", shard_at(F.col("first") + F.col("number")))
    return alone.unionByName(together).unionByName(divided)


def assign_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its shard, and its slot there, both from 0.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard``, ``slot``.  Shards differ by one document at most.
    Null texts have no neighbours, size 1 and the checksum of an empty text.
    Repeated rows count one by one.
    """
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    base = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(data) + 1).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.md5(F.encode(F.col(text), "UTF-8")).alias("neighbours"),
    )
    base = _stage(base, "documents")
    total = base.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    # A null text is nobody's neighbour: its row's number stands for it.
    neighbours = F.coalesce("neighbours", F.col("row").cast("string")).alias("neighbours")
    dealt = base.select("row", neighbours, F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
    state = _stage(_propagate(dealt, quotas), "shards")
    placed = number_rows(state, "shard", "slot").select("row", "shard", "slot")
    return base.join(placed, "row").select("doc_id", "size", "text_crc32", "shard", "slot")
