"""Places of rows in an order, found without sending a whole group to one task.

All results depend on the values of the rows alone.  No row numbers are made up
from the way the input is split, so they are the same for a file scan, a
shuffled input and a recomputed task.  Equal rows are counted instead of told
apart, and written out again at the end (``repeat_rows``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import checkpoint_root

# Copies of one row that a single task writes out.
COPIES_PER_TASK = 10_000

# A pass over the hashes counts them in this many ranges (as a power of two).
RANGE_BITS = 12

# The filter for repeated keys has at most this many words of 64 bits, whatever the
# size of the table; an executor holds some 70 MB of them.
FILTER_WORDS = 1 << 20

_HASH_BITS = 63
_KEY = "_vellum_key"
_WORD, _BITS = "_vellum_word", "_vellum_bits"


def repeat_rows(df: DataFrame, times: str, index: str | None = None) -> DataFrame:
    """Each row ``times`` times (none for 0), without the column ``times``; ``index`` numbers the copies from 0.

    The copies of one row are cut into parts of bounded size, which are dealt
    evenly over the tasks before they are written out.
    """
    part, copy = "_vellum_part", index or "_vellum_copy"
    last = F.floor((F.col(times) - 1) / F.lit(COPIES_PER_TASK))
    parts = df.where(F.col(times) > 0).withColumn(part, F.explode(F.sequence(F.lit(0).cast("bigint"), last))).hint("rebalance")
    start = F.col(part) * COPIES_PER_TASK
    end = F.least(start + COPIES_PER_TASK, F.col(times).cast("bigint")) - 1
    rows = parts.withColumn(copy, F.explode(F.sequence(start, end))).drop(part, times)
    return rows if index else rows.drop(copy)


@dataclass(frozen=True)
class KeyGroups:
    """Rows split by whether their key may come several times; all rows of one key are on the same side."""

    single: DataFrame  # rows whose key no other row has
    repeated: DataFrame  # distinct rows of all repeated keys, and of a few keys that come once
    count: str  # column of ``repeated``: how often the row comes
    known: DataFrame | None = None  # those of the keys known before that may be in ``repeated``


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))


def _bit(key_hash: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(F.lit(63)).cast("int"))


def _key_filter(hashes: DataFrame) -> DataFrame:
    """A filter of bounded size, for every task, with a bit set for each key hash."""
    return F.broadcast(hashes.groupBy(_word(F.col(_KEY)).alias(_WORD)).agg(F.bit_or(_bit(F.col(_KEY))).alias(_BITS)))


def _in_filter(keys: Sequence[str]) -> Column:
    """Condition for joining rows with a filter: the bit of their key is set."""
    key_hash = F.xxhash64(*keys)
    return (_word(key_hash) == F.col(_WORD)) & (F.col(_BITS).bitwiseAND(_bit(key_hash)) != 0)


def split_by_match(df: DataFrame, keys: Sequence[str], others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be among those of ``others``, and rows whose key surely isn't.

    Join the first part alone where few rows have a match: the second, most of the
    table, then stays where it is read.  ``others`` has the columns ``keys``; NULL equals NULL.
    """
    bits, marked = _key_filter(others.select(F.xxhash64(*keys).alias(_KEY))), _in_filter(keys)
    return df.join(bits, marked, "left_semi"), df.join(bits, marked, "left_anti")


def split_by_key(
    df: DataFrame, keys: Sequence[str], left_out: Column | None = None, count: str = "_vellum_n", known: DataFrame | None = None
) -> KeyGroups:
    """Split ``df`` into rows whose key no other row has, and the distinct rows of the other keys with their counts.

    NULL keys are equal.  Rows for which ``left_out`` holds count for no key and
    are among the single ones.  Keys that are also in ``known`` (columns ``keys``) count as repeated.

    Only hashes of the keys are shuffled to find the repeated ones.  These set bits
    in a filter of bounded size, which every task gets, so rows of single keys stay
    where they are read however many keys are repeated.  A key that shares its bit
    with a repeated one goes with the repeated keys, though it comes once.
    """
    left_out = F.lit(False) if left_out is None else left_out
    hashes = df.where(~left_out).select(F.xxhash64(*keys).alias(_KEY))
    repeated = hashes.groupBy(_KEY).count().where("count > 1").select(_KEY)
    if known is not None:
        repeated = repeated.union(known.select(F.xxhash64(*keys).alias(_KEY)).join(hashes, _KEY, "left_semi"))
    bits, marked = _key_filter(repeated), ~left_out & _in_filter(keys)
    groups = df.join(bits, marked, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count))
    again = None if known is None else known.join(bits, _in_filter(keys), "left_semi")
    return KeyGroups(df.join(bits, marked, "left_anti"), groups, count, again)


def rank_within_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "rank") -> DataFrame:
    """Add ``name`` = the row's place 1..n among the rows of its key, as a bigint.

    Rows are ordered by ``order_by`` (ascending, NULL first), ties by the other
    columns in table order, so rows still tied are equal.  NULL keys are equal.
    An empty table stays empty.

    Rows of repeated keys alone are sorted (and few others): they are range-partitioned by key and
    order, so that a hot key spans several tasks, and a row's place is the number
    of rows in earlier parts of its key plus its place within its own part.
    """
    if name in df.columns:
        raise ValueError(f"input already has a column named {name!r}")
    keys, order = list(keys), [*order_by, *[c for c in df.columns if c not in order_by and c not in keys]]
    groups = split_by_key(df, keys)
    part, before, earlier = "_vellum_part", "_vellum_before", "_vellum_earlier"
    checkpoint_root(df.sparkSession)
    # Checkpointed, as a recomputed range partitioning may cut the rows elsewhere.
    parts = groups.repeated.repartitionByRange(*keys, *order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)
    so_far = Window.partitionBy(part, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn(before, F.coalesce(F.sum(groups.count).over(so_far), F.lit(0)))
    # At most one row for each task that holds the key.
    over_parts = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(part, *keys).agg(F.sum(groups.count).alias("n"))
    totals = totals.select(
        F.col(part).alias(f"{part}_t"), *[F.col(k).alias(f"{_KEY}{i}") for i, k in enumerate(keys)], F.coalesce(F.sum("n").over(over_parts), F.lit(0)).alias(earlier)
    )
    same = [F.col(part) == F.col(f"{part}_t"), *[F.col(k).eqNullSafe(F.col(f"{_KEY}{i}")) for i, k in enumerate(keys)]]
    rows = repeat_rows(placed.join(totals, same), groups.count, "_vellum_copy")
    ranked = rows.select(*df.columns, (F.col(earlier) + F.col(before) + F.col("_vellum_copy") + 1).alias(name))
    return groups.single.withColumn(name, F.lit(1).cast("bigint")).unionByName(ranked)


# --------------------------------------------------------------------------- seeded orders


def seeded_hash(seed: int | str, salt: str, *keys: str) -> Column:
    """A hash of the key columns in [0, 2**63), fixed by seed and salt."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), F.lit(salt), *keys), 1)


@dataclass(frozen=True)
class Cut:
    """The hash at which a chosen number of rows is reached."""

    last: int  # rows up to this hash are in
    ties: int | None  # only so many rows with exactly the hash ``last`` are in; None: all of them


def smallest_hashes(hashes: DataFrame, column: str, k: int) -> Cut:
    """Where the ``k`` smallest of the values in ``column`` (as of ``seeded_hash``) end; at least ``k`` rows must be there.

    Each pass counts the values in 4,096 ranges and goes on in the range where
    the ``k``-th lies, until a range ends exactly there.  Nothing is sorted, and
    the driver gets the counts of the ranges alone.
    """
    low, width, wanted = 0, _HASH_BITS, k
    if k <= 0:
        return Cut(-1, None)
    while True:
        width = max(width - RANGE_BITS, 0)
        size = 1 << width
        top = min(low + (size << RANGE_BITS), 1 << _HASH_BITS) - 1
        number = F.shiftright(F.col(column) - F.lit(low), width)
        counts = hashes.where(F.col(column).between(low, top)).groupBy(number.alias("range")).count().collect()
        for r in sorted(counts, key=lambda r: r["range"]):
            if wanted <= r["count"]:
                low += r["range"] * size
                break
            wanted -= r["count"]
        else:
            raise ValueError(f"fewer than {k} rows")
        if wanted == r["count"]:
            return Cut(low + size - 1, None)
        if size == 1:
            return Cut(low, wanted)


def rows_at(rows: DataFrame, column: str, numbers: DataFrame, n: int) -> DataFrame:
    """The rows standing at the places in ``numbers`` when ``rows`` are ordered by the hash in ``column``.

    ``numbers`` has one bigint column, ``place``, with values in [0, n), repeats
    allowed; ``n`` is the number of rows.  A row comes once for each time that its place is named.

    Hashes are counted in ranges, which gives the place where each range begins.
    Places are then looked up among the hashes of their own stretch of ``ROWS_PER_STRETCH``
    places.  Only hashes are sorted; the rows themselves are read for the chosen hashes.
    Different rows with the same 63-bit hash count as copies of the least of them.
    """
    bits = min(max(n // ROWS_PER_STRETCH, 1).bit_length() + 2, 20)
    hashes = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.shiftright(column, _HASH_BITS - bits))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # At most 2**20 rows of two numbers.
    begins = hashes.groupBy("range").agg(F.sum("n").alias("in_range")).select("range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("begin"))
    within = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        hashes.withColumn("start", F.coalesce(F.sum("n").over(within), F.lit(0)))
        .join(F.broadcast(begins), "range")
        .select(column, (F.col("begin") + F.col("start")).alias("first"), (F.col("begin") + F.col("start") + F.col("n") - 1).alias("last"))
    )
    stretch = lambda place: F.floor(F.col(place) / F.lit(ROWS_PER_STRETCH))
    marks = spans.withColumn("stretch", F.explode(F.sequence(stretch("first"), stretch("last")))).select(
        "stretch", F.greatest("first", F.col("stretch") * ROWS_PER_STRETCH).alias("place"), F.lit(0).alias("wanted"), column
    )
    asked = numbers.select(stretch("place").alias("stretch"), "place", F.lit(1).alias("wanted"), F.lit(None).cast("bigint").alias(column))
    up_to = Window.partitionBy("stretch").orderBy("place", "wanted").rowsBetween(Window.unboundedPreceding, 0)
    found = marks.unionByName(asked).withColumn("found", F.last(column, ignorenulls=True).over(up_to)).where("wanted = 1")
    times = found.groupBy(F.col("found").alias(column)).agg(F.count(F.lit(1)).alias("_vellum_times"))
    columns = [c for c in rows.columns if c != column]
    one = rows.join(times, column).groupBy(column, "_vellum_times").agg(F.min(F.struct(*columns)).alias("row"))
    return repeat_rows(one.select("row.*", "_vellum_times"), "_vellum_times")


# Places that one task looks up together.
ROWS_PER_STRETCH = 1_000_000
