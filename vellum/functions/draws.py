"""Seeded, partition-independent random draws.

A draw is a pure function of ``(seed, salt, key)``: the first 32 bits of
``md5("seed:salt:key")`` taken modulo ``n``.  Because it depends on nothing but
the row's own values, the same seed gives the same table however the rows are
split across tasks or recomputed after a lost executor, unlike ``rand()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.columns import ColumnLike, col_of


def hash32(seed: int | str, salt: str, *keys: ColumnLike) -> Column:
    """Unsigned 32-bit hash of ``seed:salt:key...`` as a bigint in [0, 2**32)."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [col_of(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def draw(n: ColumnLike | int, seed: int | str, salt: str, *keys: ColumnLike) -> Column:
    """Uniform integer in [0, n) fixed by seed, salt and key, as an int."""
    n_col = F.lit(n) if isinstance(n, int) else col_of(n)
    return F.pmod(hash32(seed, salt, *keys), n_col.cast("bigint")).cast("int")


def draw_row(n: int, seed: int | str, salt: str, *keys: ColumnLike) -> Column:
    """Uniform row number in [0, n) as a bigint, from 60 hash bits, for tables of any size."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [col_of(k).cast("string") for k in keys]
    bits = F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15), 16, 10).cast("bigint")
    return F.pmod(bits, F.lit(n).cast("bigint"))


def choose(values: list[str], seed: int | str, salt: str, *keys: ColumnLike) -> Column:
    """One of ``values`` chosen uniformly, fixed by seed, salt and key."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, draw(len(values), seed, salt, *keys) + F.lit(1))
