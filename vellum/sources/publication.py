"""The published (curated) dataset: month-partitioned Parquet that changes in one step.

Under the publication's folder lie

* ``write=<id>/issued_year=.../issued_month=...``: what one write produced;
* ``_versions/<number>.json``: for each version, the partition folders that make
  it up and the schema.  The greatest number is the current version.

Every change (a new publication, replaced months, a compaction, a merge) writes
its rows into a folder of its own and then adds one version file by a rename.
Until then readers get all old rows, afterwards all new ones, and a job stopped
on the way leaves nothing but an unused folder.  As no file is overwritten or
deleted, readers of the version before finish undisturbed, and a job can read the
rows that it replaces.  ``unused_folders`` lists what may be deleted by whoever
keeps the storage.

One job at a time may change a publication: a second one that finds the next
version taken fails without effect.

Small writes use a ``rebalance`` hint on the partition columns, so that each month
gets few files.  Large ones are not shuffled, as that would move several times the
size of the files: each task adds a file to every month that it has rows for.
When large partitions of more than ``MANY_FILES`` files each are replaced, their rows
are shuffled all the same, and each gets few, large files again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.operators.ranks import split_by_match
from vellum.schema import DATE_PART_COLUMNS
from vellum.session import hadoop_fs, shuffles_dropped, unsorted_partitions

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A write of more rows, or one that replaces files of more bytes, is large.
LARGE_ROWS = 1_000_000
LARGE_BYTES = 32 << 20

# Files of a partition, on average, above which a large write merges them.
MANY_FILES = 100

_WRITE = "write"
_VERSIONS = "_versions"


class PublicationChangedError(RuntimeError):
    """Another job changed the publication meanwhile; nothing was published."""


@dataclass(frozen=True)
class Version:
    """The partition folders that make up a publication, relative to its own folder, and its columns."""

    number: int
    schema: T.StructType
    folders: tuple[str, ...]

    def by_partition(self) -> dict[str, str]:
        """Folder of each partition, by the partition's name such as ``issued_year=2025/issued_month=3``."""
        return {f.split("/", 1)[1]: f for f in self.folders}


# --------------------------------------------------------------------------- versions


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The version that readers get now; None where nothing was published."""
    fs, folder = hadoop_fs(spark, f"{path.rstrip('/')}/{_VERSIONS}")
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
    return read_version(spark, path, max(numbers)) if numbers else None


def _version_file(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{_VERSIONS}/{number:010d}.json"


def read_version(spark: SparkSession, path: str, number: int) -> Version:
    fs, file = hadoop_fs(spark, _version_file(path, number))
    stream = fs.open(file)
    try:
        content = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(number, T.StructType.fromJson(content["schema"]), tuple(content["folders"]))


def _switch(spark: SparkSession, path: str, version: Version) -> None:
    """Make ``version`` the current one: its file is written aside and renamed, which is the one step that readers see."""
    fs, target = hadoop_fs(spark, _version_file(path, version.number))
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    try:
        out.write(json.dumps({"schema": version.schema.jsonValue(), "folders": list(version.folders)}).encode())
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise PublicationChangedError(f"version {version.number} of {path} is taken; read the publication again and repeat")


def _write(df: DataFrame, path: str, partition_by: Sequence[str], one_file: bool = False, few_files: bool = True) -> list[str]:
    """Write the rows into a new folder; return its partition folders relative to ``path``."""
    spark, name = df.sparkSession, f"{_WRITE}={uuid.uuid4().hex[:12]}"
    columns = [F.col(c) for c in partition_by]
    dealt = df.repartition(*columns) if one_file else df.hint("rebalance", *partition_by) if few_files else df
    with shuffles_dropped(spark), unsorted_partitions(spark):
        dealt.write.partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/{name}")
    fs, root = hadoop_fs(spark, f"{path.rstrip('/')}/{name}")
    level = [(root, name)]
    for _ in partition_by:
        level = [(s.getPath(), f"{at}/{s.getPath().getName()}") for p, at in level for s in fs.listStatus(p) if s.isDirectory() and "=" in s.getPath().getName()]
    return sorted(at for _, at in level)


def _file_sizes(spark: SparkSession, path: str, folder: str) -> list[int]:
    fs, leaf = hadoop_fs(spark, f"{path.rstrip('/')}/{folder}")
    return [s.getLen() for s in fs.listStatus(leaf) if not s.getPath().getName().startswith(("_", "."))]


def _schema(df: DataFrame, partition_by: Sequence[str], before: T.StructType | None = None) -> T.StructType:
    """The columns of ``before`` and those that ``df`` adds, then the partition columns as int; all may be NULL."""
    fields = {f.name: f for f in [*(before.fields if before else []), *df.schema.fields] if f.name not in partition_by}
    parts = [T.StructField(c, T.IntegerType(), True) for c in partition_by]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields.values()] + parts)


# --------------------------------------------------------------------------- changes


def write_curated(df: DataFrame, path: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS), rows: int = 0) -> None:
    """Replace the whole publication at ``path`` with ``df``, partitioned by ``partition_by``.

    Say in ``rows`` about how many rows there are, where that is known, so that a large write isn't shuffled.
    """
    before = current_version(df.sparkSession, path)
    folders = _write(df, path, partition_by, few_files=rows <= LARGE_ROWS)
    _switch(df.sparkSession, path, Version(before.number + 1 if before else 1, _schema(df, partition_by), tuple(folders)))


def partition_name(partition_by: Sequence[str], values: Sequence[int | None]) -> str:
    return "/".join(f"{c}={DEFAULT_PARTITION if v is None else v}" for c, v in zip(partition_by, values))


def replace_partitions(
    df: DataFrame,
    path: str,
    partitions: Iterable[Sequence[int | None]] = (),
    partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS),
    one_file: bool = False,
) -> None:
    """Replace the partitions that ``df`` has rows for, and remove those in ``partitions`` that it has none for.

    ``df`` may be computed from the rows being replaced.  All other partitions keep their files.
    """
    before = current_version(df.sparkSession, path)
    if before is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    named = {partition_name(partition_by, p) for p in partitions}
    replaced = [f for name, f in before.by_partition().items() if name in named]
    sizes = [size for f in replaced for size in _file_sizes(df.sparkSession, path, f)]
    few_files = sum(sizes) <= LARGE_BYTES or len(sizes) > MANY_FILES * len(replaced)
    written = _write(df, path, partition_by, one_file, few_files)
    gone = {f.split("/", 1)[1] for f in written} | named
    kept = [f for name, f in before.by_partition().items() if name not in gone]
    _switch(df.sparkSession, path, Version(before.number + 1, _schema(df, partition_by, before.schema), tuple(kept + written)))


def add_rows(df: DataFrame, path: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> None:
    """Add ``df`` to the partitions that its rows belong to; the driver gets the names of those partitions."""
    months = [tuple(r) for r in df.select(*partition_by).distinct().collect()]
    if months:
        held = read_partitions(df.sparkSession, path, months, partition_by)
        replace_partitions(held.unionByName(df, allowMissingColumns=True), path, months, partition_by)


def update_rows(
    spark: SparkSession,
    path: str,
    changed: DataFrame,
    keys: Sequence[str],
    update: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS),
) -> int:
    """Pass the partitions that hold a key of ``changed`` through ``update``; return how many there are.

    Only those partitions are read whole and written again.  The driver gets
    their names, at most one for each partition of the publication.
    """
    keys = list(keys)
    held = read_curated(spark, path, partition_by).join(changed.select(*keys), keys, "left_semi")
    affected = [tuple(r) for r in held.select(*partition_by).distinct().collect()]
    if affected:
        replace_partitions(update(read_partitions(spark, path, affected, partition_by)), path, affected, partition_by)
    return len(affected)


def replace_rows(
    spark: SparkSession,
    path: str,
    removed: DataFrame,
    added: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS),
) -> None:
    """Take out the rows whose key is in ``removed`` (NULL equals NULL) and add ``added``, in one step.

    A row may so move to another partition.  Only partitions that lose or get
    rows are written again; the driver gets their names.
    """
    gone = removed.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    same_key = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    losing = read_curated(spark, path, partition_by).join(gone, same_key, "left_semi").select(*partition_by)
    touched = [tuple(r) for r in losing.union(added.select(*partition_by)).distinct().collect()]
    if touched:
        # Only rows that may go are shuffled.
        may_go, others = split_by_match(read_partitions(spark, path, touched, partition_by), keys, removed)
        stays = others.unionByName(may_go.join(gone, same_key, "left_anti"))
        replace_partitions(stays.unionByName(added, allowMissingColumns=True), path, touched, partition_by)


def restore_version(spark: SparkSession, path: str, number: int) -> None:
    """Make the rows of an earlier version the current ones again, in one step and without writing any row."""
    current = current_version(spark, path)
    if current is not None and current.number != number:
        earlier = read_version(spark, path, number)
        _switch(spark, path, Version(current.number + 1, earlier.schema, earlier.folders))


def compact_partitions(spark: SparkSession, path: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> None:
    """Rewrite the partitions that have several data files so that each has one, in one step for all."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    many = [folder for folder in version.folders if len(_file_sizes(spark, path, folder)) > 1]
    if many:
        replace_partitions(_read(spark, path, version, many), path, partition_by=partition_by, one_file=True)


def unused_folders(spark: SparkSession, path: str, keep_versions: int = 2) -> list[str]:
    """Folders that none of the last ``keep_versions`` versions uses, left by replaced versions and stopped jobs.

    The library never deletes them.  Delete them when no reader is older than
    those versions and no job is writing.
    """
    current = current_version(spark, path)
    if current is None:
        return []
    numbers = range(max(1, current.number - keep_versions + 1), current.number + 1)
    used = {f for n in numbers for f in read_version(spark, path, n).folders}
    writes_in_use = {f.split("/", 1)[0] for f in used}
    fs, root = hadoop_fs(spark, path)
    writes = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith(f"{_WRITE}=")]
    unused = [str(w.toString()) for w in writes if w.getName() not in writes_in_use]
    earlier = {f for n in range(1, numbers.start) if fs.exists(hadoop_fs(spark, _version_file(path, n))[1]) for f in read_version(spark, path, n).folders}
    return sorted(unused + [f"{path.rstrip('/')}/{f}" for f in earlier - used if f.split("/", 1)[0] in writes_in_use])


# --------------------------------------------------------------------------- reading


def _read(spark: SparkSession, path: str, version: Version, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], version.schema)
    root = path.rstrip("/")
    rows = spark.read.schema(version.schema).option("basePath", root).parquet(*[f"{root}/{f}" for f in folders])
    return rows.select(*version.schema.names)


def read_curated(spark: SparkSession, path: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> DataFrame:
    """The current version, with its partition columns found from the folder names as int (NULL for the default partition).

    Filters on the partition columns prune the folders that are read.
    """
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return _read(spark, path, version, version.folders)


def read_differing(spark: SparkSession, path: str, first: int, second: int) -> tuple[DataFrame, DataFrame]:
    """The rows of two versions, without the partitions whose files both share."""
    one, two = read_version(spark, path, first), read_version(spark, path, second)
    shared = set(one.folders) & set(two.folders)
    return tuple(_read(spark, path, v, [f for f in v.folders if f not in shared]) for v in (one, two))


def read_partitions(
    spark: SparkSession, path: str, partitions: Iterable[Sequence[int | None]], partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)
) -> DataFrame:
    """The rows of the given partitions of the current version; those that it lacks give none."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    folders = version.by_partition()
    return _read(spark, path, version, [folders[n] for n in (partition_name(partition_by, p) for p in partitions) if n in folders])


def partition_file_counts(spark: SparkSession, path: str, partition_by: Sequence[str] = tuple(DATE_PART_COLUMNS)) -> DataFrame:
    """Data files and rows per partition, from the files' own metadata column."""
    df = read_curated(spark, path, partition_by)
    return df.groupBy(*partition_by).agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )
