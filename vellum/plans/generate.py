"""Generator jobs: synthetic drawing tables sized and seeded from a folder of landed tables.

Each job takes ``(spark, folder)``.  The number of drawings defaults to the
number of distinct drawing numbers already landed, the client list to the
client master in client_id order and the engineer list to the roster's
distinct display names in engineer_id order, so the synthetic table grows with
the real one and uses its names.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import generate as G
from vellum.operators.metrics import EmptyInputError, QualityGateError
from vellum.operators.verdicts import DUPLICATE_LABEL, ISSUE, clean_rows, flag_rows
from vellum.plans.curation import CurationConfig, run_curation, stage_rows
from vellum.schema import EXPORT_COLUMNS
from vellum.session import work_path
from vellum.sources import csv_files, tables

log = logging.getLogger("vellum.generate")

SEED = 0
DIRTY_RATE = G.DEFAULT_DIRTY_RATE
SAMPLE_RATE = 0.05
# Wording of synthetic drawings unless the caller brings its own.
WORDING = G.Wording(
    materials=("Cast Iron", "Brass", "Copper", "Carbon Steel", "Nylon", "Oak"),
    title_nouns=("Hopper", "Conveyor", "Coupling", "Gusset", "Manifold", "Chute"),
    title_suffixes=("Layout", "Machining", "Installation", "Wiring"),
)
# Rows that one generated export file holds, on average.
ROWS_PER_FILE = 100_000


def landed_drawing_count(spark: SparkSession, folder: str) -> int:
    """Distinct non-NULL drawing numbers in the landed revisions."""
    return tables.drawing_revisions(spark, folder).where(F.col("drawing_number").isNotNull()).select("drawing_number").distinct().count()


def client_list(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Client names numbered in client_id order."""
    clients = tables.client_accounts(spark, folder).select(F.col("client_name").alias("value"), "client_id")
    return G.numbered(spark, clients, "client_id")


def engineer_list(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Distinct engineer display names numbered by their least engineer_id."""
    names = tables.engineers(spark, folder).groupBy(F.col("display_name").alias("value")).agg(F.min("engineer_id").alias("first_id"))
    return G.numbered(spark, names, "first_id")


def make_drawing_keys(spark: SparkSession, folder: str, n: int | None = None, start: int = G.DEFAULT_START_NUMBER) -> DataFrame:
    """``n`` sequential drawing numbers (default: as many as distinct landed drawings)."""
    count = landed_drawing_count(spark, folder) if n is None else n
    return G.drawing_keys(spark, count, start)


def draw_drawing_attributes(spark: SparkSession, folder: str, seed: int = SEED, wording: G.Wording = WORDING) -> DataFrame:
    """Client, type, material, sheet size and title per synthetic drawing."""
    clients, n_clients = client_list(spark, folder)
    drawn = G.draw_attributes(make_drawing_keys(spark, folder), clients, n_clients, wording, seed)
    return drawn.select("drawing_number", "client_index", "client_name", "drawing_type", "material", "sheet_size", "drawing_title")


def draw_issue_dates(
    spark: SparkSession,
    folder: str,
    seed: int = SEED,
    start: dt.date = G.DEFAULT_FIRST_ISSUE[0],
    end: dt.date = G.DEFAULT_FIRST_ISSUE[1],
) -> DataFrame:
    """First issue date per synthetic drawing, uniform over [start, end]."""
    return G.draw_first_issue(make_drawing_keys(spark, folder), seed, start, end)


def make_project_codes(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Project code per synthetic drawing."""
    return G.project_codes(draw_drawing_attributes(spark, folder, seed), seed)


def expand_revision_letters(spark: SparkSession, folder: str, seed: int = SEED, max_revisions: int = G.DEFAULT_MAX_REVISIONS) -> DataFrame:
    """1..max_revisions lettered revision rows per synthetic drawing."""
    return G.expand_revisions(make_drawing_keys(spark, folder), seed, max_revisions)


def chain_issue_dates(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Issue date of every synthetic revision."""
    return G.chain_dates(expand_revision_letters(spark, folder, seed), seed).select("drawing_number", "revision", "issued_date")


def assign_reviewers(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Author and a different checker of every synthetic revision."""
    people, n_people = engineer_list(spark, folder)
    named = G.assign_reviewers(expand_revision_letters(spark, folder, seed), people, n_people, seed)
    return named.select("drawing_number", "revision", "drawn_by", "checked_by")


def assign_revision_status(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Status, approval and successor link of every synthetic revision."""
    people, n_people = engineer_list(spark, folder)
    decided = G.assign_status(G.chain_dates(expand_revision_letters(spark, folder, seed), seed), people, n_people, seed)
    return decided.select("drawing_number", "revision", "status", "approved_by", "approved_date", "superseded_by")


def sample_exact_rows(spark: SparkSession, folder: str, rate: float = SAMPLE_RATE, seed: int = SEED) -> DataFrame:
    """Every order key, exactly floor(N x rate) of them marked."""
    orders = tables.read_table(spark, folder, "orders").select("o_orderkey")
    return G.sample_exact(orders, ["o_orderkey"], rate, seed).select("o_orderkey", "marked")


FAULT_COLUMNS = ["drawing_number", "revision", "client_name", "source_file"]


def _faulted(spark: SparkSession, folder: str, rate: float, seed: int) -> DataFrame:
    published = clean_rows(flag_rows(tables.drawing_revisions(spark, folder))).select(*FAULT_COLUMNS)
    return G.inject_blanks(published, ["drawing_number", "revision"], rate, seed)


def inject_blank_fields(spark: SparkSession, folder: str, rate: float = DIRTY_RATE, seed: int = SEED) -> DataFrame:
    """Published rows with seeded missing-field faults and the fault given to each."""
    return _faulted(spark, folder, rate, seed).select(*FAULT_COLUMNS, "fault")


def inject_duplicate_rows(spark: SparkSession, folder: str, rate: float = DIRTY_RATE, seed: int = SEED) -> DataFrame:
    """The faulted published rows plus max(1, marked div 3) appended exact copies."""
    faulted = _faulted(spark, folder, rate, seed).checkpoint(eager=True)
    marked = faulted.where(F.col("marked")).count()
    return G.inject_duplicates(faulted.select(*FAULT_COLUMNS), marked, seed)


def shuffle_rows(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Every order key with a seeded sort key."""
    orders = tables.read_table(spark, folder, "orders").select("o_orderkey")
    return G.shuffle_order(orders, ["o_orderkey"], seed)


def _generated(spark: SparkSession, folder: str, n: int | None, rate: float, seed: int, wording: G.Wording) -> DataFrame:
    clients, n_clients = client_list(spark, folder)
    people, n_people = engineer_list(spark, folder)
    n = landed_drawing_count(spark, folder) if n is None else n
    return G.generate_drawings(spark, n, clients, n_clients, people, n_people, wording, seed=seed, dirty_rate=rate)


def generate_drawing_revisions(
    spark: SparkSession, folder: str, seed: int = SEED, dirty_rate: float = DIRTY_RATE, wording: G.Wording = WORDING
) -> DataFrame:
    """A synthetic raw revision table as large as the landed one, with seeded faults, in shuffled order."""
    return _generated(spark, folder, None, dirty_rate, seed, wording).select(*EXPORT_COLUMNS, "sort_key")


def clean_generated_revisions(
    spark: SparkSession, folder: str, n: int | None = None, rate: float = DIRTY_RATE, seed: int = SEED, wording: G.Wording = WORDING
) -> DataFrame:
    """Generate revisions with known faults, land them as CSV, clean them, and compare what was seeded with what was found.

    One row per reason.  Rows are compared by value, as many times as they occur.
    """
    rows, _ = stage_rows(spark, _generated(spark, folder, n, rate, seed, wording), "generated")
    total = rows.count()
    landing = work_path(spark, "generated-csv")
    number = F.pmod("sort_key", F.lit(total // ROWS_PER_FILE + 1))
    csv_files.land_raw_csv(rows.withColumn("source_file", F.format_string("generated-%06d.csv", number)), landing)

    landed = csv_files.read_raw_csv(spark, landing)
    root = work_path(spark, "generated-clean")
    config = CurationConfig(publication_path=f"{root}/curated", quarantine_path=f"{root}/quarantine", table="revisions_generated")
    try:
        run_curation(spark, landed, config)
    except (QualityGateError, EmptyInputError) as err:
        log.warning("run did not publish: %s", err)
    quarantine = csv_files.read_csv(spark, config.quarantine_path, landed.schema.add(ISSUE, "string"))

    reason = (
        F.when(F.col("drawing_number").isNull(), "missing_drawing_number")
        .when(F.col("client_name").isNull(), "missing_client_name")
        .when(F.col("is_copy"), DUPLICATE_LABEL)
    )
    seeded = rows.withColumn(ISSUE, reason).where(F.col(ISSUE).isNotNull())
    both = seeded.select(ISSUE, *EXPORT_COLUMNS, F.lit(1).alias("s"), F.lit(0).alias("f")).unionByName(
        quarantine.select(ISSUE, *EXPORT_COLUMNS, F.lit(0).alias("s"), F.lit(1).alias("f"))
    )
    per_value = both.groupBy(ISSUE, *EXPORT_COLUMNS).agg(F.sum("s").alias("s"), F.sum("f").alias("f"))
    counts = per_value.groupBy(ISSUE).agg(
        F.sum("s").alias("seeded"),
        F.sum("f").alias("found"),
        F.sum(F.greatest(F.col("s") - F.col("f"), F.lit(0))).alias("missed"),
        F.sum(F.greatest(F.col("f") - F.col("s"), F.lit(0))).alias("unexpected"),
    )
    reasons = spark.createDataFrame([("missing_drawing_number",), ("missing_client_name",), (DUPLICATE_LABEL,)], f"{ISSUE} string")
    return reasons.join(counts, ISSUE, "left").select(
        ISSUE, F.lit(total).cast("bigint").alias("total_rows"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("seeded", "found", "missed", "unexpected")]
    )
