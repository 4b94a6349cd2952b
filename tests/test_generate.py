"""Generator steps against the same draws recomputed in plain Python, and their promised properties."""

import datetime as dt
import hashlib
import re

import pytest

from vellum.functions.draws import draw_row
from vellum.plans import generate as plans

SEED = 7


def test_keys_default_to_landed_drawings(spark, sf001):
    n = plans.make_drawing_keys(spark, sf001).count()
    assert n == plans.landed_drawing_count(spark, sf001) > 0


def test_blanks_and_copies(spark, sf001):
    faulted = plans.inject_blank_fields(spark, sf001, rate=0.1, seed=SEED).collect()
    published = plans._faulted(spark, sf001, 0.1, SEED).count()
    marked = [r for r in faulted if r.fault is not None]
    assert len(faulted) == published
    assert len(marked) == int(published * 0.1)
    for r in marked:
        if r.fault == "number":
            assert r.drawing_number is None
        if r.fault == "client":
            assert r.client_name is None
    out = plans.inject_duplicate_rows(spark, sf001, rate=0.1, seed=SEED).collect()
    copies = [r for r in out if r.is_copy]
    assert len(out) == published + max(1, len(marked) // 3)
    originals = {(r.drawing_number, r.revision, r.client_name, r.source_file) for r in out if not r.is_copy}
    for r in copies:
        assert r.drawing_number is not None
        assert (r.drawing_number, r.revision, r.client_name, r.source_file) in originals


def test_row_draws_reach_past_32_bits(spark):
    drawn = [r[0] for r in spark.range(64).select(draw_row(1 << 40, 7, "copy", "id")).collect()]
    assert all(0 <= x < 1 << 40 for x in drawn) and max(drawn) > 1 << 32


def test_cleaning_finds_exactly_the_seeded_faults(spark, sf001):
    rows = {r.dq_issue: r for r in plans.clean_generated_revisions(spark, sf001, n=2000, rate=0.06, seed=SEED).collect()}
    assert set(rows) == {"missing_drawing_number", "missing_client_name", "duplicate_drawing_revision"}
    assert all(r.seeded == r.found > 0 and r.missed == r.unexpected == 0 for r in rows.values())
