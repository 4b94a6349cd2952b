"""Landed files judged as a stream: the same rows for any batches and after a stop, and equal to plain SQL."""

import pytest

from vellum.plans.cleaning import FLAGGED_ROWS_SQL
from vellum.streaming import file_alerts as FA

# Each file's own and its sender's earlier figures.
FILE_FIGURES_SQL = f"""
WITH counts AS (SELECT source_file, count(*) AS rows, count(dq_issue) AS bad FROM ({FLAGGED_ROWS_SQL}) GROUP BY source_file),
files AS (SELECT f.*, coalesce(rows, 0) AS rows, coalesce(bad, 0) AS bad FROM landed_files f LEFT JOIN counts ON source_file = file_path)
SELECT file_id, uploader, rows, bad, count(*) OVER w AS earlier_files,
       coalesce(sum(rows) OVER w, 0)::BIGINT AS earlier_rows, coalesce(sum(bad) OVER w, 0)::BIGINT AS earlier_bad
FROM files WINDOW w AS (PARTITION BY uploader ORDER BY landed_at, file_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


class Stopped(Exception):
    """Stands for a driver that is lost at this point."""


def test_history_judges_first_empty_and_odd_files():
    first = FA.SenderHistory()
    assert first.reasons(1000, 40, None) == [] and first.reasons(0, 0, 0) == []
    assert first.reasons(1000, 400, 1000) == ["bad_rate_high"]
    assert first.reasons(10, 0, 12) == ["declared_rows_mismatch"]
    for _ in range(8):
        first.add(1000, 300)
    assert first.reasons(1000, 310, 1000) == []  # usual for this sender
    assert first.reasons(0, 0, None) == ["size_small"]
    assert first.reasons(90_000, 27_000, None) == ["size_large"]
