"""Deleting clients' rows from all stores, against plain SQL and small tables with odd rows."""

import datetime as dt

import pytest

from vellum.plans import purge
from vellum.schema import CHANGE_COLUMNS, RAW_SCHEMA
from vellum.session import work_path
from vellum.testing import assert_same_rows, multiset


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(purge.purge_client_data(spark, path), path, purge.INACTIVE_CLIENT_ROWS_SQL)


def _row(number, revision, client, day=1):
    values = {f.name: None for f in RAW_SCHEMA.fields}
    values.update(drawing_number=number, revision=revision, client_name=client, issued_date="2025-03-04", source_file="f.csv", landed_at=dt.datetime(2025, 4, day))
    return tuple(values[f.name] for f in RAW_SCHEMA.fields)


def _change(spark, rows):
    text = ", ".join(f"{c} {'bigint' if c == 'change_id' else 'timestamp' if c.endswith('_at') else 'string'}" for c in CHANGE_COLUMNS)
    return spark.createDataFrame([tuple({"change_id": i, "drawing_number": n, "revision": "A", "op": "U", "client_name": c}.get(k) for k in CHANGE_COLUMNS) for i, (n, c) in enumerate(rows)], text)


GONE = [
    _row("D1", "A", "Acme"),
    _row("D1", "A", " ACME ", day=2),  # a duplicate, in another spelling
    _row("D1", "B", None),  # all named rows of D1 mean Acme
    _row(None, "A", "acme"),
]
STAYS = [
    _row("D2", "A", "Beta"),
    _row("D2", "B", ""),
    _row("D3", "A", "Beta", day=2),  # two clients are named for D3
    _row("D3", "C", "  "),
    _row("D4", "A", "Acme Ltd"),  # not in the master
    _row(" ", "A", None),
]


def test_no_store_keeps_a_purged_row_and_no_other_row_is_lost(spark):
    landed = spark.createDataFrame(GONE + STAYS + [_row("D3", "B", "Acme")], RAW_SCHEMA)
    changes = _change(spark, [("D1", None), ("D1", "Beta"), ("D2", "Acme"), ("D2", "Acme"), ("D3", None), ("D9", None)])
    clients = spark.createDataFrame([(1, "Acme"), (2, "Beta"), (3, "Gamma"), (4, "ACME")], "client_id bigint, client_name string")
    root = work_path(spark, "purge-test")
    before, after = purge.Stores(f"{root}/before", "purge_test"), purge.Stores(f"{root}/after", "purge_test")
    purge.fill_stores(spark, landed, changes, before)
    held = {name: multiset([tuple(r) for r in rows.collect()]) for name, rows in before.read(spark).items()}
    counts = purge.purge_clients(spark, before, clients, spark.createDataFrame([(1,), (3,)], "client_id bigint"), after)
    deleted = {(r.client_id, r.store): r.deleted for r in counts.collect()}
    assert deleted == {(1, "landed"): 5, (1, "publication"): 2, (1, "quarantine"): 3, (1, "changes"): 3} | {(3, s): 0 for s in held}
    left = {name: multiset([tuple(r) for r in rows.collect()]) for name, rows in after.read(spark).items()}
    assert left["landed"] == multiset(STAYS)
    for name in held:
        assert not left[name] - held[name] and sum((held[name] - left[name]).values()) == deleted[1, name]
    assert spark.table("drawings.purge_test").count() == sum(left["publication"].values())
