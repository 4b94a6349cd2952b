"""The publication changes in one step: a job stopped before or after the switch leaves all old or all new rows."""

import datetime as dt

import pytest

from vellum.operators import changes as C
from vellum.plans import changes, cleaning
from vellum.plans.curation import republish, run_curation
from vellum.sources import catalog, publication, tables
from vellum.streaming import changes as SC
from vellum.testing import multiset


KEY = "drawing_number string, revision string"
VALUES = "status string, approved_by string, approved_date string, client_name string, superseded_by string"


class Stopped(Exception):
    """Stands for a driver that is lost at this point."""


def rows_of(spark, path):
    return multiset([tuple(r) for r in publication.read_curated(spark, path).collect()])


@pytest.fixture()
def months(spark, tmp_path):
    path = str(tmp_path / "published")
    rows = spark.range(60).selectExpr("id", "2025 AS issued_year", "CASE WHEN id % 3 > 0 THEN int(id % 3) END AS issued_month")
    publication.write_curated(rows, path)
    return path


def jobs(spark, path):
    current = publication.read_curated(spark, path)
    return {
        "publish": lambda: publication.write_curated(current.selectExpr("id + 1 AS id", "issued_year", "issued_month"), path),
        "replace a month": lambda: publication.replace_partitions(current.where("issued_month = 1 AND id > 9"), path, [(2025, 1), (2025, 2)]),
        "update": lambda: publication.update_rows(spark, path, current.where("id = 4").select("id"), ["id"], lambda r: r.where("id <> 4")),
    }


@pytest.mark.parametrize("name", ["publish", "replace a month", "update"])
def test_a_stop_leaves_all_old_or_all_new_rows(spark, months, monkeypatch, name):
    before, switch = rows_of(spark, months), publication._switch

    def stop(spark, path, version):
        raise Stopped

    monkeypatch.setattr(publication, "_switch", stop)
    with pytest.raises(Stopped):
        jobs(spark, months)[name]()
    assert rows_of(spark, months) == before

    def stop_after(spark, path, version):
        switch(spark, path, version)
        raise Stopped

    monkeypatch.setattr(publication, "_switch", stop_after)
    with pytest.raises(Stopped):
        jobs(spark, months)[name]()
    after = rows_of(spark, months)
    expected = {"publish": 60, "replace a month": 17 + 20, "update": 59}[name]
    assert after != before and sum(after.values()) == expected
    # What the stopped job wrote is the only thing left over.
    assert len(publication.unused_folders(spark, months)) == 1


def test_compaction_keeps_rows_and_stops_cleanly(spark, months, monkeypatch):
    rows = publication.read_curated(spark, months)
    publication.replace_partitions(rows.repartition(5).withColumn("issued_month", rows.issued_month), months)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    try:
        publication.write_curated(rows, months)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    before, switch = rows_of(spark, months), publication._switch
    assert {r.files for r in publication.partition_file_counts(spark, months).collect()} == {3}
    monkeypatch.setattr(publication, "_switch", lambda *_: (_ for _ in ()).throw(Stopped()))
    with pytest.raises(Stopped):
        publication.compact_partitions(spark, months)
    assert rows_of(spark, months) == before
    monkeypatch.setattr(publication, "_switch", switch)
    publication.compact_partitions(spark, months)
    assert rows_of(spark, months) == before
    assert {r.files for r in publication.partition_file_counts(spark, months).collect()} == {1}
    number = publication.current_version(spark, months).number
    publication.compact_partitions(spark, months)  # nothing left to do
    assert publication.current_version(spark, months).number == number


def test_a_second_writer_fails_without_effect(spark, months):
    version = publication.current_version(spark, months)
    with pytest.raises(publication.PublicationChangedError):
        publication._switch(spark, months, version)
    assert publication.current_version(spark, months) == version


def test_month_filters_prune_folders(spark, months):
    plan = publication.read_curated(spark, months).where("issued_month = 1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(issued_month" in plan


def test_table_is_never_absent_and_answers_sql(spark, sf001, monkeypatch):
    config = cleaning._config(spark, "sql", database="drawings", table="revisions_sql")
    raw = tables.drawing_revisions(spark, sf001)
    run_curation(spark, raw, config)
    count = "SELECT issued_year, issued_month, status, count(*) AS n FROM drawings.revisions_sql GROUP BY ALL"
    expected = lambda: multiset([tuple(r) for r in publication.read_curated(spark, config.publication_path).groupBy("issued_year", "issued_month", "status").count().collect()])
    assert multiset([tuple(r) for r in spark.sql(count).collect()]) == expected()

    statements, run = [], type(spark).sql

    def watch(self, text, *args, **kwargs):
        out = run(self, text, *args, **kwargs)
        statements.append(text.split("(")[0])
        if "drawings" in text:
            assert self.catalog.tableExists("drawings.revisions_sql")
        return out

    monkeypatch.setattr(type(spark), "sql", watch)
    republish(spark, raw.where("landed_at < '2026-01-01'"), config, [(2025, 3), (2025, 11)])
    assert multiset([tuple(r) for r in run(spark, count).collect()]) == expected()
    run_curation(spark, raw.where("issued_date LIKE '2025%' OR issued_date IS NULL"), config)
    assert statements and not any("DROP TABLE" in s for s in statements)
    assert multiset([tuple(r) for r in run(spark, count).collect()]) == expected()
    listed = {tuple(r) for r in catalog.listed_partitions(spark, "drawings", "revisions_sql").collect()}
    assert {y for y, _ in listed} == {2025, None}


def test_batch_and_stream_merge_agree(spark, sf001, odd, tmp_path):
    for folder in (sf001, odd):
        merged = changes.upsert_revision_updates(spark, folder)
        feed = tables.revision_updates(spark, folder)
        paths = SC.StateMergePaths(str(tmp_path / folder.rsplit("/", 1)[1]))
        SC.init_state(cleaning.curate_drawing_revisions(spark, folder), paths)
        cut = feed.selectExpr("percentile_approx(unix_micros(received_at), 0.5)").first()[0]
        for number, part in enumerate((f"unix_micros(received_at) > {cut}", f"unix_micros(received_at) <= {cut}")):
            SC.merge_batch(spark, feed.where(part), number, paths)
        state = SC.read_current_state(spark, paths).select(*changes.MERGED_COLUMNS)
        assert multiset([tuple(r) for r in state.collect()]) == multiset([tuple(r) for r in merged.collect()])
    assert merged.count() == 0  # the odd rows fail the gate


def test_update_after_a_removal_brings_the_row_back(spark):
    def change(number, op, day):
        values = [(number, "D", "A", op, dt.datetime(2025, 1, day), "Approved", None, None, "C", None)]
        return spark.createDataFrame(values, f"change_id bigint, {KEY}, op string, changed_at timestamp, {VALUES}")

    def state(rows):
        return [(r.deleted, r.status) for r in rows.collect()]

    row = spark.createDataFrame([("D", "A", "Draft", None, None, "C", None, False)], f"{KEY}, {VALUES}, deleted boolean")
    gone = C.apply_changes(row, change(1, "D", 2))
    assert state(gone) == [(True, "Draft")]
    assert state(C.apply_changes(gone, change(2, "U", 1))) == [(True, "Draft")]
    assert state(C.apply_changes(gone, change(2, "U", 3))) == [(False, "Approved")]


def test_large_writes_stay_where_they_are_until_files_are_many(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "large")
    rows = spark.range(0, 60, 1, 3).selectExpr("id", "2025 AS issued_year", "int(id % 2) + 1 AS issued_month")
    files = lambda: {r.files for r in publication.partition_file_counts(spark, path).collect()}
    publication.write_curated(rows, path, rows=publication.LARGE_ROWS + 1)
    assert files() == {3}
    monkeypatch.setattr(publication, "LARGE_BYTES", 0)
    months = [(2025, 1), (2025, 2)]
    publication.replace_partitions(rows, path, months)
    assert files() == {3}
    monkeypatch.setattr(publication, "MANY_FILES", 2)
    publication.replace_partitions(rows, path, months)
    assert files() == {1}
    assert sorted(r.id for r in publication.read_curated(spark, path).collect()) == list(range(60))
