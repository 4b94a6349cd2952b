"""Ranks, verdicts and seeded choices: the same for any split of the input, with ties and a hot key."""

from collections import Counter

import pytest
from vellum.operators import ranks
from vellum.operators.metrics import run_summary
from vellum.operators.reports import duplicate_key_report
from vellum.operators.verdicts import flag_rows
from vellum.plans.curation import CurationConfig, run_curation
from vellum.session import work_path
from vellum.sources import publication, tables


@pytest.fixture()
def small_partitions(spark):
    """Adaptive execution cuts shuffles into many small tasks, as it does with large tables."""
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def splits(df):
    return {
        "scan": df,
        "by file": df.repartition(7, "source_file"),
        "rebalanced": df.hint("rebalance"),
        "joined": df.join(df.select("source_file").distinct(), "source_file").select(*df.columns),
    }


def test_verdicts_ignore_how_the_input_is_split(spark, odd, small_partitions):
    raw = tables.drawing_revisions(spark, odd)
    got = {name: Counter(tuple(r) for r in flag_rows(df).collect()) for name, df in splits(raw).items()}
    assert sum(got["scan"].values()) == raw.count()
    assert all(rows == got["scan"] for rows in got.values())


def test_shuffled_input_gives_the_same_publication(spark, sf001, small_partitions):
    raw = tables.drawing_revisions(spark, sf001)
    published = []
    for df in (raw, raw.hint("rebalance")):
        root = work_path(spark, "shuffled")
        config = CurationConfig(f"{root}/published", f"{root}/quarantine", register=False)
        run_curation(spark, df, config)
        published.append(Counter(tuple(r) for r in publication.read_curated(spark, config.publication_path).select(*raw.columns).collect()))
    assert published[0] == published[1] and published[0]


def test_ranks_run_from_one_to_n_with_ties_and_a_hot_key(spark, small_partitions, monkeypatch):
    monkeypatch.setattr(ranks, "COPIES_PER_TASK", 100)
    rows = [("hot", i % 977, "x") for i in range(6000)] + [("hot", 5, "copy")] * 900
    rows += [("b", None, "x"), ("b", 2, "x"), ("b", 2, "x"), (None, 1, "x"), (None, 0, "x"), ("one", 1, "x")]
    df = spark.createDataFrame(rows, "key string, at int, note string").repartition(5)
    got = ranks.rank_within_key(df, ["key"], ["at"]).collect()
    assert Counter((r.key, r["at"], r.note) for r in got) == Counter(rows)
    order = lambda r: (r["at"] is not None, r["at"] or 0, r.note)
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in got if r.key == key), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert [order(r) for r in mine] == sorted(map(order, mine))
    assert ranks.rank_within_key(df.limit(0), ["key"], ["at"]).count() == 0


def test_rows_at_equals_an_indexed_list(spark, monkeypatch):
    monkeypatch.setattr(ranks, "ROWS_PER_STRETCH", 50)
    values = [(i // 3, "a") for i in range(900)] + [(7, "hot")] * 400
    df = spark.createDataFrame(values, "v int, t string").withColumn("h", ranks.seeded_hash(1, "test", "v", "t"))
    ordered = [(r.v, r.t) for r in df.orderBy("h").collect()]
    places = [0, 1299, 1299, *range(0, 1300, 7)]
    asked = spark.createDataFrame([(p,) for p in places], "place bigint")
    got = ranks.rows_at(df, "h", asked, 1300).collect()
    assert Counter(tuple(r) for r in got) == Counter(ordered[p] for p in places)


def test_rows_of_single_keys_stay_where_they_are_read(spark, sf001, small_partitions):
    groups = ranks.split_by_key(tables.drawing_revisions(spark, sf001), ["drawing_number", "revision"])
    plan = groups.single._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "SortMergeJoin" not in plan and len(shuffles) == 2 and not any("drawing_number" in line for line in shuffles)


def test_verdicts_hold_where_all_keys_share_the_filter(spark, sf001, monkeypatch):
    raw = tables.drawing_revisions(spark, sf001)
    expected = Counter(tuple(r) for r in flag_rows(raw).collect())
    repeated = Counter(tuple(r) for r in duplicate_key_report(raw).collect())
    monkeypatch.setattr(ranks, "FILTER_WORDS", 1)
    assert Counter(tuple(r) for r in flag_rows(raw).collect()) == expected
    assert Counter(tuple(r) for r in duplicate_key_report(raw).collect()) == repeated
    assert min(r[2] for r in repeated) > 1
