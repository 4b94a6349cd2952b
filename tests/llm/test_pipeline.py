"""Each stage of the corpus pipeline on a small table with nulls, repeated rows and clashing columns."""

import random

import pytest

import corpus_pipeline as P

# Texts made up for the test.
VOCABULARY = "the of river stone cloud under bright seven walking and paper window slowly green in to a is with lantern harbour".split()


def prose(seed, words=90):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


ITEM = prose(99, 30)
SECRET = "password = hunter2hunter2hunter2"
TEXTS = {
    1: prose(1),
    2: prose(1),  # an exact copy
    3: prose(3) + " " + ITEM,
    4: prose(4) + " " + SECRET,
    5: None,
    6: "",
    7: "%%% *** ### " * 40,
    8: " ".join(["утром", "рыбаки", "вышли", "к", "реке", "и", "долго", "смотрели", "на", "воду"][i * i % 10] + str(i % 37) for i in range(80)),
}
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality int, secrets string, benchmark_items string, _row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    row = lambda i, text: (i, text, "ru" if i == 8 else "en", None, len(text or ""), 7, "clash", None, i)
    rows = [row(i, t) for i, t in TEXTS.items()] + [row(4, TEXTS[4]), (None, prose(9), None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted((r["doc_id"] or 0 for r in df.collect()))


@pytest.mark.parametrize(
    "stage,kept",
    [
        (P.apply_quality_rules, [0, 1, 2, 3, 4, 4, 8]),
        (P.remove_near_duplicates, [0, 1, 3, 4, 5, 6, 7, 8]),
        (P.remove_benchmark_leaks, [0, 1, 2, 4, 4, 5, 6, 7, 8]),
        (P.redact_secrets, [0, 1, 2, 3, 4, 4, 5, 6, 7, 8]),
    ],
)
def test_stages_keep_the_right_rows_and_all_columns(spark, folder, docs, stage, kept):
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns and ids(result) == kept
    assert {r["secrets"] for r in result.collect() if r["doc_id"]} == {"clash"}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_secrets_leave_the_text(spark, folder, docs):
    redacted = [r for r in P.redact_secrets(spark, docs, folder).collect() if r["doc_id"] == 4]
    assert len(redacted) == 2 and all("hunter2" not in r["text"] and r["n_chars"] == len(r["text"]) for r in redacted)


def test_whole_pipeline(spark, folder):
    result = P.run(spark, folder)
    assert ids(result) == [0, 1, 4, 8] and all(len(r["ids"]) > 20 for r in result.collect())


def test_ids_of_null_and_empty_texts_are_empty(spark, folder, docs):
    encoded = {r["doc_id"]: r["ids"] for r in P.encode_documents(spark, docs, folder).collect()}
    assert encoded[5] == encoded[6] == [] and encoded[1] == encoded[2] != []
