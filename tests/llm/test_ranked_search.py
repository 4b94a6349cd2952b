"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from vellum.llm import ranked_search as R


def brute_force(documents, queries, best=20):
    """Rows ``(query id, rank, doc id, score)``, worked out document by document."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc, Counter(words(text))) for doc, text in documents if words(text)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for query, text in queries:
        scored = []
        for doc, counts in counted:
            m = 100 - 25 + (25 * counts.total() * n) // total
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1000000000 * counts[t]) // (1000 * counts[t] + 12 * m)) for t in words(text) if t in counts]
            if sum(parts) > 0:
                scored.append((-sum(parts), doc is None, doc or 0, doc))
        out += [(query, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored, key=lambda s: s[:3])[:best], 1)]
    return Counter(out)


@pytest.mark.parametrize("shard,block,window,terms", [(32768, 128, 4096, 10**6), (60, 4, 16, 40)])
def test_search_equals_brute_force(spark, monkeypatch, shard, block, window, terms):
    for name, value in {"SHARD_DOCUMENTS": shard, "BLOCK_POSTINGS": block, "WINDOW_DOCUMENTS": window, "TERMS_PER_PASS": terms}.items():
        monkeypatch.setattr(R, name, value)
    draw = random.Random(5)
    vocabulary = [f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(400)] + ["Été", "日本", "X1"]
    documents = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 60)))) for i in range(300)]
    documents += [(300 + i, "w1 w1 same text w7") for i in range(40)]  # ties beyond the last rank
    documents += [(5, documents[5][1]), (None, "w1 w9"), (900, None), (901, ""), (902, " .,\n"), (903, "w2 " * 30_000), (904, "ÉTÉ été X1x")]
    queries = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 12)))) for i in range(25)]
    queries += [(50, None), (51, ""), (52, "unheard"), (53, "w1 W1, w1"), (53, "w1 W1, w1"), (None, "w9"), (54, "same"), (55, "été")]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in documents], "doc_id bigint, text string, score int, row string").repartition(3)
    items = spark.createDataFrame(queries, "item_id bigint, text string")
    got = Counter(tuple(r) for r in R.search(docs, items).collect())
    assert got == brute_force(documents, queries)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert R.search(none, items).count() == 0
    assert R.search(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
