"""Licence scan: a positional index of rare licence words.

Licence phrases and notices are templates: word sequences with a label.  The
index maps each template's rarest words (highest inverse document frequency
over the whole corpus) to their positions in it.  Where a file holds such a
word, the difference of the two positions says where the template would start.
Places that at least two rare words of a notice agree on are compared, word by
word, and a notice counts only if its key phrase stands at its place there.

The index is bounded by the templates, so it is part of the projection; files
are scanned without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.columns import free_name, let, words_of

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever their words stand in a row.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

# Notices: label, key phrase that must be present, opening words of the notice.
NOTICES = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "in compliance with the license", "you may not use this file except in compliance with the license"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("cc-by", "creative commons attribution 4 0", "licensed under the creative commons attribution 4 0 international license"),
]

# Index words per notice, how many of them must agree on a place, and the share of all words that must stand there.
RARE_WORDS = 4
MIN_RARE_WORDS = 2
MIN_AGREEMENT = 0.8


def scan_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z lowered."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return words_of(F.translate(text, upper, upper.lower()), SEPARATORS)


def licence_word_frequencies(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many documents each word of the templates occurs.

    One row per template word reaches the driver, whatever the corpus size.
    """
    vocabulary = sorted({w for _, phrase in PHRASES for w in phrase.split()} | {w for _, _, notice in NOTICES for w in notice.split()})
    known = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.explode(F.array_intersect(scan_words(F.col(text)), known)).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: counts.get(w, 0) for w in vocabulary}


def _rarest(words: list[str], frequencies: dict[str, int], n: int) -> list[tuple[int, str]]:
    """The first positions of the ``n`` rarest different words."""
    return sorted(((words.index(w), w) for w in set(words)), key=lambda x: (frequencies.get(x[1], 0), x[0]))[:n]


def _start(hits: Column, word: str, position: int) -> Column:
    """Where a template with ``word`` at ``position`` would start, for each place of the word."""
    return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - position)


def _starts(hits: Column, index: list[tuple[int, str]], least: int = 1) -> Column:
    """Where a template would start, by the places of at least so many of its index words."""
    postings = [_start(hits, word, position) for position, word in index]
    starts = F.filter(F.array_distinct(F.concat(*postings)), lambda s: s >= 0)
    if least == 1:
        return starts
    return let(F.array(*postings), lambda p: F.filter(starts, lambda s: F.size(F.filter(p, lambda one: F.array_contains(one, s))) >= least))


def _agreement(words: Column, start: Column, template: list[str]) -> Column:
    """Share of the template's words that stand at their own place."""
    same = [F.when(F.get(words, start + k) == w, 1).otherwise(0) for k, w in enumerate(template)]
    return sum(same[1:], same[0]) / len(template)


def _whole(words: Column, hits: Column, template: list[str], index: list[tuple[int, str]]) -> Column:
    """Starts at which every word of the template stands."""
    return F.filter(_starts(hits, index), lambda s: _agreement(words, s, template) == 1.0)


def _best(words: Column, hits: Column, template: list[str], index: list[tuple[int, str]], key: list[str]) -> Column:
    """The best agreement over all starts where the key phrase stands at its place; null if there is none."""
    at = next(i for i in range(len(template)) if template[i : i + len(key)] == key)
    agreed = lambda s: F.when(_agreement(words, s + at, key) == 1.0, _agreement(words, s, template))
    return F.array_max(F.transform(_starts(hits, index, MIN_RARE_WORDS), agreed))


def scan_licences(docs: DataFrame, text: str = "text", frequencies: dict[str, int] | None = None) -> DataFrame:
    """``docs`` with a struct column ``licence`` (``licence_`` if that name is taken).

    Fields: ``n_words``; ``n_base``, places where a phrase of ``PHRASES``
    stands; ``first_word`` and ``last_word``, the least and greatest of these
    places (null if none); ``base_labels`` and ``labels``, comma-joined, the
    latter with notices too; ``score``, the best share of a template found, 0
    if none was.  Every row comes back once; a null or empty text has no words
    and no labels.
    """
    frequencies = licence_word_frequencies(docs, text) if frequencies is None else frequencies
    phrases = [(label, p.split(), _rarest(p.split(), frequencies, 1)) for label, p in PHRASES]
    notices = [(label, key, n.split(), _rarest(n.split(), frequencies, RARE_WORDS)) for label, key, n in NOTICES]
    indexed = sorted({w for _, _, index in phrases for _, w in index} | {w for *_, index in notices for _, w in index})

    def scan(x: Column) -> Column:
        words, hits = x["words"], x["hits"]
        places = [_whole(words, hits, t, index) for _, t, index in phrases]
        found = []
        for label, key, t, index in notices:
            best = _best(words, hits, t, index, key.split())
            found.append(F.when(best >= MIN_AGREEMENT, F.struct(F.lit(label).alias("label"), best.alias("share"))))
        named = [F.when(F.size(p) > 0, F.struct(F.lit(label).alias("label"), F.lit(1.0).alias("share"))) for (label, *_), p in zip(phrases, places)]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.concat(*places).alias("places"),
            F.array_compact(F.array(*named)).alias("named"),
            F.array_compact(F.array(*named, *found)).alias("found"),
        )

    name = free_name(docs, "licence")
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    with_hits = lambda w: F.struct(
        w.alias("words"),
        F.filter(F.transform(w, lambda word, i: F.struct(word.alias("word"), i.alias("at"))), lambda h: h["word"].isin(indexed)).alias("hits"),
    )
    nothing = lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("places"),
        F.array().cast("array<struct<label:string,share:double>>").alias("named"),
        F.array().cast("array<struct<label:string,share:double>>").alias("found"),
    )
    scanned = let(let(scan_words(F.col(text)), with_hits), lambda x: F.when(F.size(x["hits"]) > 0, scan(x)).otherwise(nothing(x)))
    result = let(
        scanned,
        lambda s: F.struct(
            s["n_words"].alias("n_words"),
            F.size(s["places"]).cast("long").alias("n_base"),
            F.array_min(s["places"]).cast("long").alias("first_word"),
            F.array_max(s["places"]).cast("long").alias("last_word"),
            labels(s["named"]).alias("base_labels"),
            labels(s["found"]).alias("labels"),
            F.coalesce(F.array_max(F.transform(s["found"], lambda f: f["share"])), F.lit(0.0)).alias("score"),
        ),
    )
    return docs.withColumn(name, result)
