"""Quality rules: a threshold table compiled into one projection.

Every measure is a Spark expression on the whole text, so the rules add one
projection to the scan: no user functions and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.columns import free_name, let, words_of

# Frequent function words of English, French, German and Spanish, the languages that the stop-word rule can judge.
STOP_WORD_LANGUAGES = ["en", "fr", "de", "es"]
STOP_WORDS = """
the of and to in a is that for it as was with on by this are be or from
de la et le les des en un une du que qui dans pour est au
der die und den von zu das mit ist ein für
el los las y se del con por para su lo
""".split()

# Measure, least and greatest value of a text worth keeping (None: no bound).
THRESHOLDS = [
    ("mean_word_length", 2.5, 12.0),
    ("symbols_per_word", None, 0.1),
    ("duplicate_line_share", None, 0.34),
    ("upper_case_share", None, 0.5),
    ("stop_word_share", 0.02, None),
]

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a ``width``-word window that occurs at least twice.

    Windows are sorted by hash, so equal ones are neighbours; the cost grows
    with n log n however repetitive the text is.
    """

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        hashed = F.transform(starts, lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("h"), i.alias("at")))
        return F.when(F.size(w) >= width, F.sort_array(hashed))

    def repeated(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return F.coalesce(let(let(let(words, windows), repeated), covered), F.lit(0)).cast("long")


def quality_measures(text: Column) -> Column:
    """Counts over one text as a struct.  A null text counts as empty, and every count is then 0."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda words, lines: {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_window_words(words),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        "n_upper": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
    }
    as_struct = lambda words, lines: F.struct(*[c.cast("long").alias(k) for k, c in counts(words, lines).items()])
    return let(words_of(text), lambda words: let(lines, lambda found: as_struct(words, found)))


def _ratios(m: Column, language: Column) -> dict[str, Column]:
    words, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    return {
        "mean_word_length": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "duplicate_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "upper_case_share": m["n_upper"] / chars,
        "stop_word_share": F.when(language.isin(STOP_WORD_LANGUAGES), m["n_stop_words"] / words),
    }


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """``docs`` with a struct column ``quality`` (``quality_`` if that name is taken).

    The struct holds the counts of :func:`quality_measures`, ``base_failed``
    (fewer than 50 words, or more than half of them in repeated three-word
    windows), ``failed_rules`` (names of the thresholds that the text breaks)
    and ``kept``.  Every row of ``docs`` comes back once, repeated rows and null
    or empty texts included; the latter fail for having no words.

    The stop-word rule needs to know a text's language, from the column ``lang``.
    It passes texts in languages without a list of such words, and all texts where
    the language is null or the column is missing.
    """
    language = F.lower(F.col(lang)) if lang in docs.columns else F.lit(None).cast("string")

    def judge(m: Column) -> Column:
        base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        ratios, broken = _ratios(m, language), []
        for rule, least, greatest in thresholds:
            outside = F.lit(False)
            if least is not None:
                outside = outside | F.coalesce(ratios[rule] < least, F.lit(False))
            if greatest is not None:
                outside = outside | F.coalesce(ratios[rule] > greatest, F.lit(False))
            broken.append(F.when(outside, F.lit(rule)))
        failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        judged = m.withField("base_failed", base_failed).withField("failed_rules", failed)
        return judged.withField("kept", ~base_failed & (F.size(failed) == 0))

    # One expression, so that a filter on the verdict doesn't count everything again.
    return docs.withColumn(free_name(docs, "quality"), let(quality_measures(F.col(text)), judge))
