"""Quality classifier with hierarchical empirical Bayes.

A logistic model gives each document's own evidence.  Sites add theirs: the mean
evidence of a host is shrunk towards the corpus mean, and that of each path
towards its host's, the more so the fewer documents there are.  How strongly is
estimated from how much sites really differ.  A document's posterior odds are
its own odds times those of its site relative to the corpus.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.columns import words_of
from vellum.session import work_path

# The model is fitted on at most this many labelled documents, chosen by hash.
MAX_LABELLED = 20_000
WORD_FEATURES = 1 << 14
SHAPES = ["symbol_share", "upper_share", "distinct_share", "word_length"]
# Bounds of a probability's evidence, and of the documents that a prior counts for.
LEAST_CHANCE = 1e-4
LEAST_PRIOR, GREATEST_PRIOR = 2.0, 10_000.0


def text_features(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_features`` in place of ``text``: words and ratios of the whole text, for all models alike."""
    t = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.length(t), F.lit(1))
    # Columns of their own, so that texts are split into words once, and repeated words dropped once.
    docs = docs.withColumn("_all_words", words_of(F.lower(t), r"[\s\p{Punct}]+"))
    docs = docs.withColumn("_words", F.array_distinct("_all_words"))
    count = F.greatest(F.size("_all_words"), F.lit(1))
    docs = docs.withColumns(
        {
            "symbol_share": (F.length(t) - F.length(F.translate(t, "#*$%&|<>!{}[]\\~^@=_", ""))) / chars,
            "upper_share": (F.length(t) - F.length(F.translate(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) / chars,
            "distinct_share": F.size("_words") / count,
            "word_length": F.log1p(chars / count),
        }
    )
    docs = HashingTF(inputCol="_words", outputCol="_hashed", numFeatures=WORD_FEATURES, binary=True).transform(docs)
    docs = VectorAssembler(inputCols=[*SHAPES, "_hashed"], outputCol="_features").transform(docs)
    return docs.drop("_all_words", "_words", "_hashed", *SHAPES, text)


def fit_evidence(labelled: DataFrame, label: str) -> LogisticRegressionModel | float:
    """A logistic model of ``label`` (0 or 1), or the only rate there is if labels don't differ."""
    seen = labelled.where(F.col(label).isNotNull())
    count, share = seen.agg(F.count(F.lit(1)), F.avg(label)).first()
    if not count or share in (0.0, 1.0):
        return 0.5 if share is None else share
    return LogisticRegression(
        featuresCol="_features", labelCol=label, regParam=0.01, maxIter=25, probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_y"
    ).fit(seen)


def _score(docs: DataFrame, model: LogisticRegressionModel | float, name: str) -> DataFrame:
    if isinstance(model, float):
        return docs.withColumn(name, F.lit(model))
    return model.transform(docs).withColumn(name, vector_to_array("_p")[1]).drop("_p", "_raw", "_y")


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - LEAST_CHANCE)), F.lit(LEAST_CHANCE))
    return F.log(p / (1 - p))


def _prior_weight(sites: DataFrame, centre: Column) -> float:
    """How many documents the prior counts for, from the spread of site means around ``centre``.

    The spread that chance alone gives is taken off first (method of moments).
    """
    noise = centre * (1 - centre)
    row = sites.agg(F.sum(F.col("n") * (F.col("total") / F.col("n") - centre) ** 2), F.sum(noise), F.sum("n"), F.sum(F.col("n") * noise)).first()
    squares, expected, count, mean_noise = (float(x or 0) for x in row)
    spread = (squares - expected) / count if count else 0.0
    return GREATEST_PRIOR if spread <= 0 else min(max(mean_noise / count / spread - 1, LEAST_PRIOR), GREATEST_PRIOR)


def site_posteriors(evidence: DataFrame, score: str) -> tuple[DataFrame, float]:
    """Posterior mean of ``score`` for each ``host`` and ``path``, and the corpus mean."""
    paths = evidence.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    mean = hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    weight = _prior_weight(hosts, F.lit(mean))
    hosts = hosts.select("host", ((F.col("total") + weight * mean) / (F.col("n") + weight)).alias("of_host"))
    nested = paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"])
    weight = _prior_weight(nested, F.col("of_host"))
    return nested.select("host", "path", ((F.col("total") + weight * F.col("of_host")) / (F.col("n") + weight)).alias("of_site")), mean


def classify_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, doc_id: str = "doc_id", text: str = "text", quality: str = "quality", toxic: str = "toxic"
) -> DataFrame:
    """One row per document: ``doc_id``, ``quality_score``, ``toxic_score`` and ``kept``.

    Scores are posterior probabilities.  A document is kept if it is more likely
    good than not, and not toxic.  ``labels`` has 0 or 1 for some documents; null
    labels are left out, and without any the scores are 0.5.  Null texts count
    as empty; documents without a host or path share one.  Repeated rows each
    come back.
    """
    spark = docs.sparkSession
    chosen = labels.select(F.col(doc_id).alias("_labelled"), F.col(quality).alias("_quality"), F.col(toxic).alias("_toxic"))
    chosen = chosen.where(F.col("_labelled").isNotNull()).dropDuplicates(["_labelled"]).orderBy(F.xxhash64("_labelled"), "_labelled").limit(MAX_LABELLED)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), host.alias("host"), path.alias("path"))
    read = text_features(source, "text")
    training = work_path(spark, "labelled")
    # The labels are bounded by MAX_LABELLED, so they can be broadcast; only their texts are read for training.
    known = source.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).repartition(spark.sparkContext.defaultParallelism)
    text_features(known, "text").write.parquet(training)
    labelled = spark.read.parquet(training)
    good, bad = fit_evidence(labelled, "_quality"), fit_evidence(labelled, "_toxic")

    scored = work_path(spark, "evidence")
    _score(_score(read, good, "good"), bad, "bad").select("doc_id", "host", "path", "good", "bad").write.parquet(scored)
    found = spark.read.parquet(scored)
    for score in ("good", "bad"):
        sites, mean = site_posteriors(found, score)
        sites = sites.withColumnsRenamed({"host": "_host", "path": "_path"})
        odds = _log_odds(F.col(score)) + _log_odds(F.col("of_site")) - _log_odds(F.lit(mean))
        same_site = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
        found = found.join(sites, same_site).withColumn(f"{score}_posterior", 1 / (1 + F.exp(-odds))).drop("_host", "_path", "of_site")
    return found.select(
        "doc_id",
        F.col("good_posterior").alias("quality_score"),
        F.col("bad_posterior").alias("toxic_score"),
        ((F.col("good_posterior") >= 0.5) & (F.col("bad_posterior") < 0.5)).alias("kept"),
    )
