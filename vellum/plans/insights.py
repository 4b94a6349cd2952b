"""Learnt and statistical jobs: rejection risk of new revisions, unusual landed files.

Neither has one right answer.  ``rejection_risk_model`` is judged by how well
its scores rank and match the rejections it did not see (area under the ROC
curve, mean score against the rejection share); ``file_anomaly_detection`` by
whether it singles out files that differ from their sender's usual delivery.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import anomalies as A
from vellum.operators import risk as K
from vellum.operators.verdicts import flag_rows, published_rows
from vellum.plans.curation import stage_rows
from vellum.sources import tables

log = logging.getLogger("vellum.insights")


def rejection_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on revisions issued before 2026 and score the labelled revisions issued since (or undated)."""
    published = published_rows(tables.drawing_revisions(spark, folder))
    features = K.rejection_features(published, tables.client_accounts(spark, folder), tables.engineers(spark, folder))
    # Training passes over the features many times: write them once and read back.
    staged, _ = stage_rows(spark, features, "risk-features")
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    model = K.fit_rejection_model(staged)
    scored = K.score_rejection_risk(model, staged)
    return scored.select("drawing_number", "revision", "p_reject")


def rejection_risk_quality(spark: SparkSession, folder: str) -> dict:
    """Area under the ROC curve, mean score and rejection share over the scored rows."""
    published = published_rows(tables.drawing_revisions(spark, folder))
    features = K.rejection_features(published, tables.client_accounts(spark, folder), tables.engineers(spark, folder))
    staged, _ = stage_rows(spark, features, "risk-features")
    model = K.fit_rejection_model(staged)
    scored = K.score_rejection_risk(model, staged).persist()
    stats = scored.agg(F.avg("p_reject").alias("mean_p"), F.avg("label").alias("share"), F.count(F.lit(1)).alias("rows")).first()
    result = {"auc": K.roc_auc(scored), "mean_p": stats["mean_p"], "share": stats["share"], "rows": stats["rows"]}
    scored.unpersist()
    log.info("rejection risk on unseen rows: %s", result)
    return result


def file_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with its bad-row mix and size against its sender's usual, and why it is flagged."""
    flagged = flag_rows(tables.drawing_revisions(spark, folder))
    return A.file_anomalies(flagged, tables.landed_files(spark, folder))
