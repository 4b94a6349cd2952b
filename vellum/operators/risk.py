"""Rejection risk of newly issued revisions, learnt from past decisions.

Labels come from published revisions whose decision is known: status exactly
'Rejected' is 1, 'Approved' or 'Superseded' is 0.  Features never use the
decision itself or what follows from it (status, approver, approval date,
successor link).  They are what is known when a revision is issued:

* drawing type, material and sheet size, trimmed and lower-cased;
* the revision letter, upper-cased;
* the client's tier, industry and country from the client master (matched on
  the normal form of the name) and the client itself;
* the author and the checker as roster entries (matched on the normal form of
  the name) and the checker's discipline and site;
* the calendar month of issue.

A Spark ML pipeline indexes and one-hot encodes the categories (unseen values
fall into their own slot) and fits a logistic regression.  Training and scoring
are distributed Spark jobs; the model itself is small (one weight per category
value).  A logistic regression with an intercept reproduces the training
rejection share on average, which keeps the mean score close to the share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.columns import iso_date, normal_name, strip_spaces
from vellum.operators.reports import with_client_id

TRAIN_BEFORE = dt.date(2026, 1, 1)
LABELLED_STATUSES = ("Rejected", "Approved", "Superseded")

CATEGORICAL = [
    "f_type",
    "f_material",
    "f_sheet",
    "f_revision",
    "f_client",
    "f_tier",
    "f_industry",
    "f_country",
    "f_drawn_by",
    "f_checked_by",
    "f_checker_discipline",
    "f_checker_site",
    "f_month",
]


# Category value for a missing or blank input; ML attribute names cannot be empty.
NONE = "(none)"
# Category value for a client or engineer name that matches no master or roster entry.  Names
# map to master ids, so the number of categories is bounded by the master tables, not the data.
UNMATCHED = "(unmatched)"


def _cat(value: F.Column) -> F.Column:
    return F.coalesce(F.nullif(value, F.lit("")), F.lit(NONE))


def _norm(c: str) -> F.Column:
    return _cat(normal_name(c))


def rejection_features(published: DataFrame, clients: DataFrame, engineers: DataFrame) -> DataFrame:
    """Labelled published revisions with their label, train flag and feature columns."""
    labelled = published.where(F.col("status").isin(*LABELLED_STATUSES))
    with_client = with_client_id(labelled, clients)
    master = clients.select("client_id", "tier", "industry", "country")
    roster = engineers.groupBy(normal_name("display_name").alias("_name")).agg(
        F.min("engineer_id").alias("_engineer_id"), F.min("discipline").alias("_discipline"), F.min("site").alias("_site")
    )
    checkers = roster.select(
        F.col("_name").alias("_checker"), F.col("_engineer_id").alias("_checker_id"), "_discipline", "_site"
    )
    authors = roster.select(F.col("_name").alias("_author"), F.col("_engineer_id").alias("_author_id"))
    rows = with_client.join(master, "client_id", "left")
    rows = rows.withColumn("_checker", normal_name("checked_by")).join(checkers, "_checker", "left")
    rows = rows.withColumn("_author", normal_name("drawn_by")).join(authors, "_author", "left")
    issued = iso_date("issued_date")
    letter = F.upper(F.coalesce(strip_spaces("revision"), F.lit("")))
    return rows.select(
        "drawing_number",
        "revision",
        (F.col("status") == F.lit("Rejected")).cast("double").alias("label"),
        F.coalesce(issued < F.lit(TRAIN_BEFORE), F.lit(False)).alias("is_train"),
        _norm("drawing_type").alias("f_type"),
        _norm("material").alias("f_material"),
        _norm("sheet_size").alias("f_sheet"),
        _cat(letter).alias("f_revision"),
        F.coalesce(F.col("client_id").cast("string"), F.lit(UNMATCHED)).alias("f_client"),
        _cat(F.col("tier")).alias("f_tier"),
        _cat(F.col("industry")).alias("f_industry"),
        _cat(F.col("country")).alias("f_country"),
        F.coalesce(F.col("_author_id").cast("string"), F.lit(UNMATCHED)).alias("f_drawn_by"),
        F.coalesce(F.col("_checker_id").cast("string"), F.lit(UNMATCHED)).alias("f_checked_by"),
        _cat(F.col("_discipline")).alias("f_checker_discipline"),
        _cat(F.col("_site")).alias("f_checker_site"),
        _cat(F.month(issued).cast("string")).alias("f_month"),
    )


def rejection_pipeline(reg_param: float = 0.02, max_iter: int = 60) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=True),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def fit_rejection_model(features: DataFrame, reg_param: float = 0.02) -> PipelineModel:
    """Fit the pipeline on the training rows."""
    return rejection_pipeline(reg_param).fit(features.where(F.col("is_train")))


def score_rejection_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``p_reject`` for every non-training row, with its label for evaluation."""
    scored = model.transform(features.where(~F.col("is_train")))
    return scored.select("drawing_number", "revision", vector_to_array("probability")[1].alias("p_reject"), "label")


def roc_auc(scored: DataFrame, score_col: str = "p_reject", label_col: str = "label") -> float:
    """Area under the ROC curve of ``score_col`` against the 0/1 label."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC")
    return evaluator.evaluate(scored)
