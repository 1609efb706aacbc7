"""Follow-up failure risk: a logistic model trained on past outcomes.

Mature denominator visits, whose seven-day window has closed, are the
training rows with label ``failure``.  The visits still inside the maturity
lag are scored.  Features are what is known at discharge: age, payer class,
department, arrival weekday, length of stay, whether an agency was caring
for the patient and how many index visits the patient had in the 90 days
before.  The arrival month is left out on purpose: scored visits always come
after every training month, so a month term would only extrapolate.
Training and scoring run as Spark ML stages across the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.operators.joins import join_on_keys
from careflow.operators.temporal import band_join
from careflow.plans.measure import Measure, report_label

CATEGORICAL = ("payer_class", "department", "arrival_weekday")
# Earlier index visits counted over this many days before arrival.
PRIOR_DAYS = 90
NUMERIC = ("age_f", "stay_days", "has_agency", "prior_visits")
# Penalties tried; the one with the lowest validation log loss is kept.  Few
# training rows need a strong penalty, many rows a weak one.
REG_PARAMS = (0.001, 0.01, 0.1, 1.0)


def visit_features(measure: Measure) -> DataFrame:
    """One row per distinct denominator visit with discharge-time features."""
    cfg = measure.cfg
    denom = measure.denominator
    base = denom.select(
        "visit_id", "mrn", "patient_id", "start_date", "end_date", "age", "payer_class",
        "department",
    ).distinct()
    agencies = (
        measure.index_visit_detail.select("visit_id", report_label("provider", cfg).alias("label"))
        .groupBy("visit_id")
        .agg(F.max(F.when(F.col("label").isNotNull() & (F.col("label") != "None"), 1).otherwise(0))
             .alias("has_agency"))
    )
    feats = join_on_keys(base, agencies, ["visit_id"], "left")
    earlier = measure.index_visits.select(
        F.col("patient_id").alias("_pid"), F.col("start_date").alias("_earlier")
    ).distinct()
    counted = band_join(
        base.select("patient_id", "visit_id", "start_date").distinct(),
        earlier,
        left_key="patient_id",
        right_key="_pid",
        left_date="start_date",
        right_date="_earlier",
        low=-PRIOR_DAYS,
        high=-1,
    ).groupBy("patient_id", "visit_id", "start_date").agg(F.count(F.lit(1)).alias("prior_visits"))
    feats = join_on_keys(feats, counted, ["patient_id", "visit_id", "start_date"], "left")
    return feats.select(
        "*",
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age_f"),
        F.coalesce(F.datediff("end_date", "start_date"), F.lit(0)).cast("double").alias("stay_days"),
        F.date_format("start_date", "E").alias("arrival_weekday"),
        F.coalesce(F.col("has_agency"), F.lit(0)).cast("double").alias("has_agency_f"),
        F.coalesce(F.col("prior_visits"), F.lit(0)).cast("double").alias("prior_visits_f"),
    ).drop("has_agency", "prior_visits").withColumnRenamed("prior_visits_f", "prior_visits").withColumnRenamed("has_agency_f", "has_agency").fillna(
        {c: "unknown" for c in CATEGORICAL}
    )


def failure_model(max_iter: int = 50, seed: int = 7) -> TrainValidationSplit:
    """The unfitted model: categorical encodings, feature vector and a
    logistic regression whose penalty is chosen on a held-back quarter of the
    training rows by log loss.

    It fits on rows of ``visit_features`` with a double ``label`` (1 for a
    failure) and adds ``probability`` when applied.
    """
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    stages.append(
        VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    )
    lr = LogisticRegression(maxIter=max_iter, labelCol="label")
    stages.append(lr)
    return TrainValidationSplit(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(REG_PARAMS)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"),
        trainRatio=0.75,
        seed=seed,
    )


def labelled_features(measure: Measure) -> DataFrame:
    """``visit_features`` of mature visits with ``label`` 1 for a failure."""
    labels = measure.follow_up_outcomes.groupBy("visit_id", "end_date").agg(
        (1 - F.max("success")).cast("double").alias("label")
    )
    return join_on_keys(visit_features(measure), labels, ["visit_id", "end_date"], "inner")


def follow_up_failure_risk(measure: Measure, max_iter: int = 50) -> DataFrame:
    """Failure probability for each visit still inside the maturity lag."""
    cfg = measure.cfg
    score = visit_features(measure).filter(F.col(cfg.report_day) >= F.lit(cfg.cutoff))
    model = failure_model(max_iter).fit(labelled_features(measure))
    scored = model.transform(score)
    return scored.select(
        "visit_id", "mrn", "start_date", "end_date",
        vector_to_array("probability")[1].alias("failure_risk"),
    )
