"""Learned predictors of a stop's outcome, violation and arrest.

Unlike the lookup predictor, which needs an exact plate match, these models
generalise from the fields a request carries: country, gender, age, race,
both flags, duration and hour of day. They are Spark ML pipelines (string
indexing, one-hot encoding, logistic regression).

Every feature is categorical, so the training rows are first aggregated into
one row per distinct (features, label) with its number of stops as a weight,
in one partial-aggregated pass over the ledger. Weighted logistic regression
on those rows has exactly the optimum of the fit on every stop, while each
optimiser iteration touches only the distinct combinations, whose number is
bounded by the features' categories rather than by the ledger's size.

Stops whose id is divisible by 10 are held out for evaluation; every run
saves the fitted pipeline and a one-row evaluation next to it.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import hour_of
from stoplens.sources import fs

log = logging.getLogger(__name__)

CATEGORICAL = ["country_name", "driver_gender", "driver_race", "stop_duration", "_hour", "_age_band"]
NUMERIC = ["_searched", "_drugs"]
HOLDOUT_MODULUS = 10
# Upper bounds of the age bands used as a feature (the last band is open).
AGE_BAND_EDGES = [18, 21, 25, 30, 35, 40, 50, 60, 70]


def _age_band(age: Column) -> Column:
    band = F.when(age.isNull(), F.lit("unknown"))
    low = None
    for edge in AGE_BAND_EDGES:
        band = band.when(age < edge, F.lit(f"<{edge}" if low is None else f"{low}-{edge - 1}"))
        low = edge
    return band.otherwise(F.lit(f"{low}+"))


def features(df: DataFrame) -> DataFrame:
    """The model inputs derived from a ledger row or a request."""
    return df.select(
        "*",
        F.coalesce(hour_of("stop_time").cast("string"), F.lit("unknown")).alias("_hour"),
        _age_band(F.col("driver_age")).alias("_age_band"),
        F.col("search_conducted").cast("double").alias("_searched"),
        F.col("drugs_related_stop").cast("double").alias("_drugs"),
    )


def _feature_stages() -> list:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features", handleInvalid="keep"),
    ]


@dataclass
class TrainedModel:
    """A fitted pipeline, where it was saved, and its held-out evaluation."""

    model: PipelineModel
    model_path: str
    evaluation: DataFrame


FEATURE_COLUMNS = CATEGORICAL + NUMERIC


def weighted_rows(rows: DataFrame, label: str) -> DataFrame:
    """One row per distinct (features, label) with its number of stops."""
    return features(rows).groupBy(*FEATURE_COLUMNS, label).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _labelled(ledger: DataFrame, label: str) -> DataFrame:
    return ledger.where(F.col(label).isNotNull())


def _held() -> Column:
    return F.col("id") % HOLDOUT_MODULUS == 0


def _in_validation() -> Column:
    return F.col("id") % HOLDOUT_MODULUS == VALIDATION_REMAINDER


def _saved(model: PipelineModel, model_root: str) -> tuple[PipelineModel, str]:
    """Save a fitted pipeline and return it as loaded back from storage.

    The stored copy carries no training summary (which holds the session),
    so it is what gets shipped to tasks for scoring; it is also the model
    later runs reuse.
    """
    path = fs.join(model_root, "model")
    model.write().save(path)
    return PipelineModel.load(path), path


def _save_evaluation(evaluation: DataFrame, model_root: str) -> None:
    evaluation.coalesce(1).write.mode("errorifexists").parquet(fs.join(model_root, "evaluation"))


# Penalties tried for the multinomial model. The larger one shrinks every
# coefficient towards zero, leaving (almost) the class priors: a model that
# predicts the most common label everywhere. Far larger penalties make the
# optimiser's line search fail without changing the predictions.
LABEL_PENALTIES = [0.01, 10.0]
VALIDATION_REMAINDER = 5


def _label_pipeline(label: str, penalty: float) -> Pipeline:
    # An outcome first seen among held-out rows gets an index no prediction
    # can take, so it counts as a miss; requests carry no label at all.
    label_indexer = StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc",
                                  handleInvalid="keep")
    lr = LogisticRegression(family="multinomial", maxIter=50, regParam=penalty, tol=1e-6, weightCol="weight")
    return Pipeline(stages=[label_indexer, *_feature_stages(), lr])


def _weighted_accuracy(scored: DataFrame, predicted: Column, truth: Column) -> tuple[float, float]:
    row = scored.agg(
        F.sum(F.when(predicted == truth, F.col("weight")).otherwise(0.0)).alias("hits"),
        F.sum("weight").alias("n"),
    ).first()
    n = row["n"] or 0.0
    return ((row["hits"] or 0.0) / n if n else 0.0), n


def train_label_classifier(ledger: DataFrame, label: str, model_root: str) -> TrainedModel:
    """Fit a multinomial model of a text label; evaluate it on held-out stops.

    The penalty is chosen on a validation slice of the training rows (ids
    ending in 5): a lightly penalised model competes with the prior-only
    model, which always predicts the most common label; the lighter penalty
    wins only by more than one standard error of the validation accuracy.
    The winner is refitted on all training rows. The evaluation gives
    held-out accuracy next to the accuracy of always predicting the most
    common training label, and that label's training share.
    """
    labelled = _labelled(ledger, label)
    train_stops = labelled.where(~_held())
    train = weighted_rows(train_stops, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_rows = weighted_rows(train_stops.where(~_in_validation()), label)
        validation = weighted_rows(train_stops.where(_in_validation()), label)
        scores = []
        for i, penalty in enumerate(LABEL_PENALTIES):
            fitted = _label_pipeline(label, penalty).fit(fit_rows)
            candidate, _ = _saved(fitted, fs.join(model_root, f"candidate-{i}"))
            scored = candidate.transform(validation)
            scores.append(_weighted_accuracy(scored, F.col("prediction"), F.col("label")))
        (rich, n), (prior, _) = scores
        # One-standard-error rule: keep the richer model only if it is
        # clearly better than always predicting the most common label.
        margin = math.sqrt(max(prior * (1 - prior), 1e-12) / max(n, 1.0))
        penalty = LABEL_PENALTIES[0] if rich - prior > margin else LABEL_PENALTIES[-1]
        model, path = _saved(_label_pipeline(label, penalty).fit(train), model_root)
        totals = train.groupBy(label).agg(F.sum("weight").alias("_n"))
        top = totals.orderBy(F.desc("_n"), F.asc(label)).first()
        train_rows = totals.agg(F.sum("_n")).first()[0]
    finally:
        train.unpersist()
    labels = model.stages[0].labels
    held_out = weighted_rows(labelled.where(_held()), label)
    decoded = IndexToString(inputCol="prediction", outputCol="_predicted", labels=labels).transform(
        model.transform(held_out)
    )
    accuracy, held_rows = _weighted_accuracy(decoded, F.col("_predicted"), F.col(label))
    baseline, _ = _weighted_accuracy(decoded, F.lit(top[label]), F.col(label))
    spark = ledger.sparkSession
    evaluation = spark.createDataFrame(
        [(int(held_rows), float(accuracy), float(baseline), top[label], float(top["_n"] / train_rows),
          int(train_rows), float(penalty))],
        "held_out long, accuracy double, baseline_accuracy double, majority_label string, "
        "majority_train_share double, train_rows long, penalty double",
    )
    _save_evaluation(evaluation, model_root)
    log.info("saved %s classifier to %s", label, path)
    return TrainedModel(model, path, evaluation)


def predict_label(model: PipelineModel, requests: DataFrame, out_label: str, out_probability: str) -> DataFrame:
    """Predicted label text and its probability for every request."""
    labels = model.stages[0].labels
    scored = model.transform(features(requests))
    decoded = IndexToString(inputCol="prediction", outputCol=out_label, labels=labels).transform(scored)
    return decoded.select(
        "request_id",
        out_label,
        F.array_max(vector_to_array("probability")).alias(out_probability),
    )


def train_arrest_classifier(ledger: DataFrame, model_root: str) -> TrainedModel:
    """Fit a binomial model of ``is_arrested``; evaluate its held-out log loss.

    The evaluation gives the mean log loss next to that of predicting the
    training arrest rate for every stop.
    """
    labelled = _labelled(ledger, "is_arrested")

    def as_label(rows: DataFrame) -> DataFrame:
        return weighted_rows(rows, "is_arrested").withColumn("label", F.col("is_arrested").cast("double"))

    train = as_label(labelled.where(~_held())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(family="binomial", maxIter=100, regParam=0.001, tol=1e-6, weightCol="weight")
        model, path = _saved(Pipeline(stages=[*_feature_stages(), lr]).fit(train), model_root)
        base = train.agg(
            (F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("rate"),
            F.sum("weight").alias("rows"),
        ).first()
    finally:
        train.unpersist()
    eps = 1e-15
    scored = model.transform(as_label(labelled.where(_held())))
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(eps)), F.lit(1 - eps))
    rate = min(max(base["rate"] or 0.0, eps), 1 - eps)
    y, w = F.col("label"), F.col("weight")
    row = scored.agg(
        F.sum(w).alias("n"),
        F.sum(-w * (y * F.log(p) + (1 - y) * F.log(1 - p))).alias("loss"),
        F.sum(-w * (y * F.log(F.lit(rate)) + (1 - y) * F.log(F.lit(1 - rate)))).alias("base_loss"),
    ).first()
    n = row["n"] or 0.0
    evaluation = ledger.sparkSession.createDataFrame(
        [(int(n), (row["loss"] / n) if n else None, (row["base_loss"] / n) if n else None,
          float(base["rate"] or 0.0), int(base["rows"] or 0))],
        "held_out long, log_loss double, baseline_log_loss double, train_arrest_rate double, train_rows long",
    )
    _save_evaluation(evaluation, model_root)
    log.info("saved arrest classifier to %s", path)
    return TrainedModel(model, path, evaluation)


def predict_arrest(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Probability of arrest for every request."""
    scored = model.transform(features(requests))
    return scored.select("request_id", vector_to_array("probability")[1].alias("arrest_probability"))


def outcome_classifier(ledger: DataFrame, requests: DataFrame, model_root: str) -> DataFrame:
    """Train on the ledger, then predict every request's outcome."""
    trained = train_label_classifier(ledger, "stop_outcome", model_root)
    return predict_label(trained.model, requests, "predicted_outcome", "outcome_probability")


def violation_classifier(ledger: DataFrame, requests: DataFrame, model_root: str) -> DataFrame:
    """Train on the ledger, then predict every request's violation."""
    trained = train_label_classifier(ledger, "violation", model_root)
    return predict_label(trained.model, requests, "predicted_violation", "violation_probability")


def arrest_classifier(ledger: DataFrame, requests: DataFrame, model_root: str) -> DataFrame:
    """Train on the ledger, then score every request's arrest probability."""
    trained = train_arrest_classifier(ledger, model_root)
    return predict_arrest(trained.model, requests)
