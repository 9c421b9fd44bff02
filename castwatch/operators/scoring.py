"""Failure model: training on technicians' verdicts, scoring, model search.

The model is a Spark ML ``PipelineModel``: an ``Imputer`` fills missing sensor
values (so a reading with NULL sensors is still scored), a ``VectorAssembler``
binds the 12 view sensors by name, and a classifier (a random forest by
default) predicts ``failed``. Scoring runs entirely in the JVM.

``prediction`` is 1 when the failure probability ``p`` exceeds 0.5 (0.5 is
class 0) and ``prediction_probability`` is the confidence in the predicted
class, ``greatest(p, 1 - p)``.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castwatch.schemas import SENSORS, VIEW_SENSORS

log = logging.getLogger(__name__)

FEATURES = VIEW_SENSORS
IMPUTED = [f"_imputed_{c}" for c in FEATURES]
HELD_OUT_SHARE = 5  # one fifth of labelled readings is held out
# Every part of the examples sends statistics of all tree nodes at each level, so many small parts cost more than the examples themselves.
MOST_PARTS = 16


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """One verdict per reading: the one with the latest ``labeled_at`` (a correction wins)."""
    return labels.groupBy("reading_id").agg(
        F.max_by("failed", F.struct("labeled_at", "failed")).alias("failed")
    )


def verdict_periods(labels: DataFrame) -> DataFrame:
    """Each verdict with ``replaced_at``, the time of the reading's next verdict (NULL for the last one).

    A verdict holds at a time after ``labeled_at`` and not after ``replaced_at``. Of verdicts given at the same time,
    failure is the later one.
    """
    order = Window.partitionBy("reading_id").orderBy("labeled_at", "failed")
    return labels.filter("reading_id is not null and failed is not null").select(
        "reading_id", "labeled_at", "failed", F.lead("labeled_at").over(order).alias("replaced_at"),
        F.lead(F.lit(True), 1, False).over(order).alias("replaced"),
    )


def hourly_warnings(judged: DataFrame, least: float = 0.8) -> DataFrame:
    """For each hour of back-tested readings: failures warned of, failures missed and false alarms.

    A warning is a failure probability of ``least`` or more; without a model there is none.
    """
    warned, failed = F.coalesce(F.col("p_failure") >= least, F.lit(False)), F.col("failed") == 1
    return judged.groupBy("hour").agg(
        F.count_if(warned & failed).alias("warned"), F.count_if(~warned & failed).alias("missed"),
        F.count_if(warned & ~failed).alias("false_alarms"),
    )


def is_held_out(reading_id: Column | str) -> Column:
    """Fixed rule on the reading id that puts one fifth of readings in the held-out set."""
    rid = F.col(reading_id) if isinstance(reading_id, str) else reading_id
    return F.pmod(F.xxhash64(rid), F.lit(HELD_OUT_SHARE)) == 0


def _front(classifier, features: list[str]) -> list:
    imputed = [f"_imputed_{c}" for c in features]
    imputer = Imputer(inputCols=features, outputCols=imputed, strategy="median")
    assembler = VectorAssembler(inputCols=imputed, outputCol="_features", handleInvalid="keep")
    return [imputer, assembler, classifier]


def forest(seed: int = 7) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="_features", labelCol="failed", numTrees=64, maxDepth=8,
        minInstancesPerNode=2, seed=seed,
    )


def line() -> LogisticRegression:
    """A classifier for few examples of many machines, which a forest would learn by heart."""
    return LogisticRegression(featuresCol="_features", labelCol="failed", regParam=0.01)


def examples(training: DataFrame) -> DataFrame:
    """All rows to learn from, in at most ``MOST_PARTS`` parts, with the verdict as a number."""
    return training.withColumn("failed", F.col("failed").cast("double")).coalesce(MOST_PARTS)


def fit_failure_model(training: DataFrame, classifier=None, features: list[str] = FEATURES) -> PipelineModel:
    """Fit the scoring pipeline on rows with ``features`` (the 12 view sensors) and ``failed``."""
    pipeline = Pipeline(stages=_front(classifier or forest(), features))
    return pipeline.fit(examples(training))


def failure_probability(df: DataFrame, model: PipelineModel, name: str = "p_failure") -> DataFrame:
    """``df`` with the model's probability of class 1 added as ``name``."""
    out = model.transform(df)
    return out.select(*df.columns, vector_to_array("probability")[1].alias(name))


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """``df`` with ``prediction`` (INT) and ``prediction_probability`` (DOUBLE)."""
    p = F.col("_p")
    return failure_probability(df, model, "_p").select(
        *df.columns,
        F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
        F.greatest(p, 1 - p).alias("prediction_probability"),
    )


def sensor_effects(rows: DataFrame, model: PipelineModel, p: str) -> DataFrame:
    """How much each sensor adds to a row's failure probability ``p``: twelve rows for each, with ``sensor``, ``present`` and ``effect``.

    The effect is ``p`` less the probability that the model gives the row without that sensor's value.
    """
    without = [
        F.struct(F.lit(source).alias("sensor"), F.col(view).isNotNull().alias("present"),
                 *[(F.lit(None).cast("double") if other == view else F.col(other)).alias(f"_{other}") for other in VIEW_SENSORS])
        for source, view in zip(SENSORS, VIEW_SENSORS)
    ]
    kept = [c for c in rows.columns if c not in VIEW_SENSORS]
    changed = rows.select(*kept, F.inline(F.array(*without))).withColumnsRenamed({f"_{v}": v for v in VIEW_SENSORS})
    scored = failure_probability(changed, model, "_without").withColumn("effect", F.col(p) - F.col("_without"))
    return scored.select(*kept, "sensor", "present", "effect")


def held_out_auc(predictions: DataFrame, label: str = "failed", p: str = "p_failure") -> float | None:
    """Area under the ROC curve of ``p`` against ``label``; None if one class is missing."""
    classes = predictions.agg(F.countDistinct(label).alias("k")).first()["k"]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=p, labelCol=label, metricName="areaUnderROC")
    return float(evaluator.evaluate(predictions.withColumn(label, F.col(label).cast("double"))))


def save_model(spark, model: PipelineModel, path: str, metrics: dict) -> None:
    """Save the pipeline and a one-row JSON file of its held-out metrics beside it."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(f"{path}/metrics")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def search(training: DataFrame, seed: int = 11, parallelism: int = 2):
    """Search model families and settings; return (best model, list of candidate results).

    A ``TrainValidationSplit`` over one pipeline whose last stage is chosen from
    logistic regression, random forests and gradient-boosted trees with a small
    grid each; candidates are ranked by validation area under the ROC curve.
    """
    imputer = Imputer(inputCols=FEATURES, outputCols=IMPUTED, strategy="median")
    assembler = VectorAssembler(inputCols=IMPUTED, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features")
    pipeline = Pipeline(stages=[imputer, assembler, scaler, forest(seed)])
    candidates = []
    for reg in (0.0, 0.01, 0.1):
        candidates.append(("logistic_regression", {"regParam": reg},
                           LogisticRegression(featuresCol="_features", labelCol="failed", regParam=reg)))
    for depth in (4, 8):
        for trees in (32, 96):
            rf = RandomForestClassifier(featuresCol="_features", labelCol="failed", numTrees=trees,
                                        maxDepth=depth, seed=seed)
            candidates.append(("random_forest", {"numTrees": trees, "maxDepth": depth}, rf))
    for depth in (3, 5):
        gbt = GBTClassifier(featuresCol="_features", labelCol="failed", maxDepth=depth, maxIter=40, seed=seed)
        candidates.append(("gradient_boosted_trees", {"maxIter": 40, "maxDepth": depth}, gbt))
    grid = ParamGridBuilder().addGrid(
        pipeline.stages, [[imputer, assembler, scaler, c[2]] for c in candidates]
    ).build()
    evaluator = BinaryClassificationEvaluator(labelCol="failed", metricName="areaUnderROC")
    tvs = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=0.75, seed=seed, parallelism=parallelism)
    fitted = tvs.fit(examples(training))
    results = [
        {"family": fam, "params": json.dumps(params, sort_keys=True), "validation_auc": float(m)}
        for (fam, params, _), m in zip(candidates, fitted.validationMetrics)
    ]
    return fitted.bestModel, results
