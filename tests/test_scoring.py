"""Failure model: held-out quality, save and load, NULL features, prediction rules."""

import pytest
from pyspark.sql import functions as F

from castwatch.operators import scoring as S
from castwatch.plans import scoring
from castwatch.schemas import VIEW_SENSORS

from .conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_auc(spark, folder):
    held = scoring.train_failure_model(spark, data_dir(folder))
    assert held.columns == ["reading_id", "failed", "p_failure"]
    auc = S.held_out_auc(held)
    assert auc is not None and auc >= 0.8
    n = held.count()
    assert n == held.select("reading_id").distinct().count()


def test_models_learn_from_all_examples_in_few_parts(spark):
    rows = spark.range(500, numPartitions=100).select("id", (F.col("id") % 2).cast("int").alias("failed"))
    found = S.examples(rows)
    assert found.rdd.getNumPartitions() == S.MOST_PARTS
    assert sorted(r["id"] for r in found.collect()) == list(range(500))


def _parts_learned_from(spark, monkeypatch, estimator, learn):
    """How many parts of its examples a model is fitted on, without fitting it."""
    class Seen(Exception):
        pass

    def fit(self, rows, params=None):
        raise Seen(rows.rdd.getNumPartitions(), rows.count())

    monkeypatch.setattr(estimator, "fit", fit)
    sensors = [F.rand(1).alias(name) for name in S.FEATURES]
    with pytest.raises(Seen) as seen:
        learn(spark.range(500, numPartitions=100).select((F.col("id") % 2).cast("int").alias("failed"), *sensors))
    return seen.value.args


def test_failure_model_is_fitted_on_few_parts(spark, monkeypatch):
    assert _parts_learned_from(spark, monkeypatch, S.Pipeline, S.fit_failure_model) == (S.MOST_PARTS, 500)


def test_model_search_is_fitted_on_few_parts(spark, monkeypatch):
    assert _parts_learned_from(spark, monkeypatch, S.TrainValidationSplit, S.search) == (S.MOST_PARTS, 500)


def test_saved_model_scores_like_the_fitted_one(spark):
    folder = data_dir("sf0.01")
    model, path, _ = scoring.failure_model(spark, folder)
    reloaded = S.load_model(path)
    rows = scoring.labelled_readings(spark, folder).limit(50)
    a = S.score(rows, model).select("reading_id", "prediction", "prediction_probability").collect()
    b = S.score(rows, reloaded).select("reading_id", "prediction", "prediction_probability").collect()
    assert sorted(a) == sorted(b)


def test_null_features_are_scored_and_rules_hold(spark):
    model, _, _ = scoring.failure_model(spark, data_dir("sf0.01"))
    schema = "id_machine string, " + ", ".join(f"{c} double" for c in VIEW_SENSORS)
    rows = [("empty",) + (None,) * 12, ("hot",) + (200.0,) * 5 + (1550.0, 260.0, 8.0, 150.0, 160.0, 45.0, 1300.0)]
    scored = S.score(spark.createDataFrame(rows, schema), model)
    out = scored.collect()
    assert len(out) == 2
    for r in out:
        assert 0.5 <= r["prediction_probability"] <= 1.0
        assert r["prediction"] in (0, 1)
    p = S.failure_probability(spark.createDataFrame(rows, schema), model).select("id_machine", "p_failure")
    for r in p.join(scored, "id_machine").collect():
        assert r["prediction"] == (1 if r["p_failure"] > 0.5 else 0)
        assert r["prediction_probability"] == pytest.approx(max(r["p_failure"], 1 - r["p_failure"]))


def test_all_readings_are_scored(spark):
    folder = data_dir("sf0.001")
    out = scoring.score_all_readings(spark, folder)
    assert out.filter(F.col("prediction_probability").isNull()).count() == 0
    assert out.count() == out.select("id").distinct().count()


def test_model_search_marks_one_best(spark):
    table = scoring.failure_model_search(spark, data_dir("sf0.01")).collect()
    assert sum(r["chosen"] for r in table) == 1
    assert {r["family"] for r in table} == {"logistic_regression", "random_forest", "gradient_boosted_trees"}
    best = [r for r in table if r["chosen"]][0]
    assert best["validation_auc"] == max(r["validation_auc"] for r in table)
