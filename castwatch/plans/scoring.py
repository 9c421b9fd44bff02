"""Jobs that fit, search and apply the failure model."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castwatch.operators import forecast
from castwatch.operators import scoring as S
from castwatch.operators import telemetry as T
from castwatch.operators import devices as D
from castwatch.plans.storage import bounded_broadcast, fresh_path
from castwatch.plans.store import place, source_files, stored_readings
from castwatch.plans.telemetry import current_metrics
from castwatch.schemas import DEFAULT_HORIZON, VIEW_SENSORS
from castwatch.sources import tables
from castwatch.sources.storage import read_note, write_note

log = logging.getLogger(__name__)

# Models that one job fits side by side.
FITS_AT_ONCE = 4

# Models loaded by this process, by application and path.
_LOADED: dict[tuple[str, str], PipelineModel] = {}


def labelled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts joined to the stored readings they judged, with the 12 view sensors."""
    verdicts = S.latest_verdicts(tables.failure_labels(spark, folder)).withColumnRenamed("reading_id", "id")
    readings = T.flatten(stored_readings(spark, folder), keep=["id"])
    return readings.join(bounded_broadcast(verdicts), "id").withColumnRenamed("id", "reading_id")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model saved at ``path``, read once a session."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        _LOADED[key] = S.load_model(path)
    return _LOADED[key]


def refresh_model(spark: SparkSession, folder: str, fit: bool = False) -> dict:
    """Fit and save the failure model if labelled readings or verdicts changed, or if ``fit`` says so.

    Returns its note: path (None while the verdicts hold one class only), held-out area under the ROC curve (None
    if the held-out fifth lacks a class), number of labelled readings and time of their newest verdict.
    """
    at = place(spark, folder, "model")
    known, files = read_note(spark, at), source_files(spark, folder, "metric_docs", "failure_labels")
    if known and known["files"] == files and not fit:
        return known
    rows = labelled_readings(spark, folder).cache()
    try:
        content = F.sum(F.xxhash64("reading_id", "failed", *VIEW_SENSORS).cast("decimal(38,0)")).cast("string")
        *checksum, classes = rows.agg(F.count("*"), content, F.count_distinct("failed")).first()
        if known and known["checksum"] == checksum and not fit:
            return write_note(spark, at, {**known, "files": files})
        verdicts = tables.failure_labels(spark, folder).join(bounded_broadcast(rows.select("reading_id")), "reading_id", "left_semi")
        newest = verdicts.agg(F.max(F.unix_micros("labeled_at"))).first()[0]
        path = auc = None
        if classes == 2:
            train, held = rows.filter(~S.is_held_out("reading_id")), rows.filter(S.is_held_out("reading_id"))
            model = S.fit_failure_model(train)
            auc = S.held_out_auc(S.failure_probability(held, model))
            path = fresh_path(spark, "failure_model")
            S.save_model(spark, model, path, {"held_out_auc": auc, "training_rows": train.count()})
            log.info("failure model saved to %s; held-out AUC %s", path, auc)
    finally:
        rows.unpersist()
    return write_note(spark, at, {"files": files, "checksum": checksum, "path": path, "auc": auc, "rows": checksum[0], "newest": newest})


def failure_model(spark: SparkSession, folder: str, path: str | None = None,
                  fit: bool = False) -> tuple[PipelineModel, str, float | None]:
    """The failure model saved at ``path``, else the one that the folder's store holds, fitted anew only if its verdicts changed.

    Returns the model, its folder and its held-out area under the ROC curve, if known.
    """
    if path:
        return load_model(spark, path), path, None
    note = refresh_model(spark, folder, fit)
    if not note["path"]:
        raise ValueError("no failure model: the verdicts on stored readings don't hold both classes")
    return load_model(spark, note["path"]), note["path"], note["auc"]


def train_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the failure model and return its predictions on the held-out fifth.

    One row per held-out labelled reading: ``reading_id``, ``failed`` and
    ``p_failure``. The fitted pipeline and its held-out AUC are saved under the
    session's shared folder.
    """
    model, _, _ = failure_model(spark, folder, fit=True)
    held = labelled_readings(spark, folder).filter(S.is_held_out("reading_id"))
    return S.failure_probability(held, model).select("reading_id", "failed", "p_failure")


def failure_model_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search model families and settings; one row per candidate, the best marked.

    Candidates are ranked on a validation split of the training readings; the
    chosen model is then measured on the held-out fifth and saved; ``model_path``
    names its folder, which the scoring jobs take.
    """
    rows = labelled_readings(spark, folder).cache()
    try:
        rows.count()  # all tasks fill the cache, from which few then learn
        train = rows.filter(~S.is_held_out("reading_id"))
        held = rows.filter(S.is_held_out("reading_id"))
        best, results = S.search(train)
        held_auc = S.held_out_auc(S.failure_probability(held, best))
        path = fresh_path(spark, "failure_model")
        S.save_model(spark, best, path, {"held_out_auc": held_auc, "training_rows": train.count()})
    finally:
        rows.unpersist()
    top = max(range(len(results)), key=lambda i: results[i]["validation_auc"])
    table = [
        (r["family"], r["params"], r["validation_auc"], i == top, held_auc if i == top else None, path if i == top else None)
        for i, r in enumerate(results)
    ]
    schema = "family string, params string, validation_auc double, chosen boolean, held_out_auc double, model_path string"
    return spark.createDataFrame(table, schema)


def backtest_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Would the failure model have warned in time? Judge each hour's readings by what was known before it.

    Returns one row for each labelled reading: ``reading_id``, ``hour``, ``failed`` (the last verdict), ``trained_on``
    (readings that had arrived and been judged before the hour) and ``p_failure`` by a model fitted on these, with the
    verdicts of that time; NULL while they lack a class. A few hours are worked on at a time, and each one's result is written.
    The failures warned of and missed and the false alarms of each hour are saved beside them, as ``warnings``.
    """
    target = fresh_path(spark, "failure_backtest")
    periods = S.verdict_periods(tables.failure_labels(spark, folder))
    readings = T.flatten(stored_readings(spark, folder), keep=["id", "created_on"]).withColumnRenamed("id", "reading_id")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_on") / 3600) * 3600)
    readings.join(bounded_broadcast(periods), "reading_id").withColumn("hour", hour).write.parquet(f"{target}/verdicts")
    verdicts = spark.read.parquet(f"{target}/verdicts")
    judged = verdicts.filter("not replaced")
    schema = "reading_id string, hour timestamp, failed int, trained_on bigint, p_failure double"

    def judge(start: int) -> str:
        before = F.timestamp_seconds(F.lit(start))
        known = verdicts.filter(
            (F.col("created_on") < before) & (F.col("labeled_at") < before) & (~F.col("replaced") | (F.col("replaced_at") >= before))
        )
        n, classes = known.agg(F.count("*"), F.count_distinct("failed")).first()
        rows = judged.filter(F.col("hour") == before)
        scored = S.failure_probability(rows, S.fit_failure_model(known)) if classes == 2 else rows.withColumn("p_failure", F.lit(None).cast("double"))
        path = f"{target}/readings/{start}"
        scored.select("reading_id", "hour", "failed", F.lit(n).alias("trained_on"), "p_failure").write.parquet(path)
        return path

    hours = [start for (start,) in judged.select(F.unix_seconds("hour")).distinct().collect()]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        written = list(pool.map(judge, hours))
    result = spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
    S.hourly_warnings(result).write.parquet(f"{target}/warnings")
    log.info("back-test saved to %s", target)
    return result


def predict_failure(spark: SparkSession, folder: str, as_of=None, horizon: str = DEFAULT_HORIZON,
                    model_path: str | None = None) -> DataFrame:
    """Current readings with the model's predicted class."""
    model, _, _ = failure_model(spark, folder, model_path)
    return S.score(current_metrics(spark, folder, as_of, horizon), model).drop("prediction_probability")


def prediction_probability(spark: SparkSession, folder: str, as_of=None, horizon: str = DEFAULT_HORIZON,
                           model_path: str | None = None) -> DataFrame:
    """Per current reading: machine, predicted class and the confidence in it."""
    model, _, _ = failure_model(spark, folder, model_path)
    scored = S.score(current_metrics(spark, folder, as_of, horizon), model)
    return scored.select("id_machine", "prediction", "prediction_probability")


def score_all_readings(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every stored reading with a machine id, scored, for trends and back-testing."""
    model, _, _ = failure_model(spark, folder, model_path)
    stored = stored_readings(spark, folder).filter(F.col("id_machine").isNotNull())
    readings = T.flatten(stored, keep=["id", "created_on"])
    return S.score(readings, model).select("id", "id_machine", "created_on", "prediction", "prediction_probability")


def failure_episodes(spark: SparkSession, folder: str, gap: str = "10 minutes", least: float = 0.8,
                     model_path: str | None = None) -> DataFrame:
    """Confident failure predictions of each machine joined into alarm episodes, with the technicians' verdicts."""
    confident = (F.col("prediction") == 1) & (F.col("prediction_probability") >= least)
    verdicts = S.latest_verdicts(tables.failure_labels(spark, folder)).select(F.col("reading_id").alias("id"), "failed")
    alarms = score_all_readings(spark, folder, model_path).filter(confident).join(verdicts, "id", "left")
    return T.episodes(alarms.withColumnRenamed("prediction_probability", "probability"), gap)


def explain_failure_episodes(spark: SparkSession, folder: str, gap: str = "10 minutes", least: float = 0.8,
                             model_path: str | None = None) -> DataFrame:
    """Which sensors make the model raise each alarm episode: twelve rows for each, the strongest sensor first by ``place``.

    ``effect`` is the mean of what the sensor adds to the failure probability of the episode's alarms; ``present``
    counts the alarms that have a value of it.
    """
    model, _, _ = failure_model(spark, folder, model_path)
    readings = T.flatten(stored_readings(spark, folder).filter("id_machine is not null"), keep=["created_on"])
    alarms = S.failure_probability(readings, model).filter(F.col("p_failure") >= least)
    seconds = T.alarm_seconds(alarms.withColumnRenamed("p_failure", "probability").withColumn("failed", F.lit(None).cast("int")), gap)
    begun = seconds.groupBy("id_machine", "episode").agg(F.min("started").alias("started"))
    episode = seconds.select("id_machine", "second", "episode").join(begun, ["id_machine", "episode"])
    of_episode = alarms.withColumn("second", T.second_of("created_on")).join(episode, ["id_machine", "second"])
    effects = S.sensor_effects(of_episode, model, "p_failure").groupBy("id_machine", "started", "sensor").agg(
        F.count_if("present").alias("present"), F.avg("effect").alias("effect")
    )
    order = Window.partitionBy("id_machine", "started").orderBy(F.desc("effect"), "sensor")
    return effects.withColumn("place", F.row_number().over(order))


def forecast_failures(spark: SparkSession, folder: str, folds: int = 10) -> DataFrame:
    """The chance that a machine still found healthy is found failing within the next hour.

    One row for each healthy verdict that another follows within the hour: ``fails_soon`` says what came, ``p_fails_soon`` is the
    estimate, from the machine's readings so far, of a model that learned from other machines only (NULL while those
    lack a class). A model of all machines is saved with the estimates' area under the ROC curve, and beside it, as
    ``forecasts``, each machine's chance as of its newest reading.
    """
    target = fresh_path(spark, "failure_forecast")
    readings = T.flatten(stored_readings(spark, folder).filter("id_machine is not null"), keep=["id", "created_on"])
    verdicts = S.latest_verdicts(tables.failure_labels(spark, folder)).withColumnRenamed("reading_id", "id")
    asked = forecast.next_verdicts(readings.join(bounded_broadcast(verdicts), "id")).drop("failed")
    fold = F.pmod(F.xxhash64("id_machine"), F.lit(folds)).alias("fold")
    forecast.with_last_hour(asked, readings).select("*", F.col("fails_soon").alias("failed"), fold).write.parquet(f"{target}/examples")
    examples, features = spark.read.parquet(f"{target}/examples"), VIEW_SENSORS + forecast.BEFORE
    counts = {(r["fold"], r["failed"]) for r in examples.select("fold", "failed").distinct().collect()}

    def estimate(k: int) -> None:
        rows = examples.filter(F.col("fold") == k)
        if {failed for other, failed in counts if other != k} == {0, 1}:
            rows = S.failure_probability(rows, S.fit_failure_model(examples.filter(F.col("fold") != k), S.line(), features), "p_fails_soon")
        else:
            rows = rows.withColumn("p_fails_soon", F.lit(None).cast("double"))
        rows.select("id", "id_machine", "fails_soon", "p_fails_soon").write.parquet(f"{target}/estimates/{k}")

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        list(pool.map(estimate, range(folds)))
    estimates = spark.read.parquet(f"{target}/estimates/*")
    if {failed for _, failed in counts} == {0, 1}:
        model = S.fit_failure_model(examples, S.line(), features)
        auc = S.held_out_auc(estimates.filter("p_fails_soon is not null"), "fails_soon", "p_fails_soon")
        S.save_model(spark, model, target, {"held_out_auc": auc, "training_rows": examples.count()})
        newest = forecast.with_last_hour(T.latest_per_key(readings).dropDuplicates(["id_machine"]), readings)
        S.failure_probability(newest, model, "p_fails_soon").select("id_machine", F.col("created_on").alias("as_of"), "p_fails_soon").write.parquet(f"{target}/forecasts")
        log.info("failure forecast saved to %s; area under the ROC curve %s", target, auc)
    return estimates.withColumnRenamed("id", "reading_id")


def scored_from(spark: SparkSession, located: DataFrame, folder: str, model_path: str | None = None) -> DataFrame:
    model, _, _ = failure_model(spark, folder, model_path)
    return S.score(located, model).select(
        F.col("id_machine").alias("id"), "lon", "lat", "prediction", "prediction_probability"
    )


def scored_devices(spark: SparkSession, folder: str, as_of=None, horizon: str = DEFAULT_HORIZON,
                   model_path: str | None = None) -> DataFrame:
    """Current readings located from device documents and scored."""
    current = current_metrics(spark, folder, as_of, horizon)
    located = D.lookup_on_read(current, D.device_points(tables.device_docs(spark, folder)))
    return scored_from(spark, located, folder, model_path)
