"""Online learning jobs. Each writes ``models``, ``scores`` and ``quality`` outputs."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, lit, pmod, sin, unix_millis, when

from streamlens.models.online import OnlineRegression, evaluate_predictions
from streamlens.models.ridge import RidgeRegression
from streamlens.operators.events import DAY_MS
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming.runner import run_queries

# Upper bound on the valid values of each metric. Faulty sensors report negative or far larger values.
_MAX_VALID_VALUES = {
    "batch_size": 1e6,
    "queue_length": 1e6,
    "cpu_load": 1.0,
    "work_time": DAY_MS,
}
_WORK_FEATURES = ("batch_size", "queue_length", "cpu_load")


def incremental_learning_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_ms: int = DAY_MS
) -> DataFrame:
    """Incrementally train a model of event values on one stream, and score a second stream with the latest model.

    Both streams read the events table. The model predicts a value from the event type and the time of day. Each
    event is scored by a model trained only on earlier periods, so its error is out-of-sample.
    """
    folder = JobFolder.resumable(
        spark, out_dir, "incremental_learning", period_ms=period_ms
    )
    model = OnlineRegression(
        folder,
        RidgeRegression(("day_sin", "day_cos"), "value"),
        ["event_type"],
        period_ms,
        cumulative=True,
    )
    training_df, scoring_df = (
        _with_time_of_day_features(
            stream_table(spark, data_dir, "events", whole_backlog=True)
        )
        for _ in range(2)
    )
    is_finite = F.abs("value") < math.inf
    run_queries(folder, model=model.writer(training_df.filter(is_finite), scoring_df))
    scores = model.scores(scoring_df).drop("day_sin", "day_cos")
    folder.publish("quality", evaluate_predictions(scores.filter(is_finite), "value"))
    return scores


def work_time_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period_ms: int = 5000
) -> DataFrame:
    """Predict the duration of each streamed work request, using a model trained on the stream of work results.

    The model is refitted on each period's results, so it adapts to gradual or sudden drift. Duplicates count once.
    Results with a missing or out-of-range value are excluded from training. Requests with such a value, or that
    precede the first model, get a null prediction.
    """
    folder = JobFolder.resumable(
        spark, out_dir, "work_time_forecast", period_ms=period_ms
    )
    model = OnlineRegression(
        folder,
        RidgeRegression(_WORK_FEATURES, "work_time"),
        [],
        period_ms,
        cumulative=False,
    )
    results = stream_table(spark, data_dir, "work_results", whole_backlog=True)
    requests = stream_table(spark, data_dir, "work_requests", whole_backlog=True)
    training_df = results.select(
        "request_id",
        col("result_ms").alias("ts_ms"),
        *map(_null_if_out_of_range, _MAX_VALID_VALUES)
    ).dropna()
    scoring_df = requests.select(
        "request_id",
        col("request_ms").alias("ts_ms"),
        *map(_null_if_out_of_range, _WORK_FEATURES)
    )
    run_queries(folder, model=model.writer(training_df, scoring_df, drop_copies=True))

    scores = model.scores(scoring_df).select(
        "request_id", col("ts_ms").alias("request_ms"), "trained_on", "predicted"
    )
    actuals = (
        read_table(spark, data_dir, "work_results")
        .select("request_id", _null_if_out_of_range("work_time"))
        .distinct()
    )
    folder.publish(
        "quality", evaluate_predictions(scores.join(actuals, "request_id"), "work_time")
    )
    return scores


def _null_if_out_of_range(name: str) -> Column:
    return when(col(name).between(0, _MAX_VALID_VALUES[name]), col(name)).alias(name)


def _with_time_of_day_features(events: DataFrame) -> DataFrame:
    ts_ms = unix_millis("ts")
    angle = pmod(ts_ms, lit(DAY_MS)) * (math.tau / DAY_MS)
    feature_cols = sin(angle).alias("day_sin"), cos(angle).alias("day_cos")
    valid_events = events.dropna(subset=["ts", "event_type"])
    return valid_events.select(
        "event_id", "event_type", ts_ms.alias("ts_ms"), "value", *feature_cols
    )
