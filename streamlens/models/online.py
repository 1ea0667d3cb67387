"""Online regression that trains on one stream while scoring another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, stddev_pop
from pyspark.sql.streaming import DataStreamWriter

from streamlens.functions.numbers import floor_div
from streamlens.models.ridge import RidgeRegression
from streamlens.operators.joins import null_safe_join
from streamlens.operators.ordered import (
    RunningAggregate,
    as_of_join,
    with_running_aggregates,
)
from streamlens.operators.rows import to_nullable_schema
from streamlens.sinks.folder import JobFolder
from streamlens.streaming.ranges import time_ordered_sink


class OnlineRegression:
    """Train and score in a single streaming query that processes both streams in ``ts_ms`` order.

    Sufficient statistics are stored per key and period, and each period's model is published after every step.
    Each row is scored by the latest model completed before its own period, which prevents data leakage and makes
    scores independent of restarts and micro-batch size. A ``cumulative`` model is trained on all periods up to
    its own; otherwise it is trained on its own period only, so it adapts to drift.
    """

    def __init__(
        self,
        folder: JobFolder,
        model: RidgeRegression,
        keys: Sequence[str],
        period_ms: int,
        *,
        cumulative: bool
    ) -> None:
        self._folder = folder
        self._model = model
        self._keys = list(keys)
        self._period_ms = period_ms
        self._cumulative = cumulative
        self._scores = folder.versioned("scores")

    def writer(
        self,
        training_df: DataFrame,
        scoring_df: DataFrame,
        *,
        drop_copies: bool = False
    ) -> DataStreamWriter:
        """Return a writer that trains on ``training_df`` and scores ``scoring_df``. Both need the keys and features."""

        def process_step(batch_df: DataFrame, step_no: int) -> None:
            with_period = (batch_df.distinct() if drop_copies else batch_df).withColumn(
                "period", floor_div("ts_ms", self._period_ms)
            )
            models = self._learn(with_period.filter("is_example"), step_no)
            self._score(
                with_period.filter("NOT is_example").select(
                    *scoring_df.columns, "period"
                ),
                models,
                step_no,
            )

        combined = training_df.withColumn("is_example", lit(True)).unionByName(
            scoring_df.withColumn("is_example", lit(False)), allowMissingColumns=True
        )
        return time_ordered_sink(combined, self._folder, "ts_ms", process_step)

    def scores(self, scoring_df: DataFrame) -> DataFrame:
        """Return the rows scored so far, with ``predicted`` and the model's training row count, ``trained_on``."""
        return self._scores.read(
            to_nullable_schema(scoring_df.schema)
            .add("trained_on", "long")
            .add("predicted", "double")
        )

    def _learn(self, training_df: DataFrame, step_no: int) -> DataFrame:
        group_keys = [*self._keys, "period"]
        moments = self._model.moments()
        partial_sums = self._model.summarise(training_df, group_keys)
        table = self._folder.keyed_table("sums", partial_sums.schema, group_keys)
        table.accumulate(
            partial_sums, [F.sum(name).alias(name) for name in moments], step_no
        )
        running_sums = {name: RunningAggregate(F.sum, col(name)) for name in moments}
        sums = (
            with_running_aggregates(table.read(), self._keys, ["period"], running_sums)
            if self._cumulative
            else table.read()
        )
        models = self._model.solve(sums, group_keys).withColumnRenamed(
            "period", "model_period"
        )
        return self._folder.publish("models", models, version=step_no)

    def _score(self, scoring_df: DataFrame, models: DataFrame, step_no: int) -> None:
        join_keys = [*self._keys, "period"]
        distinct_keys = scoring_df.select(*join_keys).distinct()
        latest_models = as_of_join(
            distinct_keys,
            models,
            self._keys,
            time="period",
            fact_time="model_period",
            strict=True,
        )
        prediction_columns = coalesce("n", lit(0)).alias(
            "trained_on"
        ), self._model.prediction().alias("predicted")
        self._scores.write(
            null_safe_join(scoring_df, latest_models, join_keys).select(
                *scoring_df.columns, *prediction_columns
            ),
            step_no,
        )


def evaluate_predictions(scored: DataFrame, target: str) -> DataFrame:
    """Return one row with the ``rmse`` of ``predicted`` and the ``constant_rmse`` of a baseline that predicts the mean."""
    return scored.dropna(subset=["predicted", target]).agg(
        count("*").alias("n"),
        sqrt(avg((col("predicted") - col(target)) ** 2)).alias("rmse"),
        stddev_pop(target).alias("constant_rmse"),
    )
