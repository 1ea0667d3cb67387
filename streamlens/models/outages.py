"""Detect the onset of an outage using only the growth of a run's output offsets."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
)

from streamlens.operators.joins import null_safe_join, range_join
from streamlens.operators.kills import get_distinct_kill_times
from streamlens.operators.ordered import with_previous, with_range_window
from streamlens.operators.throughput import with_growth
from streamlens.storage import materialise

# Window frames relative to a poll, in milliseconds. A new outage appears as a stall absent from earlier frames.
_WINDOW_FRAMES_MS = {
    "long_before": (-12_000, -5_001),
    "before": (-5_000, -2_001),
    "just_before": (-2_000, -1),
    "now": (0, 0),
    "just_after": (1, 2_000),
    "after": (2_001, 6_000),
}
_SIGNALS = ("idle", "pace")
_MAX_RELATIVE_GROWTH = 3.0
_SCORE_DECIMALS = 6
# L2 regularisation makes the loss strictly convex, so training always converges to this tolerance.
_TOLERANCE = 1e-6

FEATURES = (
    *(f"{signal}_{frame}" for signal in _SIGNALS for frame in _WINDOW_FRAMES_MS),
    "newly_idle",
)


@dataclass(frozen=True)
class OutageModel:
    """A logistic regression over ``FEATURES``."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, examples: DataFrame, label: str) -> "OutageModel":
        """Fit the model to the boolean column ``label``. If either class is missing, every score is 0.5."""
        if examples.select(label).distinct().count() < 2:
            return cls(0.0, (0.0,) * len(FEATURES))
        training_df = examples.select(
            col(label).cast("double").alias("label"),
            array_to_vector(array(*FEATURES)).alias("features"),
        )
        model = LogisticRegression(
            regParam=0.01, tol=_TOLERANCE, maxIter=2**31 - 1
        ).fit(training_df)
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    @classmethod
    def from_table(cls, table: DataFrame) -> "OutageModel":
        """Load a model from the output of ``to_table``."""
        row = table.first()
        return cls(row["intercept"], tuple(row[name] for name in FEATURES))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the intercept and each feature's weight."""
        coefficients = {
            "intercept": self.intercept,
            **dict(zip(FEATURES, self.weights)),
        }
        return spark.range(0, 1, 1, 1).select(
            *(lit(value).alias(name) for name, value in coefficients.items())
        )

    def score(self) -> Column:
        """Return the predicted probability that a ``build_growth_features`` row occurs shortly after a kill."""
        margin = (
            sum(col(name) * weight for name, weight in zip(FEATURES, self.weights))
            + self.intercept
        )
        return F.round(1 / (1 + exp(-margin)), _SCORE_DECIMALS)


def build_growth_features(polls: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each run and poll time.

    The features are the fraction of ``idle`` partitions and the offset growth rate (``pace``), averaged over window
    frames around the poll and relative to the run's baseline. Frames without polls default to the baseline.
    """
    totals = (
        with_growth(polls)
        .groupBy("run_id", "time_ms")
        .agg(
            F.sum(greatest("growth", lit(0))).alias("growth"),
            avg(when(isnotnull("previous_ms"), (col("growth") == 0).cast("int"))).alias(
                "idle_share"
            ),
        )
    )
    rate = (col("growth") / (col("time_ms") - col("previous_ms"))).alias("rate")
    lagged = with_previous(totals, ["run_id"], ["time_ms"], {"previous_ms": "time_ms"})
    poll_metrics = materialise(lagged.select("run_id", "time_ms", "idle_share", rate))

    baselines = poll_metrics.groupBy("run_id").agg(
        avg("idle_share").alias("usual_idle"), exp(avg(log("rate"))).alias("usual_rate")
    )
    relative_rate = col("rate") / col("usual_rate")
    signals = null_safe_join(poll_metrics, baselines, ["run_id"]).select(
        "run_id",
        "time_ms",
        (col("idle_share") - col("usual_idle")).alias("idle"),
        (
            when(relative_rate > _MAX_RELATIVE_GROWTH, _MAX_RELATIVE_GROWTH).otherwise(
                relative_rate
            )
            - 1
        ).alias("pace"),
    )
    max_frame_offset_ms = max(
        abs(bound) for frame in _WINDOW_FRAMES_MS.values() for bound in frame
    )
    windowed = with_range_window(
        signals, ["run_id"], "time_ms", _rolling_mean_features, max_frame_offset_ms
    )
    newly_idle = greatest(col("idle_now") - col("idle_long_before"), lit(0.0))
    return windowed.withColumn("newly_idle", newly_idle).select(
        "run_id", "time_ms", *FEATURES
    )


def with_kill_label(polls: DataFrame, kills: DataFrame, within_ms: int) -> DataFrame:
    """Add ``after_kill``: whether the run had a kill in the ``within_ms`` before ``time_ms``."""
    polls_after_kill = range_join(
        polls,
        get_distinct_kill_times(kills),
        ["run_id"],
        time="time_ms",
        anchor_time="kill_ms",
        before_ms=0,
        after_ms=within_ms,
    )
    positive_labels = (
        polls_after_kill.select("run_id", "time_ms")
        .distinct()
        .withColumn("after_kill", lit(True))
    )
    return polls.join(positive_labels, ["run_id", "time_ms"], "left").fillna(
        False, ["after_kill"]
    )


def compute_auc(scored: DataFrame, label: str) -> DataFrame:
    """Return one row with the ``positives`` and ``negatives`` counts and the area under the ROC curve, ``auc``.

    Scores have six decimal places, so the single-partition window over the histogram has at most 1,000,001 rows.
    """
    histogram = scored.groupBy("score").agg(
        count_if(label).alias("true"), count_if(~col(label)).alias("false")
    )
    negatives_below = (
        F.sum("false").over(Window.partitionBy(lit(0)).orderBy("score"))
        - col("false") / 2
    )
    totals = histogram.withColumn("outscored", negatives_below).agg(
        F.sum("true").alias("positives"),
        F.sum("false").alias("negatives"),
        F.sum(col("true") * col("outscored")).alias("wins"),
    )
    auc = try_divide("wins", col("positives").cast("double") * col("negatives"))
    return totals.select("positives", "negatives", auc.alias("auc"))


def _rolling_mean_features(window: WindowSpec) -> dict[str, Column]:
    return {
        f"{signal}_{frame}": coalesce(
            avg(signal).over(window.rangeBetween(*bounds)), lit(0.0)
        )
        for signal in _SIGNALS
        for frame, bounds in _WINDOW_FRAMES_MS.items()
    }
