"""Jobs that train models of recovery behaviour across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from streamlens.models.outages import (
    OutageModel,
    build_growth_features,
    compute_auc,
    with_kill_label,
)
from streamlens.models.shapes import cluster_shapes, mean_shapes, recovery_shapes
from streamlens.models.stall_time import (
    fit_models_by_system,
    predict_stalls,
    build_stall_training_data,
)
from streamlens.operators.recovery import find_longest_stalls
from streamlens.operators.throughput import (
    OUTPUT_TOPIC,
    compute_output_rates,
    filter_polls_by_topic,
)
from streamlens.sinks.folder import JobFolder
from streamlens.sources.tables import read_table
from streamlens.storage import materialise


def recovery_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 4,
    bins: int = 6,
    bin_ms: int = 5000,
) -> DataFrame:
    """Cluster runs by the shape of their throughput curve after the first kill, and write each cluster's mean shape."""
    rates = compute_output_rates(read_table(spark, data_dir, "offset_polls"))
    shapes = recovery_shapes(
        rates, read_table(spark, data_dir, "kill_records"), bins, bin_ms
    )
    clustered = cluster_shapes(shapes, bins, clusters).select(
        "run_id", posexplode("shape").alias("bin_no", "relative_rate"), "cluster_no"
    )
    JobFolder(spark, out_dir, "recovery_shapes").publish(
        "mean_shapes", mean_shapes(clustered)
    )
    return clustered


def stall_time_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a per-system regression of post-kill stall time on checkpoint interval, state size, parallelism and depth.

    Writes each system's ``weights`` and returns the measured and predicted stall time for every run.
    """
    polls = filter_polls_by_topic(
        read_table(spark, data_dir, "offset_polls"), OUTPUT_TOPIC
    )
    stalls = find_longest_stalls(polls, read_table(spark, data_dir, "kill_records"))
    training_data = materialise(
        build_stall_training_data(
            read_table(spark, data_dir, "experiment_runs"), stalls
        )
    )
    weights = JobFolder(spark, out_dir, "stall_time_model").publish(
        "weights", fit_models_by_system(training_data)
    )
    return predict_stalls(training_data, weights).select(
        "run_id", "system_name", "stall_ms", "predicted_ms"
    )


def outage_detector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_ms: int = 5000,
    hold_out_every: int = 4,
) -> DataFrame:
    """Train a classifier to detect polls taken shortly after a kill, so that runs without kill records can be labelled.

    Runs whose ID is a multiple of ``hold_out_every`` are held out from training, and all runs are scored. Writes the
    ``model``, which can be loaded with ``OutageModel.from_table``, and its AUC on the held-out runs to ``quality``.
    """
    folder = JobFolder(spark, out_dir, "outage_detector")
    features = materialise(
        build_growth_features(
            filter_polls_by_topic(
                read_table(spark, data_dir, "offset_polls"), OUTPUT_TOPIC
            )
        )
    )
    labelled = with_kill_label(
        features, read_table(spark, data_dir, "kill_records"), within_ms
    )
    examples = materialise(
        labelled.withColumn("held_out", col("run_id") % hold_out_every == 0)
    )

    model = OutageModel.fit(examples.filter(~col("held_out")), "after_kill")
    folder.publish("model", model.to_table(spark))
    scored = examples.select(
        "run_id", "time_ms", "held_out", "after_kill", model.score().alias("score")
    )
    folder.publish("quality", compute_auc(scored.filter("held_out"), "after_kill"))
    return scored
