"""Model the stall duration after a kill as a function of the run's configuration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamlens.models.ridge import RidgeRegression
from streamlens.operators.configs import all_positive, parse_pipeline_settings
from streamlens.operators.joins import null_safe_join

STALL_MODEL = RidgeRegression(
    features=("checkpoint_s", "state_mb", "parallelism", "stages"), target="stall_ms"
)


def build_stall_training_data(runs: DataFrame, stalls: DataFrame) -> DataFrame:
    """Each stalled run of the configurable job with its system, its features and its ``stall_ms``."""
    numeric_settings = ("checkpoint_ms", "state_bytes", "parallelism", "stages")
    valid_runs = parse_pipeline_settings(runs, *numeric_settings, "system_name").filter(
        all_positive(*numeric_settings)
    )
    scaled_features = {
        "checkpoint_s": col("checkpoint_ms") / 1e3,
        "state_mb": col("state_bytes") / 1e6,
    }
    return (
        valid_runs.withColumns(scaled_features)
        .select("run_id", "system_name", *STALL_MODEL.features)
        .join(stalls, "run_id")
    )


def fit_models_by_system(training_data: DataFrame) -> DataFrame:
    """Fit one model per system and return its intercept and weights."""
    return STALL_MODEL.solve(
        STALL_MODEL.summarise(training_data, ["system_name"]), ["system_name"]
    )


def predict_stalls(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` to each example using the model fitted for its system."""
    prediction = STALL_MODEL.prediction().alias("predicted_ms")
    return null_safe_join(examples, models, ["system_name"]).select(
        *examples.columns, prediction
    )
