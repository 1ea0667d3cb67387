"""Persist run configurations and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamlens.operators.configs import parse_run_configs
from streamlens.sinks.folder import JobFolder
from streamlens.sinks.results_store import summarise_stored_runs, load_runs, store_runs
from streamlens.sources.tables import read_table
from streamlens.storage import materialise


def ingest_run_configs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse run configs in all supported formats and upsert them into the typed ``runs`` table.

    Configs that are not ``valid`` are also written to ``invalid`` with their raw text.
    """
    folder = JobFolder(spark, out_dir, "ingest_run_configs")
    configs = materialise(
        parse_run_configs(read_table(spark, data_dir, "experiment_runs"))
    )
    folder.publish(
        "invalid", configs.filter(~col("valid")).select("run_id", "n_fields", "config")
    )
    return folder.merge("runs", configs.drop("config"), ["run_id"])


def results_store_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's config, kills and offset polls as text to its own directory, and summarise all stored runs."""
    store_path = JobFolder(spark, out_dir, "results_store").path("store")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("experiment_runs", "kill_records", "offset_polls")
    )
    store_runs(store_path, *tables)
    return summarise_stored_runs(load_runs(spark, store_path))
