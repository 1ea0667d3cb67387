"""Audits that check a run's setup and fault injection against its configuration, so that runs are comparable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    try_add,
    try_multiply,
    when,
)

from streamlens.functions.replies import parse_hosts
from streamlens.operators.configs import (
    all_positive,
    parse_auction_kill_targets,
    parse_pipeline_settings,
)
from streamlens.operators.joins import null_safe_join
from streamlens.operators.kills import summarise_kills
from streamlens.operators.ordered import as_of_join
from streamlens.operators.placement import TASK_KEY
from streamlens.operators.probes import PROBE_TIME_KEY

# A job has a source and a sink in addition to its intermediate stages, and every task has a worker and a standby.
_OUTER_STAGES = 2
_WORKERS_PER_TASK = 2


def audit_kills(runs: DataFrame, kills: DataFrame, placements: DataFrame) -> DataFrame:
    """Per run of the configurable job: the kills ``planned`` and ``recorded``, and how many of those went wrong.

    A single kill is meant for the described stage, the other types for one task of each middle stage. A kill
    elsewhere is ``off_plan``. One hit the ``wrong_host`` if its task was last seen on another.
    """
    kill_type = col("kill_type")
    stage = col("stage_no")
    is_single_kill = kill_type == "single_kill"
    settings = parse_pipeline_settings(runs, "kill_type", "kill_stage", "stages")
    kill_plans = settings.filter(
        kill_type.isin("single_kill", "multi_kill", "random_kill")
        & all_positive("stages")
    )

    observations = placements.select(
        *TASK_KEY, "seen_ms", col("host").alias("placed_host")
    )
    kills_with_placement = as_of_join(
        kills, observations, TASK_KEY, time="kill_ms", fact_time="seen_ms"
    )
    is_planned = when(is_single_kill, stage == col("kill_stage")).otherwise(
        stage.between(1, col("stages"))
    )
    kill_counts = (
        null_safe_join(kills_with_placement, kill_plans, ["run_id"])
        .groupBy("run_id")
        .agg(
            count("*").alias("recorded"),
            count_if(~is_planned).alias("off_plan"),
            count_if(col("host") != col("placed_host")).alias("wrong_host"),
        )
    )
    planned_counts = kill_plans.select(
        "run_id",
        "kill_type",
        when(is_single_kill, 1).otherwise(col("stages")).alias("planned"),
    )
    matches_plan = (col("recorded") == col("planned")) & (
        col("off_plan") + col("wrong_host") == 0
    )
    return (
        planned_counts.join(kill_counts, "run_id", "left")
        .fillna(0)
        .withColumn("as_planned", matches_plan)
    )


def audit_auction_kills(
    runs: DataFrame, kills: DataFrame, placements: DataFrame
) -> DataFrame:
    """Return each auction run's earliest kill of its target task, that task's pre-kill and final hosts, and a ``verdict``."""
    targets = parse_auction_kill_targets(runs)
    first_kill_aggs = F.min("kill_ms").alias("kill_ms"), min_by(
        "host", "kill_ms"
    ).alias("killed_host")
    target_kills = (
        kills.join(targets, list(TASK_KEY), "left_semi")
        .groupBy(*TASK_KEY)
        .agg(*first_kill_aggs)
    )

    def latest_host(condition: Column) -> Column:
        return max_by("host", when(condition, col("seen_ms")))

    is_before_kill = col("seen_ms") <= col("kill_ms")
    placements_by_run = null_safe_join(placements, target_kills, TASK_KEY).groupBy(
        "run_id"
    )
    hosts = placements_by_run.agg(
        latest_host(is_before_kill).alias("placed_host"),
        latest_host(~is_before_kill).alias("final_host"),
    )
    verdict = (
        when(col("kills") == 0, "no_kill")
        .when(isnull("kill_ms"), "wrong_task")
        .when(col("kills") > 1, "extra_kills")
        .when(isnull("killed_host") | isnull("placed_host"), "unverified")
        .when(col("killed_host") != col("placed_host"), "wrong_host")
        .otherwise("ok")
    )
    kill_counts = targets.join(summarise_kills(kills), "run_id", "left").fillna(
        0, ["kills"]
    )
    audited = (
        kill_counts.join(target_kills, list(TASK_KEY), "left")
        .join(hosts, "run_id", "left")
        .withColumn("verdict", verdict)
    )
    audit_cols = (
        "kills",
        "kill_ms",
        "killed_host",
        "placed_host",
        "final_host",
        "verdict",
    )
    return audited.select("run_id", "query_no", "stage_no", *audit_cols)


def audit_workers(runs: DataFrame, probes: DataFrame) -> DataFrame:
    """Per run of the configurable job with a worker listing: the workers ``needed``, alive at first and at worst."""
    listings = probes.filter(col("kind") == "workers")
    hosts = listings.select(
        *PROBE_TIME_KEY, explode(parse_hosts(col("reply"))).alias("host")
    )
    live_counts = (
        hosts.groupBy(*PROBE_TIME_KEY)
        .agg(count_distinct("host").alias("alive"))
        .groupBy("run_id")
        .agg(
            min_by("alive", "time_ms").alias("at_start"), F.min("alive").alias("fewest")
        )
    )
    settings = parse_pipeline_settings(runs, "parallelism", "stages").filter(
        all_positive("parallelism", "stages")
    )
    task_count = try_multiply("parallelism", try_add("stages", lit(_OUTER_STAGES)))
    required_counts = settings.select(
        "run_id", try_multiply(task_count, lit(_WORKERS_PER_TASK)).alias("needed")
    )
    return required_counts.join(live_counts, "run_id").withColumn(
        "enough", col("at_start") >= col("needed")
    )
