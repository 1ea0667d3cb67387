"""Task-to-host placement, failovers and standby hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    posexplode,
    size,
    struct,
    when,
)

from streamlens.functions.replies import parse_hosts, task_hosts, parse_vertex_ids
from streamlens.operators.joins import null_safe_join
from streamlens.operators.kills import KILL_KEY
from streamlens.operators.ordered import as_of_join
from streamlens.operators.probes import PROBE_TIME_KEY, parse_probe_replies

TASK_KEY = ("run_id", "stage_no", "subtask")


def extract_placements(
    probes: DataFrame, *, first_look_only: bool = False
) -> DataFrame:
    """Return the host of each stage's subtasks at every job snapshot, or only at each run's first snapshot."""
    first_probe = F.min(struct("time_ms", "subject", "reply")).alias("question")
    jobs = (
        probes.filter(col("kind") == "job")
        .groupBy(*(["run_id"] if first_look_only else PROBE_TIME_KEY))
        .agg(first_probe)
    )
    stages = jobs.select(
        "run_id",
        "question.time_ms",
        posexplode(parse_vertex_ids(col("question.reply"))).alias(
            "stage_no", "vertex_id"
        ),
    )
    subtasks = parse_probe_replies(
        probes, "hosts", hosts=task_hosts(col("reply"))
    ).select(
        *PROBE_TIME_KEY,
        col("subject").alias("vertex_id"),
        posexplode("hosts").alias("subtask", "host")
    )
    placements = subtasks.filter(isnotnull("host")).join(
        stages, [*PROBE_TIME_KEY, "vertex_id"]
    )
    return placements.select(
        "run_id",
        col("time_ms").alias("seen_ms"),
        "stage_no",
        "subtask",
        "vertex_id",
        "host",
    )


def get_first_task_per_host(probes: DataFrame) -> DataFrame:
    """Return the lowest stage and subtask on each host that is in use at its run's first snapshot."""
    first_task = F.min(struct("stage_no", "subtask")).alias("task")
    hosts = (
        extract_placements(probes, first_look_only=True)
        .groupBy("run_id", "host")
        .agg(first_task)
    )
    return hosts.select("run_id", "host", "task.*")


def find_failovers(kills: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each killed task with its next observed host and whether the host changed."""
    killed_tasks = kills.select(*KILL_KEY, col("host").alias("old_host"))
    observations = placements.select(
        *TASK_KEY, col("host").alias("new_host"), "seen_ms"
    )
    failovers = as_of_join(
        killed_tasks,
        observations,
        TASK_KEY,
        time="kill_ms",
        fact_time="seen_ms",
        forward=True,
        strict=True,
    )
    return failovers.withColumn("moved", col("new_host") != col("old_host"))


def find_unmatched_hosts(probes: DataFrame) -> DataFrame:
    """Return the hosts that appear exactly once across the worker and task listings of each live-worker snapshot.

    A host is ``standby`` if it is alive but unused, and ``gone`` if it is in use but not listed as alive.
    """
    reply = col("reply")
    live_hosts = parse_probe_replies(
        probes, "workers", hosts=parse_hosts(reply)
    ).filter(size("hosts") > 0)
    used_hosts = parse_probe_replies(probes, "hosts", hosts=task_hosts(reply))
    listings = live_hosts.unionByName(
        null_safe_join(
            used_hosts, live_hosts.select(*PROBE_TIME_KEY), PROBE_TIME_KEY, "left_semi"
        )
    )
    entries = listings.select(
        *PROBE_TIME_KEY,
        explode("hosts").alias("host"),
        (col("kind") == "workers").alias("alive")
    )
    host_counts = entries.groupBy(*PROBE_TIME_KEY, "host").agg(
        count("host").alias("mentions"), F.max("alive").alias("alive")
    )
    status = when(col("alive"), "standby").otherwise("gone").alias("side")
    return host_counts.filter(col("mentions") == 1).select(
        *PROBE_TIME_KEY, "host", status
    )
