"""Tests for iterative statistics and ML models, validated against brute-force results and held-out data."""

import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from streamlens.jobs.latency.analysis import latency_baseline_clipping
from streamlens.jobs.recovery.learning import (
    outage_detector,
    recovery_shape_clusters,
    stall_time_model,
)
from streamlens.jobs.throughput.series import throughput_phases
from streamlens.models.outages import OutageModel, build_growth_features
from streamlens.session import BLOCK_WIDTH_CONF
from streamlens.sources.tables import read_table
from tests.support import assert_same_rows, config, polls, read_published, record, rows


def clip(latencies):
    retained, iterations = latencies, 0
    while True:
        mean, variance = statistics.mean(map(Fraction, retained)), statistics.pvariance(
            map(Fraction, retained)
        )
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            return (
                len(latencies),
                len(retained),
                iterations,
                float(mean),
                math.sqrt(variance),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("cells", [64, 1 << 18])
def test_sigma_clipping_matches_brute_force(spark, configure, data, cells):
    configure({BLOCK_WIDTH_CONF: cells})
    rng = random.Random(2)
    latencies_by_run = {
        1: [int(rng.paretovariate(1.5) * 10) for _ in range(600)],
        2: [0] * 9 + [7],
        3: [0] * 10 + [7],
        4: [-5],
        5: [*range(40), -(10**18) + 1, 10**15],
    }
    for run_id, latencies in latencies_by_run.items():
        log_rows = [
            (run_id, 0, offset, max(latency, 0), record(max(-latency, 0)))
            for offset, latency in enumerate(latencies)
        ]
        data.add("output_log", log_rows + log_rows[:3])
    expected = [
        (run_id, *clip(latencies)) for run_id, latencies in latencies_by_run.items()
    ]
    assert_same_rows(rows(latency_baseline_clipping(spark, data.path)), expected)


def get_segment_bounds(rates):
    def sum_squared_errors(bounds):
        segments = (rates[start:end] for start, end in pairwise(sorted(bounds)))
        return sum(
            len(segment) * statistics.pvariance(map(Fraction, segment))
            for segment in segments
        )

    bounds = {0, len(rates)}
    for _ in range(4):
        best_split = min(
            range(len(rates)), key=lambda split: sum_squared_errors(bounds | {split})
        )
        bounds.add(best_split)
    return list(pairwise(sorted(bounds)))


def test_large_split_gains_are_compared_without_precision_loss(spark, data):
    step_rates = [0] * 40 + [10**17] * 40
    data.add(
        "offset_polls",
        polls(1, step_rates + [0] * 40) + polls(2, step_rates + [0] * 39 + [-1]),
    )
    assert rows(
        throughput_phases(spark, data.path, max_cuts=1), "run_id", "phase_no", "n"
    ) == [
        (1, 1, 40),
        (1, 2, 80),
        (2, 1, 80),
        (2, 2, 40),
    ]


def test_throughput_phases_match_brute_force(spark, configure, data):
    configure({BLOCK_WIDTH_CONF: 5000})
    rng = random.Random(4)
    series = [
        [5],
        [3, 3, 3],
        [0, 9, 0],
        [1, 0] * 8,
        [10] * 9 + [0] * 4 + [30] * 2 + [10] * 9,
        [7, -(10**15), 7, 8] * 3,
    ]
    series += [rng.choices(range(3), k=rng.randrange(2, 25)) for _ in range(40)]
    data.add(
        "offset_polls",
        [poll for run_id, rates in enumerate(series) for poll in polls(run_id, rates)],
    )
    expected = [
        (
            run_id,
            phase_no,
            1000 * (start + 1),
            1000 * end,
            end - start,
            statistics.fmean(rates[start:end]),
        )
        for run_id, rates in enumerate(series)
        for phase_no, (start, end) in enumerate(get_segment_bounds(rates), start=1)
    ]
    assert_same_rows(rows(throughput_phases(spark, data.path)), expected)


@pytest.mark.parametrize("distinct_shapes", [0, 3, 40])
def test_recovery_shapes_are_assigned_to_nearest_centroid(
    spark, data, out, distinct_shapes
):
    rng = random.Random(6)
    valid_series = [
        [50, *rng.choices(range(0, 150, 5), k=6)] for _ in range(distinct_shapes)
    ] * 2
    invalid_series = [[0, 5, 5, 5, 5, 5, 5], [50, 5, 5]]
    offset_polls = [
        poll
        for run_id, deltas in enumerate(valid_series + invalid_series)
        for poll in polls(run_id, deltas, step_ms=5000)
    ]
    data.add("offset_polls", offset_polls)
    data.add(
        "kill_records",
        [(run_id, "a", 0, 0, 5000) for run_id in range(len(valid_series) + 2)],
    )

    shapes = defaultdict(list)
    clusters = defaultdict(list)
    for run_id, _, relative_rate, cluster_no in rows(
        recovery_shape_clusters(spark, data.path, out)
    ):
        shapes[run_id, cluster_no].append(relative_rate)
    assert list(shapes.values()) == [
        [delta / 50 for delta in deltas[1:]] for deltas in valid_series
    ]
    for (_, cluster_no), shape in shapes.items():
        clusters[cluster_no].append(shape)
    assert sorted(clusters) == list(range(min(4, distinct_shapes)))

    centroids = {
        cluster_no: np.mean(members, axis=0) for cluster_no, members in clusters.items()
    }
    for (_, cluster_no), shape in shapes.items():
        assert (
            math.dist(shape, centroids[cluster_no])
            <= min(math.dist(shape, centroid) for centroid in centroids.values()) + 0.01
        )
    published_rows = rows(
        read_published(spark, out, "mean_shapes"),
        "cluster_no",
        "bin_no",
        "relative_rate",
    )
    assert_same_rows(
        published_rows,
        [
            (cluster_no, bin_no, value)
            for cluster_no, centroid in centroids.items()
            for bin_no, value in enumerate(centroid)
        ],
    )


def test_stall_model_matches_closed_form_ridge_solution(spark, data, out):
    rng = random.Random(8)
    systems = ["standby"] * 12 + ["rollback"] * 3 + ["single"]
    features = np.array([[rng.randint(1, 9) for _ in range(4)] for _ in systems])
    stalls_ms = np.array([1000 * rng.randint(2, 9) for _ in systems])
    runs = [(99, 1, 1, 0, config(stages=0))]
    offset_polls = polls(99, [1, 1, 1])
    for run_id, (checkpoint_s, state_mb, parallelism, stages) in enumerate(features):
        settings = {
            "checkpoint_ms": checkpoint_s * 1000,
            "state_bytes": state_mb * 10**6,
            "parallelism": parallelism,
        }
        runs.append(
            (
                run_id,
                1,
                1,
                0,
                config(**settings, stages=stages, system_name=systems[run_id]),
            )
        )
        offset_polls += polls(run_id, [1, *[0] * (stalls_ms[run_id] // 1000 - 1), 1, 1])
    data.add("experiment_runs", runs)
    data.add("offset_polls", offset_polls)
    data.add("kill_records", [(run[0], "a", 0, 0, 1500) for run in runs])

    predictions = dict(
        rows(stall_time_model(spark, data.path, out), "run_id", "predicted_ms")
    )
    assert sorted(predictions) == list(range(len(systems)))
    for system, _, *coefficients in rows(read_published(spark, out, "weights")):
        run_ids = [run_id for run_id, name in enumerate(systems) if name == system]
        design_matrix = np.column_stack([np.ones(len(run_ids)), features[run_ids]])
        solution = np.linalg.solve(
            design_matrix.T @ design_matrix + np.diag([0, 1, 1, 1, 1]),
            design_matrix.T @ stalls_ms[run_ids],
        )
        assert coefficients == pytest.approx(solution, abs=1e-6)
        assert [predictions[run_id] for run_id in run_ids] == pytest.approx(
            design_matrix @ solution
        )


def test_outage_detector_meets_held_out_auc_threshold_and_can_be_reloaded(
    spark, sample_data, out
):
    data_dir = str(sample_data / "sf0.01")
    scored_df = outage_detector(spark, data_dir, out)
    held_out = rows(scored_df.filter("held_out"), "after_kill", "score")
    positives, negatives = (
        np.array([score for label, score in held_out if label == target])
        for target in (True, False)
    )
    auc = np.mean((np.sign(positives[:, None] - negatives) + 1) / 2)
    assert auc > 0.8
    assert rows(read_published(spark, out, "quality")) == [
        (len(positives), len(negatives), pytest.approx(auc))
    ]

    model = OutageModel.from_table(read_published(spark, out, "model"))
    features_df = build_growth_features(
        read_table(spark, data_dir, "offset_polls").filter("topic = 'benchmark-output'")
    )
    assert rows(features_df.select("run_id", "time_ms", model.score())) == rows(
        scored_df, "run_id", "time_ms", "score"
    )


def test_held_out_labels_do_not_leak_into_outage_model(spark, data, out):
    for run_id in (1, 4):
        data.add("offset_polls", polls(run_id, [9] * 10 + [0] * 5 + [9] * 10))
    data.add("kill_records", [(4, "a", 0, 0, 10_000)])
    scored_df = outage_detector(spark, data.path, out)
    assert rows(scored_df.filter("after_kill"), "run_id", "time_ms") == [
        (4, time) for time in range(11_000, 16_000, 1000)
    ]
    assert rows(scored_df, "score") == [(0.5,)] * 52
