"""Test model accuracy on held-out windows and check for data leakage."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalmill.learning import anomalies, forecast, modes, soft_sensor
from signalmill.plans.models import queries
from signalmill.workspace import materialize
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_reading,
    to_sorted_tuples,
    write_data_folder,
)


def generate_window_means(n_windows, faulty=(), seed=0):
    """Generate window means that scale with machine load, adding vibration in `faulty` windows."""
    rng = Random(seed)
    return [
        {
            name: load * gain
            + rng.gauss(0, 0.02)
            + (name == "vibr" and window_index in faulty) * 9
            for gain, name in enumerate(anomalies.SIGNALS, start=1)
        }
        for window_index in range(n_windows)
        for load in [rng.uniform(1, 2)]
    ]


def make_machine_readings(**windows_by_controller):
    return [
        make_reading(0, 10 * window_index, value, name, controller=controller)
        for controller, windows in windows_by_controller.items()
        for window_index, window in enumerate(windows)
        for name, value in window.items()
    ]


def make_feedback_rows(labels, first_id=0):
    return [
        {
            "feedback_id": first_id + window_index,
            "controller": "m",
            "window_start": at(10 * window_index),
            "is_fault": is_fault,
        }
        for window_index, is_fault in labels.items()
    ]


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(scored_pdf):
    faulty_scores, normal_scores = (
        scored_pdf.fault_score[scored_pdf.is_fault.eq(label)] for label in (True, False)
    )
    return (
        np.mean(
            np.sign(
                np.subtract.outer(faulty_scores.to_numpy(), normal_scores.to_numpy())
            )
            + 1
        )
        / 2
    )


def test_soft_sensor_ignores_held_out_targets_and_handles_constant_signals(tmp_path):
    def train_and_predict(windows, folder):
        readings = make_machine_readings(
            m=windows, frozen=windows[:1] * 10, short=windows[:9]
        )
        predictions_df = soft_sensor.train_and_test(
            create_df(readings, "readings"), str(tmp_path / folder)
        )
        return to_sorted_tuples(
            predictions_df, "controller", "window_start", "predicted"
        )

    windows = generate_window_means(20)
    baseline = train_and_predict(windows, "honest")
    altered_windows = windows[:16] + [
        window | {"power": 500} for window in windows[16:]
    ]
    assert_same_rows(train_and_predict(altered_windows, "altered"), baseline)
    assert [row[0] for row in baseline] == ["frozen"] * 2 + ["m"] * 4
    assert baseline[0][2] == pytest.approx(windows[0]["power"])


def test_forecast_error_is_at_most_ten_percent_above_naive_baseline(spark, medium_data):
    forecast_pdf = to_pandas(queries.signal_forecast(spark, medium_data))
    model_error, naive_error = (
        math.dist(forecast_pdf.actual, forecast_pdf[name])
        for name in ("predicted", "previous_mean")
    )
    assert len(forecast_pdf) >= 50 and model_error <= 1.1 * naive_error


def test_forecast_has_no_leakage_from_target_window(tmp_path):
    def train_and_predict(windows, folder):
        readings_df = create_df(
            make_machine_readings(m=windows, frozen=windows[:1] * 12), "readings"
        )
        predictions_df = forecast.train_and_evaluate(
            readings_df, str(tmp_path / folder)
        )
        return to_sorted_tuples(
            predictions_df, "controller", "window_start", "predicted"
        )

    windows = generate_window_means(21)
    baseline = train_and_predict(windows, "honest")
    assert_same_rows(
        train_and_predict([*windows[:-1], windows[-1] | {"power": 500}], "altered"),
        baseline,
    )
    assert len(baseline) == 7 and all(math.isfinite(row[2]) for row in baseline)


def test_four_modes_explain_most_variance_and_are_ordered_by_power(spark, medium_data):
    modes_pdf = to_pandas(queries.operating_modes(spark, medium_data))
    features = modes_pdf[modes.FEATURES]
    residuals = features - features.groupby(modes_pdf.mode_no).transform("mean")
    assert (residuals**2).sum().sum() <= 0.3 * (
        (features - features.mean()) ** 2
    ).sum().sum()
    assert list(modes_pdf.groupby("mode_no").z_power.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]


def test_constant_signals_yield_one_mode_with_saved_centroid(spark, tmp_path):
    modes_df = modes.discover_modes(
        create_df(make_machine_readings(m=generate_window_means(1) * 5), "readings"),
        str(tmp_path),
    )
    assert (
        to_sorted_tuples(modes_df, "mode_no", *modes.FEATURES)
        == [(1, 0.0, 0.0, 0.0)] * 5
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "centres"))) == [
        (1, 0.0, 0.0, 0.0)
    ]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, tmp_path):
    windows = generate_window_means(60, faulty={7})
    readings = make_machine_readings(
        usual=windows,
        short=windows[:19],
        frozen=[window | {"flow": 0.1} for window in windows],
        twins=[window | {"flow": window["power"]} for window in windows],
    )
    scores_df = queries.multivariate_anomalies(
        spark, write_data_folder(tmp_path, readings=readings)
    )

    features = np.round([list(window.values()) for window in windows], 6)
    centred = features - features.mean(axis=0)
    squared_distances = np.sum(
        centred @ np.linalg.inv(np.cov(features.T)) * centred, axis=1
    )
    _, _, scores, flags = zip(
        *to_sorted_tuples(scores_df.where(F.col("controller") == "usual"))
    )
    assert np.allclose(scores, squared_distances) and np.flatnonzero(
        flags
    ).tolist() == [7]
    unscored_df = scores_df.where(F.col("controller") != "usual")
    assert to_sorted_tuples(unscored_df, "score", "is_anomaly") == [(None, False)] * 139
