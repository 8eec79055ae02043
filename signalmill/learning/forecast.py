"""Forecast each machine's mean power for the next ten seconds.

The model predicts a correction to the previous window's mean, scaled by each machine's standard
deviation. One model covers the whole fleet, so machines with little history benefit from the rest.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.aggregates import comparable_mean
from signalmill.functions.time import add_micros
from signalmill.learning import windows as win
from signalmill.learning.linear import LinearModel, store
from signalmill.workspace import materialize

MIN_TRAINING_EXAMPLES = 10


def _scaled_delta(col_name: str) -> Column:
    """Return `col_name` minus the previous mean, divided by the machine's standard deviation."""
    return F.zeroifnull(
        F.try_divide(F.col(col_name) - F.col("previous_mean"), "scale_actual")
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "to_last_reading": _scaled_delta("previous_last"),
        "to_mean_without_spikes": _scaled_delta("previous_trimmed"),
        "to_usual_level": _scaled_delta("mean_actual"),
    }


def build_forecast_inputs(readings: DataFrame) -> DataFrame:
    """Build lag features for each window whose preceding window has power readings."""
    aggregations = {
        "previous_mean": comparable_mean,
        "previous_trimmed": win.trimmed_mean,
        "previous_last": lambda value: F.max_by(value, F.struct("ts", "id")).cast(
            "double"
        ),
    }
    window_stats = win.summarize_windows(
        readings,
        {name: (win.POWER, agg_func) for name, agg_func in aggregations.items()},
    )
    return window_stats.withColumn(
        "window_start", add_micros("window_start", win.WINDOW)
    )


def fit_forecaster(training_data: DataFrame) -> LinearModel:
    """Fit the model on forecast inputs labeled with the `actual` mean of the target window."""
    profiles = materialize(win.profiles(training_data, ["actual"]))
    examples = training_data.join(profiles, "controller")
    if examples.filter(_scaled_delta("actual") != 0).isEmpty():
        return LinearModel(profiles, 0.0, {})
    estimator = LinearRegression(regParam=0.01, solver="normal")
    return LinearModel.fit(
        estimator, examples, profiles, _feature_columns(), _scaled_delta("actual")
    )


def forecast(inputs: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted` to `inputs`. Machines unseen in training fall back to their previous mean."""
    correction = F.zeroifnull(
        model.response(_feature_columns()) * F.col("scale_actual")
    )
    predicted = (F.col("previous_mean") + correction).alias("predicted")
    return inputs.join(model.profiles, "controller", "left").select(
        *inputs.columns, predicted
    )


def train_and_evaluate(readings: DataFrame, output: str) -> DataFrame:
    """Train on each controller's earlier examples; save the model and its holdout forecasts."""
    inputs = materialize(build_forecast_inputs(readings))
    labels = inputs.select(
        "controller",
        add_micros("window_start", -win.WINDOW).alias("window_start"),
        F.col("previous_mean").alias("actual"),
    )
    examples = materialize(
        win.split_by_time(inputs.join(labels, win.WINDOW_KEY), MIN_TRAINING_EXAMPLES)
    )
    model = fit_forecaster(examples.filter("is_training")).save(f"{output}/model")
    forecasts = forecast(examples.filter("NOT is_training"), model)
    return store(
        forecasts.select(*win.WINDOW_KEY, "previous_mean", "actual", "predicted"),
        f"{output}/forecasts",
    )
