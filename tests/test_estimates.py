"""Test that approximate aggregations stay within their documented error bounds."""

import math
from random import Random

from signalmill.model import RAW_TOPIC, RESOLUTIONS, SCALED_TOPIC, SECOND
from signalmill.plans.reports import queries
from tests.support import (
    make_message,
    make_reading,
    make_record,
    to_sorted_tuples,
    write_data_folder,
)


def assert_within_rank_error(estimates, values, quantiles):
    sorted_values, n = sorted(values), len(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = math.floor((quantile - 0.001) * n)
        max_rank = math.ceil((quantile + 0.001) * n) + 1
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, n) - 1]
        )


def test_value_quantiles_exclude_error_codes_and_statuses(spark, tmp_path):
    rng = Random(7)
    values = [round(rng.lognormvariate(0, 2), 6) for _ in range(30_000)]
    rows = [
        make_reading(n, n, value) for n, value in enumerate([*values, *[-9999] * 900])
    ]
    rows += [
        make_reading(-1, 0, 1, "run"),
        make_reading(-2, 0, 4, "single"),
        make_reading(-3, 0, -9996, "bad"),
    ]
    data_dir = write_data_folder(tmp_path, readings=rows)

    (code, n, *estimates), single_value_row = to_sorted_tuples(
        queries.approx_value_quantiles(spark, data_dir)
    )
    assert (code, n) == ("plc_P", len(values)) and single_value_row == (
        "plc_SINGLE",
        1,
        4.0,
        4.0,
        4.0,
    )
    assert_within_rank_error(estimates, values, [0.01, 0.5, 0.99])


def test_delivery_delays_may_be_negative(spark, tmp_path):
    rng = Random(8)
    delays = [round(rng.expovariate(1 / SECOND)) for _ in range(5000)]
    rows = [
        make_message(n, make_record(), received=delay / SECOND)
        for n, delay in enumerate(delays)
    ]
    rows += [
        make_message(-1, make_record(2), RAW_TOPIC),
        make_message(-2, make_record(ts=None)),
        make_message(-3, None),
    ]
    data_dir = write_data_folder(tmp_path, broker_messages=rows)

    negative_delay_row, (topic, _, n, *estimates, max_delay) = to_sorted_tuples(
        queries.approx_delivery_delay(spark, data_dir)
    )
    assert negative_delay_row == (RAW_TOPIC, "plc", 1, *[-2 * SECOND] * 4)
    assert (topic, n, max_delay) == (SCALED_TOPIC, len(delays), max(delays))
    assert_within_rank_error(estimates, delays, [0.5, 0.95, 0.99])


def test_wide_table_size_estimates_are_within_three_percent(spark, tmp_path):
    rng = Random(9)
    samples = [(rng.randrange(7200 * SECOND), rng.choice("abc")) for _ in range(30_000)]
    rows = [
        make_reading(n, micros / SECOND, -9999, name)
        for n, (micros, name) in enumerate(samples)
    ]
    data_dir = write_data_folder(
        tmp_path, readings=[*rows, make_reading(-1, 0, 1, site="")]
    )

    sizes = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(queries.approx_wide_table_sizes(spark, data_dir))
    }
    for resolution, bucket_width in RESOLUTIONS.items():
        populated_cells = {(micros // bucket_width, name) for micros, name in samples}
        n_readings, est_rows, est_cells = sizes["north", resolution]
        assert n_readings == len(samples) and sizes["", resolution] == (1, 1, 1)
        assert math.isclose(est_rows, len(dict(populated_cells)), rel_tol=0.03)
        assert math.isclose(est_cells, len(populated_cells), rel_tol=0.03)
