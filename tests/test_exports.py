"""Test that exports are lossless and idempotent."""

import math
import struct
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from signalmill.jobs.warehouse import Warehouse
from signalmill.operators import points
from signalmill.plans.exports.queries import line_protocol_export
from signalmill.sources import database
from tests.support import (
    at,
    create_df,
    make_reading,
    to_sorted_tuples,
    write_data_folder,
)


def export_line_protocol(spark, folder, rows):
    return to_sorted_tuples(
        line_protocol_export(spark, write_data_folder(folder, metric_points=rows))
    )


def test_line_protocol_escapes_and_sorts_valid_fields(spark, tmp_path):
    mixed_fields = {
        "value": -17.25,
        "route_name": 'a\\"b"\r\n',
        "namespace_index": 2.0,
        "browse_name": "",
    }
    cases = [
        (
            mixed_fields,
            r'browse_name="",namespace_index=2,route_name="a\\\"b\"\r\n",value=-17.25',
        ),
        ({"value": math.nan, "data_type": "ö, = "}, 'data_type="ö, = "'),
        ({"value": -0.0}, "value=0"),
        ({"value": -0.0}, "value=0"),
        ({"value": math.inf}, None),
        ({}, None),
    ]
    rows = [{"ts": at(0.000001)} | fields for fields, _ in cases]
    expected_lines = sorted(
        f"telemetry {text} 1741045800000001000" for _, text in cases if text
    )
    assert export_line_protocol(spark, tmp_path, rows) == [
        (at(0.000001), line) for line in expected_lines
    ]


def test_numbers_use_shortest_representation_without_exponent(spark, tmp_path):
    rng = Random(6)
    random_doubles = struct.unpack("300d", rng.randbytes(2400))
    numbers = [
        2e23,
        5e-324,
        1e-7,
        1e21,
        0.1 + 0.2,
        *filter(math.isfinite, random_doubles),
    ]
    rows = [{"ts": at(index), "value": number} for index, number in enumerate(numbers)]
    fields = [
        line.split()[1] for _, line in export_line_protocol(spark, tmp_path, rows)
    ]
    assert fields == [
        f"value={Decimal(repr(number)).normalize():f}" for number in numbers
    ]


def test_line_protocol_escapes_tags_and_omits_empty_ones():
    point_df = create_df([{"ts": at(0), "value": 1.0}], "metric_points")
    tagged_df = point_df.withColumns({"site": F.lit("a b,c"), "controller": F.lit("")})
    lines_df = points.to_line_protocol(
        tagged_df, "my plant", tags=["site", "controller"]
    )
    assert to_sorted_tuples(lines_df) == [
        (r"my\ plant,site=a\ b\,c value=1 1741045800000000000",)
    ]


def test_jdbc_export_is_lossless_and_inserts_only_missing_rows(spark, tmp_path):
    rows = [
        make_reading(1, 0.000001, -999999999.999999, "maße ", site=""),
        make_reading(2**62, 1, 0.000001, "it's", route_name="r" * 255),
        make_reading(3, 2, 1, "run"),
    ]
    url = database.get_jdbc_url(spark, str(tmp_path / "database"))
    target_table = database.DatabaseTable(spark, url, "copy")
    readings_df = create_df(rows, "readings")
    target_table.export(create_df(rows[:2], "readings"), batch_rows=1)
    target_table.export(readings_df)
    assert target_table.read(like=readings_df).dtypes == readings_df.dtypes
    assert to_sorted_tuples(target_table.read(like=readings_df)) == to_sorted_tuples(
        readings_df
    )


def test_warehouse_series_ids_are_stable_across_exports(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    initial_rows = [make_reading(1, 0, 2), make_reading(2, 1, -9999)]
    warehouse.export(create_df(initial_rows, "readings"))
    ((series_id,),) = to_sorted_tuples(warehouse.series.read(), "series_id")
    warehouse.export(
        create_df(
            [*initial_rows, make_reading(3, 600, 5), make_reading(4, 0, 1, "a")],
            "readings",
        )
    )

    facts_df = warehouse.hours.read().filter(F.col("series_id") == series_id)
    assert to_sorted_tuples(
        facts_df, "hour_start", "n_readings", "n_valid", "value_sum"
    ) == [
        (at(-3000), 2, 1, 2),
        (at(600), 1, 1, 5),
    ]
    assert warehouse.read().count() == 3
