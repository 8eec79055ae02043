"""Tests that an incremental refresh matches a full refresh and avoids unnecessary work."""

import pytest
from pyspark.sql import functions as F

from signalmill import filesystem
from signalmill.functions.time import bucket, legacy_bucket
from signalmill.jobs import refresh
from signalmill.model import RESOLUTIONS
from signalmill.operators.pivot import Selection
from signalmill.plans.wide import queries
from signalmill.sources.tables import Journal
from signalmill.sources.wide_table import WideTable
from tests.support import (
    at,
    crashing,
    list_data_files,
    append_parquet_file,
    create_df,
    make_reading,
    to_sorted_tuples,
    write_data_folder,
)

DAY_S = 86_400


def make_selection(*codes):
    return Selection(codes, dict.fromkeys(codes, "double"))


def test_bucket_floors_timestamps_and_legacy_bucket_double_counts_seconds():
    timestamps_df = create_df(
        [{"ts": at(second)} for second in (28.53, 45.25, 75.25)], "ts timestamp"
    )
    bucket_columns = [bucket("ts", width) for width in RESOLUTIONS.values()]
    actual = to_sorted_tuples(
        timestamps_df.select(*bucket_columns, legacy_bucket("ts", RESOLUTIONS["100mS"]))
    )
    expected = [
        (28.5, 28.5, 28, 0, 56.5),
        (45.2, 45, 45, 0, 90.2),
        (75.2, 75, 75, 60, 90.2),
    ]
    assert actual == [tuple(map(at, seconds)) for seconds in expected]


def test_late_readings_and_new_codes_update_only_affected_buckets(spark, tmp_path):
    table = WideTable(spark, str(tmp_path))
    readings = []

    def append_and_refresh(*rows, codes=("plc_B",)):
        for row in rows:
            readings.append(make_reading(len(readings), *row))
        refresh.refresh_wide(
            table, create_df(readings, "readings"), "1S", make_selection(*codes)
        )
        return to_sorted_tuples(table.read())[1:]

    initial_rows = (
        (-DAY_S, 9, "b"),
        (0.2, 1, "b"),
        (1.0, 10, "b"),
        (1.4, 20, "b"),
        (2.1, 5, "a"),
    )
    assert append_and_refresh(*initial_rows) == [(at(0), 1), (at(1), 15), (at(2), None)]
    assert append_and_refresh((1.8, 60, "b"), (0.7, 3, "b")) == [
        (at(0), 2),
        (at(1), 30),
        (at(2), None),
    ]
    all_codes = ("plc_A", "plc_B")
    assert append_and_refresh(codes=all_codes) == [
        (at(0), None, 2),
        (at(1), None, 30),
        (at(2), 5, None),
    ]

    files = list_data_files(tmp_path)
    append_and_refresh(codes=all_codes)
    assert list_data_files(tmp_path) == files


@pytest.mark.parametrize("step", range(3))
def test_new_reading_rewrites_one_15_minute_partition_despite_crash(
    spark, tmp_path, step
):
    table = WideTable(spark, str(tmp_path))
    readings = [make_reading(n, -900 * n, n) for n in range(6)]
    refresh.refresh_wide(
        table, create_df(readings, "readings"), "1S", make_selection("plc_P")
    )
    initial_files = list_data_files(tmp_path)
    readings_df = create_df([*readings, make_reading(6, 1, 6)], "readings")
    with crashing(filesystem, "publish", after=step):
        refresh.refresh_wide(table, readings_df, "1S", make_selection("plc_P"))
    assert table.read().count() in (6, 7)

    refresh.refresh_wide(table, readings_df, "1S", make_selection("plc_P"))
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        readings_df.selectExpr("ts", "double(value)")
    )
    rewritten_df = spark.read.parquet(
        *map(str, list_data_files(tmp_path) - initial_files)
    )
    assert set(to_sorted_tuples(rewritten_df, "ts")) == {(at(0),), (at(1),)}


def test_empty_selection_writes_nothing(spark, tmp_path):
    table = WideTable(spark, str(tmp_path / "wide"))
    refresh.refresh_wide(
        table, create_df([make_reading(1, 0, 1)], "readings"), "1S", make_selection()
    )
    assert not (tmp_path / "wide").exists() and table.cells().isEmpty()


def test_late_reading_does_not_overwrite_newer_catalog_entry(spark, tmp_path):
    catalog = refresh.CatalogTable(spark, str(tmp_path))
    catalog.import_signals(create_df([make_reading(0, 0, 0, "gone")], "signal_catalog"))
    readings = [
        make_reading(1, 50, 1, tier="1M"),
        make_reading(2, 10, 1, "old", tier="slow"),
    ]
    catalog.refresh(create_df(readings, "readings"))
    catalog.refresh(
        create_df([*readings, make_reading(3, 20, 1, tier="100mS")], "readings")
    )
    assert to_sorted_tuples(
        catalog.read(), "code", "tier", "frequency", "outcome", "n_variants"
    ) == [
        ("plc_GONE", "1S", None, "retained", 0),
        ("plc_OLD", "slow", None, "unchanged", 1),
        ("plc_P", "1M", "1M", "unchanged", 2),
    ]


def test_column_names_collide_only_when_ambiguous_to_spark(spark, tmp_path):
    table = WideTable(spark, str(tmp_path))
    column_names = ["strasse_p", "straße_p", "ıd", "id"]
    table.merge(
        spark.sql("SELECT timestamp_seconds(0), 1d, 2d, 3d, 4d").toDF(
            "ts", *column_names
        )
    )
    assert table.read().columns == ["ts", "id", "strasse_p", "straße_p", "ıd_"]
    assert dict(to_sorted_tuples(table.cells(), "code", "value")) == dict(
        zip(column_names, [1, 2, 3, 4])
    )


def test_selection_supports_large_catalog(spark):
    catalog_df = spark.range(10_001).selectExpr(
        "string(id) code", "'1S' tier", "'Float' data_type"
    )
    assert len(Selection.from_catalog(catalog_df, "1S").codes) == 10_001


def test_refresh_all_recovers_from_crash_between_tables(spark, tmp_path):
    catalog = refresh.CatalogTable(spark, str(tmp_path / "catalog"))
    root = str(tmp_path / "wide")
    readings = [
        make_reading(1, 0.1, 1),
        make_reading(2, 30, 7, "slow", tier="1M", data_type="Int32"),
    ]
    refresh.refresh_all(create_df(readings, "readings"), catalog, root, ["1S", "1M"])

    readings_df = create_df(
        [*readings, make_reading(3, 0.9, 2), make_reading(4, 1, 6)], "readings"
    )
    with crashing(Journal, "write", after=2):
        refresh.refresh_all(readings_df, catalog, root, ["1S", "1M"])
    tables = refresh.refresh_all(readings_df, catalog, root, ["1S", "1M"])
    assert to_sorted_tuples(tables["1S"].read()) == [
        (at(0), 1.5),
        (at(1), 6.0),
        (at(30), None),
    ]
    assert to_sorted_tuples(tables["1M"].read()) == [(at(0), 3.0, "7.0")]


def test_valid_only_excludes_sentinels_from_means(spark, tmp_path):
    catalog = refresh.CatalogTable(spark, str(tmp_path / "catalog"))
    root = str(tmp_path / "wide")
    readings_df = create_df(
        [make_reading(1, 0, 4), make_reading(2, 1, -9999)], "readings"
    )
    tables = refresh.refresh_all(readings_df, catalog, root, ["1M"], valid_only=True)
    assert to_sorted_tuples(tables["1M"].read()) == [(at(0), 4.0)]


def test_unknown_resolution_raises_before_any_write(spark, tmp_path):
    catalog = refresh.CatalogTable(spark, str(tmp_path / "catalog"))
    with pytest.raises(ValueError, match="unknown resolution"):
        refresh.refresh_all(
            create_df([make_reading(1, 0, 1)], "readings"),
            catalog,
            str(tmp_path),
            ["1s"],
        )
    assert not list(tmp_path.iterdir())


def test_mean_pivot_has_one_column_per_routed_code_and_one_row_per_bucket(
    spark, tmp_path
):
    readings = [
        make_reading(1, 0.1, 1),
        make_reading(2, 0.999999, -9999),
        make_reading(3, 0.5, 5, controller="PLC"),
        make_reading(4, 1, 4, "a.b", tier="100mS"),
        make_reading(5, 7, 8, "slow", tier="1M"),
    ]
    data_dir = write_data_folder(
        tmp_path, readings=readings, signal_catalog=readings[1:]
    )
    wide_df = queries.mean_pivot_1s(spark, data_dir)
    assert wide_df.columns == ["ts", "plc_a_b", "plc_p"]
    assert wide_df.schema["plc_a_b"].metadata["comment"] == "plc_a.b"
    assert to_sorted_tuples(wide_df) == [
        (at(0), None, -3331.0),
        (at(1), 4.0, None),
        (at(7), None, None),
    ]


def test_max_pivot_view_includes_readings_appended_after_creation(spark, tmp_path):
    def append_reading(row_id, value):
        row = make_reading(row_id, row_id / 10, value, "flow", controller="press_01")
        append_parquet_file(tmp_path / "readings.parquet", [row], "readings")

    append_reading(1, 3)
    queries.max_pivot_view_500ms(spark, str(tmp_path))
    append_reading(2, 4)
    assert spark.table("peaks_500ms").agg(F.max("press_01_flow")).first()[0] == 4
