"""Tests that physical plans use the pushdown, pruning and shuffle patterns needed at scale."""

import re

import pytest

from signalmill.analytics import dashboards
from signalmill.model import SCALED_TOPIC
from signalmill.operators import loading, ordered
from signalmill.plans import data
from signalmill.plans.index import all_queries
from signalmill.sources.long_table import LongTable, filter_after_id
from tests.support import at, create_df, make_reading, to_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_payload_is_parsed_once_after_topic_filter_pushdown(spark, small_data, plan_of):
    validated_df = loading.validate_payloads(
        data.load_messages(spark, small_data, SCALED_TOPIC)
    )
    plan = plan_of(loading.audit_conversions(validated_df))
    assert plan.count("from_json(") == 1 and f"EqualTo(topic,{SCALED_TOPIC})" in plan
    assert not re.search("Python|Arrow", plan)


def test_pivot_scan_is_pruned_to_three_columns(spark, small_data, plan_of):
    plan = plan_of(all_queries()["mean_pivot_1s"](spark, small_data))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<value:decimal(15,6),ts:timestamp,code:string>"
    ]


def test_long_table_scans_prune_old_day_and_batch_partitions(spark, tmp_path, plan_of):
    table = LongTable(spark, str(tmp_path))
    table.import_readings(create_df([make_reading(1, 0, 1)], "readings"))

    recent_plan = plan_of(
        dashboards.get_recent_readings(table.read(), ["p"], now=at(0))
    )
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2025-03-03", recent_plan)
    assert (
        "GreaterThanOrEqual(ts," in recent_plan
        and "TakeOrderedAndProject" in recent_plan
    )
    incremental_plan = plan_of(filter_after_id(table.read(), 7))
    assert re.search(r"PartitionFilters: .*upto_id#\d+L > 7", incremental_plan)


def test_recent_readings_query_skips_old_day_partitions(spark, tmp_path):
    table = LongTable(spark, str(tmp_path))
    table.import_readings(
        create_df([make_reading(1, 0, 1), make_reading(2, 3 * 86_400, 2)], "readings")
    )
    for file in tmp_path.glob("upto_id=*/day=2025-03-03/*.parquet"):
        file.write_text("spoilt for the test, so that reading it would fail")
    assert to_sorted_tuples(
        dashboards.get_recent_readings(table.read(), ["p"]), "value"
    ) == [(2,)]


def test_outage_gaps_partially_aggregates_counts_before_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(all_queries()["outage_gaps"](spark, small_data))
    assert "partial_count(1)" in plan and not re.search(
        r"hashpartitioning\(.*minute", plan
    )


def test_slice_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE_SLICE", 100)
    small_count, large_count = (
        len(ordered.compute_slice_boundaries(spark.range(n), "id"))
        for n in (1000, 5000)
    )
    assert large_count - small_count == 40


def test_global_rank_uses_single_shuffle(spark, plan_of):
    ranked_df = ordered.with_rank(spark.range(100), "id", "rank")
    assert len(re.findall(r"\) Exchange", plan_of(ranked_df))) == 1
