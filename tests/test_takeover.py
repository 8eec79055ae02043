"""Test the migration of a plant's existing files. The plant and its field names are fictional."""

import json

import pytest

from signalmill.jobs import takeover
from signalmill.jobs.backups import open_ledger
from signalmill.sources import plant_lists
from signalmill.sources.long_table import LongTable
from signalmill.sources.named_tables import create_database
from signalmill.sources.points_table import PointsTable
from signalmill.sources.quarantine import Quarantine
from signalmill.streaming.monitors import open_last_messages
from tests.support import (
    ABSENT,
    append_parquet_file,
    make_message,
    make_record,
    to_sorted_tuples,
)

CONTROLLERS_YAML = """
plant:
  devices:  # a comment
    - name: plc
      controller: not this
      variables:
        - {path: cell/p, label: p, unit: bar, status: false, status: true}
        - {path: cell/p, label: other}
        - {label: p}
        -
    - {name: idle, variables: []}
"""
RULES_YAML = "scaling: [{label: q}, {label: p, gain: 2}, {label: p, gain: 3}]"
FIELD_NAMES = {
    "controller": "name",
    "nodes": "variables",
    "route_name": "path",
    "browse_name": "label",
    "is_run_status": "status",
    "factor": "gain",
}


@pytest.fixture
def imported(spark, tmp_path):
    (tmp_path / "plant.yaml").write_text(CONTROLLERS_YAML)
    (tmp_path / "rules.yaml").write_text(RULES_YAML)
    defaults = {
        "config": str(tmp_path / "plant.yaml"),
        "rules": str(tmp_path / "rules.yaml"),
        "output": str(tmp_path / "lists"),
        "config_path": ["plant", "devices"],
        "rules_path": ["scaling"],
        "field_names": FIELD_NAMES,
    }
    return lambda **overrides: takeover.import_plant_lists(
        spark, **defaults | overrides
    )


def test_imports_nested_lists_as_service_config_tables(spark, tmp_path, imported):
    columns = (
        "node_pos",
        "controller",
        "is_run_status",
        "state",
        "rule_pos",
        "rule_type",
        "factor",
    )
    assert to_sorted_tuples(imported(), *columns) == [
        (1, "plc", True, "active", 2, "Float", 2.0),
        (2, "plc", False, "shadowed", None, None, None),
        (3, "plc", False, "incomplete", 2, "Float", 2.0),
        (4, "plc", False, "incomplete", None, None, None),
    ]
    settings_df = plant_lists.read_settings(spark, str(tmp_path / "lists/controllers"))
    assert to_sorted_tuples(settings_df, "route_name", "site", "tier") == [
        ("cell/p", "Unknown", "1M")
    ]


def test_rejects_controller_file_with_invalid_structure(spark, tmp_path, imported):
    with pytest.raises(ValueError, match="no list at its top"):
        plant_lists.read_settings(spark, str(tmp_path / "plant.yaml"))
    with pytest.raises(ValueError, match="no list at plant > machines"):
        imported(config_path=["plant", "machines"])
    with pytest.raises(ValueError, match="no signal"):
        imported(field_names=None)


def test_rule_file_with_invalid_structure_is_logged_and_treated_as_empty(
    imported, caplog
):
    assert set(to_sorted_tuples(imported(rules_path=[]), "rule_pos")) == {(None,)}
    assert "cannot read the rules" in caplog.text


def test_feed_and_backup_migration_is_idempotent(spark, tmp_path):
    def make_external_record(offset_s, value):
        return make_record(offset_s, ABSENT, Reading=value)

    names = (
        "source backups table lines monitor quarantine spool ledger checkpoint".split()
    )
    paths = {name: str(tmp_path / name) for name in names}
    points_table = f"{create_database(spark, str(tmp_path / 'database'))}.points"
    messages = [
        make_message(1, make_external_record(0, 1)),
        make_message(2, make_record(1, 2)),
    ]
    append_parquet_file(tmp_path / "source", messages, "broker_messages")
    (tmp_path / "backups").mkdir()
    (tmp_path / "backups/backup_a.json").write_text(
        json.dumps([make_external_record(0, 3), make_external_record(2, 4)])
    )
    (tmp_path / "backups/backup_b.json").write_text(json.dumps([make_record(3, 5)]))
    for _ in range(2):
        key_mapping = {"value": "Reading"}
        takeover.take_over_feed(
            spark, points_table=points_table, wire_keys=key_mapping, **paths
        )

    assert to_sorted_tuples(LongTable(spark, paths["table"]).read(), "value") == [
        (1,),
        (4,),
    ]
    quarantined_df = Quarantine(spark, paths["quarantine"]).read()
    assert to_sorted_tuples(quarantined_df, "seq", "reason") == [(2, "missing_key")]
    states = set(
        to_sorted_tuples(
            open_ledger(spark, paths["ledger"]).read(), "file_name", "state"
        )
    )
    assert states == {("backup_a.json", "retired"), ("backup_b.json", "kept")}
    assert to_sorted_tuples(
        PointsTable(spark, points_table).read(), "seq", "value"
    ) == [(1, 1.0), (2, None)]
    assert to_sorted_tuples(
        open_last_messages(spark, paths["monitor"]).read(), "seq"
    ) == [(1,)]
