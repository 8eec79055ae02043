"""Generate a small synthetic plant dataset that covers data edge cases.

The data spans several time slices and a day boundary, is skewed so that one signal has a third of
the rows, and contains many gaps exactly equal to a heartbeat interval or silence threshold.
"""

import json
import math
from pathlib import Path
from random import Random

from signalmill.model import RAW_TOPIC, SCALED_TOPIC, SENTINELS
from tests import support
from tests.support import ABSENT, at

CONTROLLERS = ["press_01", "Press_01", "pump_02", "mill_03", "kühl 7.a"]
STANDARD_NAMES = ["p_main", "flow", "power", "vibr", "run", "energy"]
EDGE_CASE_NAMES = ["", "maße", "a.b`c", "${x}'\\", "temperature", "temperature_2"]
SIGNALS = [
    (controller, name) for controller in CONTROLLERS for name in STANDARD_NAMES
] + [("mill_03", name) for name in EDGE_CASE_NAMES]
HIGH_VOLUME_SIGNAL = ("press_01", "p_main")
TIERS = ["100mS", "500mS", "1S", "1M", "1s"]
DURATION_S = 2400

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    1e300,
    -2.5e9,
    1e-12,
]
EDGE_CASE_VALUES = [
    *EDGE_CASE_NUMBERS,
    *(True, False, 7, 10**25, -9996.0, -9999, 0.0000005, 2.6750005, 999999999.9999996),
    *(
        "",
        " \t",
        "12.5",
        " -1_000.5e1 ",
        "NaN",
        "none",
        "-Infinity",
        "1e999",
        "true",
        "0x10",
        "7d",
    ),
    *([], [1], {}, {"value": 1}),
]
EDGE_CASE_FIELDS = [
    *({key: ABSENT} for key in ("value", "tier", "processed", "ts", "browse_name")),
    *(
        {key: None}
        for key in ("controller", "site", "tier", "browse_name", "is_run_status")
    ),
    *({"namespace_index": index} for index in ("2", 2.0, 2.5, 2**31, True)),
    *({"ts": ts} for ts in ("2025-02-30T00:00:00Z", "2025-03-03 23:55:00", 1741046100)),
    {"controller": 7},
    {"is_run_status": 1},
    {"route_name": "r" * 256},
    {"controller": "c" * 49},
    {"site": "𝔰" * 100},
    {"extra": {"tier": [None]}},
]
# These payloads are intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "3",
    '"a"',
    "[{}]",
    "{}",
    '{"value": 1',
    "{} {}",
    "{'a': 1}",
]


def _generate_times(rng: Random, signal: tuple[str, str]) -> list[float]:
    """Return distinct, ascending time offsets in seconds. Every signal ends at `DURATION_S`."""
    steps = (
        [0.25, 0.5, 1, 1, 2.000001]
        if signal == HIGH_VOLUME_SIGNAL
        else [0.5, 5, 10, 10, 20]
    )
    gap_probability = 0.02 if signal == HIGH_VOLUME_SIGNAL else 0.2
    times = [rng.choice([0, 0.05, 30])]
    while times[-1] < DURATION_S:
        is_gap = rng.random() < gap_probability
        step = rng.choice([60, 120, 120, 120.000001, 400] if is_gap else steps)
        times.append(round(times[-1] + step, 6))
    return [*times[:-1], DURATION_S]


def _generate_values(rng: Random, name: str, count: int) -> list[float]:
    values, level = [], 100.0
    for _ in range(count):
        if name == "run":
            level = rng.choice([0.0, 1.0, 2.0]) if rng.random() < 0.3 else level
        elif name == "energy":
            level = rng.random() if rng.random() < 0.05 else level + rng.random()
        elif rng.random() < 0.6:
            level *= rng.uniform(0.96, 1.04)
        values.append(round(level * (50 if rng.random() < 0.01 else 1), 3))
    return values


def _generate_arrivals(
    rng: Random, repeat_share: float = 0
) -> list[tuple[int, float, float, str, str]]:
    """Return (seq, seconds, value, controller, name) in arrival order, with a few late events."""
    events = []
    for signal in SIGNALS:
        times = _generate_times(rng, signal)
        for seconds, value in zip(times, _generate_values(rng, signal[1], len(times))):
            for _ in range(1 + (rng.random() < repeat_share)):
                delay = rng.choice([3, 900]) if rng.random() < 0.04 else 0
                events.append((seconds + delay, seconds, value + (delay > 3), *signal))
    return [
        (index + (10**12 if index > 1000 else 1), *event[1:])
        for index, event in enumerate(sorted(events))
    ]


def _generate_config(rng: Random) -> list[dict]:
    def generate_nodes(controller: str) -> list[dict | None]:
        return [None, support.node("unnamed", browse_name=None)] + [
            support.node(
                name,
                update_interval_ms=rng.choice([None, 7000, 30000, 0]),
                variation_threshold=rng.choice([None, 0.01, 0.2, 0.0]),
                is_run_status=name == "run" or None,
                tier=rng.choice([None, *TIERS]),
                publish_all=name == "vibr",
            )
            for signal_controller, name in SIGNALS
            if signal_controller == controller
        ]

    entries = [(name, generate_nodes(name)) for name in [*CONTROLLERS[:-1], "pump_02"]]
    entries += [("idle_09", [support.node()]), (None, [support.node()]), ("bare", None)]
    return [
        {"entry_no": entry_no, "controller": name, "site": site, "nodes": nodes}
        for entry_no, (name, nodes) in enumerate(entries)
        for site in [rng.choice(["north", "south", None])]
    ]


def _generate_samples(rng: Random) -> list[dict]:
    return [
        support.sample(seq, seconds, polled_value, name, controller=controller)
        for seq, seconds, value, controller, name in _generate_arrivals(
            rng, repeat_share=0.05
        )
        for polled_value in [
            rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.05 else value
        ]
    ]


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for row_id, seconds, value, controller, name in _generate_arrivals(rng):
        if rng.random() < 0.03:
            value = rng.choice(list(SENTINELS.values()))
        fields = {"controller": controller, "tier": TIERS[len(name) % len(TIERS)]}
        if name == "flow" and (700 < seconds < 800 or seconds > 2000):
            fields |= {"site": "south", "tier": "1M", "data_type": "Int32"}
        rows.append(support.make_reading(row_id, seconds, value, name, **fields))
    return rows


def _generate_records(rng: Random, readings: list[dict], count: int) -> list[dict]:
    """Generate message records with a mix of existing, new and duplicate reading keys."""
    records = []
    for reading in rng.choices(rng.sample(readings, count), k=count):
        seconds = (reading["ts"] - support.START).total_seconds() + rng.choice(
            [0, 0.125, 0.125]
        )
        value = (
            rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.4 else rng.uniform(-50, 50)
        )
        fields = {"controller": reading["controller"], "tier": reading["tier"]}
        record = support.make_record(seconds, value, reading["browse_name"], **fields)
        if rng.random() < 0.15:
            record |= rng.choice(EDGE_CASE_FIELDS)
        records.append(
            {key: field for key, field in record.items() if field is not ABSENT}
        )
    return sorted(records, key=lambda record: str(record.get("ts")))


def _generate_messages(rng: Random, readings: list[dict]) -> list[dict]:
    records = _generate_records(rng, readings, 1200)
    return [
        support.make_message(
            seq * 1000,
            rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.05 else record,
            rng.choice([RAW_TOPIC, SCALED_TOPIC] * 10 + ["Plant/raw"]),
            received=seq * DURATION_S / len(records) + rng.choice([0, 0, 0, 300, -600]),
        )
        for seq, record in enumerate(records)
    ]


def _generate_backup_files(rng: Random, readings: list[dict]) -> list[dict]:
    records = _generate_records(rng, readings, 150)
    bodies = {
        f"backup_{n}.json": json.dumps(records[6 * n : 6 * n + 9]) for n in range(24)
    }
    bodies |= {
        "backup_empty.json": "[]",
        "backup_cut.json": json.dumps(records)[:-30],
        "backup_object.json": json.dumps(support.make_record()),
        "backup_mixed.json": json.dumps([support.make_record(1), 5]),
        "Backup_other.json": json.dumps([support.make_record(2)]),
    }
    return [{"file_name": name, "body": body} for name, body in bodies.items()]


def _generate_catalog(rng: Random, readings: list[dict]) -> list[dict]:
    rows_by_code = {
        row["code"]: row for row in reversed(readings) if row["browse_name"] != "energy"
    }
    rows_by_code["gone_1_OLD"] = support.make_reading(
        0, 0, 0, "old", controller="gone_1"
    )
    return [
        row
        | {"data_type": rng.choice(["Float", "Float", None]), "frequency": row["tier"]}
        for row in rows_by_code.values()
    ]


def _generate_wide_rows(rng: Random, table_name: str, seconds: list[int]) -> list[dict]:
    columns = support.create_arrow_table([], table_name).column_names[1:]
    return [
        {"ts": at(second)}
        | {column: rng.choice([None, None, second / 8]) for column in columns}
        for second in seconds
    ]


def _generate_metric_points(rng: Random) -> list[dict]:
    return [
        {
            "ts": at(rng.choice([0, -1, -2591999, -2592000, -2592001, -3000000])),
            "namespace_index": rng.choice([2.0, None]),
            "value": rng.choice([*EDGE_CASE_NUMBERS, 0.1]),
            "route_name": rng.choice([None, "a\nb", 'say "x"']),
            "browse_name": rng.choice([None, *EDGE_CASE_NAMES]),
        }
        for _ in range(200)
    ]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write the dataset to `folder`, with rows shuffled within and across files."""
    rng = Random(seed)
    readings = _generate_readings(rng)
    rules = [
        ("flow", "Int32", 0.5),
        ("p_main", None, 2.0),
        ("p_main", "Float", 3.0),
        (None, "Float", 2.0),
        ("vibr", "String", 2.0),
        ("power", "Float", 0.0),
        ("run", "Int32", None),
        ("absent", None, None),
    ]
    tables = {
        "controller_config": _generate_config(rng),
        "transform_rules": [
            support.make_rule(order, *rule) for order, rule in enumerate(rules)
        ],
        "poll_samples": _generate_samples(rng),
        "broker_messages": _generate_messages(rng, readings),
        "readings": readings,
        "spool_files": _generate_backup_files(rng, readings),
        "signal_catalog": _generate_catalog(rng, readings),
        "wide_1s": _generate_wide_rows(rng, "wide_1s", [-200000, *range(-40, 31)]),
        "wide_1s_staged": _generate_wide_rows(
            rng, "wide_1s_staged", [-90000, *range(0, 700, 10)]
        ),
        "metric_points": _generate_metric_points(rng),
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    for name in ("poll_samples", "broker_messages", "readings"):
        rows = shuffled.pop(name)
        for half in (rows[::2], rows[1::2]):
            support.append_parquet_file(folder / f"{name}.parquet", half, name)
    return support.write_data_folder(folder, **shuffled)
