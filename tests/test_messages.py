"""Tests for decoding, validation, scaling and sanitization. Malformed payloads are synthetic."""

import json
import math
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from signalmill.functions.values import is_invalid_value
from signalmill.model import MESSAGE_FIELDS, RAW_TOPIC, REJECTED_TOPIC, SCALED_TOPIC
from signalmill.operators import loading, scaling
from signalmill.operators import messages as wire
from tests.support import (
    ABSENT,
    assert_same_rows,
    at,
    create_df,
    make_message,
    make_record,
    make_rule,
    to_sorted_tuples,
)

NAN, INF = math.nan, math.inf


def create_messages_df(payloads, topic=SCALED_TOPIC):
    return create_df(
        [make_message(seq, payload, topic) for seq, payload in enumerate(payloads)],
        "broker_messages",
    )


def with_value(json_text, name="p"):
    return json.dumps(make_record(value="?", name=name)).replace('"?"', json_text)


def assert_cases(df, columns, expected):
    expected_rows = [(seq, *values) for seq, values in enumerate(expected)]
    assert_same_rows(to_sorted_tuples(df, "seq", *columns), expected_rows)


def test_decoding_requires_single_complete_strict_json_value():
    payload = json.dumps(make_record())
    verdicts = {
        payload: "ok",
        f" \n{payload}\t": "ok",
        with_value("NaN"): "ok",
        with_value('{"a":1,"a":2}'): "ok",
        with_value("-Infinity"): "ok",
        with_value('"+Infinity INF"'): "ok",
        payload.replace('"site"', '"\\u0073ite"'): "ok",
        payload.replace('"site"', '"Site"'): "missing_keys",
        "{}": "missing_keys",
        **dict.fromkeys(
            ["null", "3", "NaN", '"text"', "[]", f"[{payload}]"], "not_object"
        ),
        **dict.fromkeys(
            [None, "", " ", payload[:-1], payload + "x", payload * 2], "undecodable"
        ),
        **dict.fromkeys(
            [f"{payload},{payload}", payload.replace('"', "'"), "[1,]"], "undecodable"
        ),
        **{
            with_value(literal): "undecodable"
            for literal in ("01", "+1", "1.", "nan", "+INF", '"\n"')
        },
    }
    assert_cases(
        wire.validate(create_messages_df(verdicts)), ["verdict"], zip(verdicts.values())
    )


def test_tier_is_required_before_scaling_but_not_before_loading():
    payloads = [
        make_record(tier=ABSENT),
        make_record(value=ABSENT, site=ABSENT),
        make_record(site=None),
    ]
    missing = [("site,value",), (None,)]
    assert_cases(
        wire.validate(create_messages_df(payloads, RAW_TOPIC)),
        ["missing"],
        [("tier",), *missing],
    )
    assert_cases(
        wire.validate(create_messages_df(payloads)), ["missing"], [(None,), *missing]
    )


def test_type_mismatch_nulls_only_the_affected_field():
    invalid_fields = [
        *({"namespace_index": index} for index in ("2", 2.0, 2**31, True)),
        *({"controller": name} for name in (7, True, ["plc"], None)),
        *({"is_run_status": flag} for flag in (0, "false")),
        *(
            {"ts": f"2025-03-03T{time}"}
            for time in ("24:00:00Z", "23:50:00", "23:50:00.1234567Z")
        ),
        *(
            {"ts": ts}
            for ts in ("2025-02-29T00:00:00Z", "2025-03-03T23:50:00Z\n", 1741045800)
        ),
    ]
    defaults = {
        "namespace_index": 2,
        "controller": "plc",
        "is_run_status": False,
        "ts": at(0),
    }
    decoded_df = wire.decode(
        create_messages_df(make_record(**fields) for fields in invalid_fields)
    )
    assert_cases(
        decoded_df,
        defaults,
        [(defaults | dict.fromkeys(fields)).values() for fields in invalid_fields],
    )


def test_sanitize_handles_all_value_types():
    cases = {
        "true": (1.0, "ok", False),
        "false": (0.0, "ok", False),
        "7": (7.0, "ok", False),
        '[{"a":1,"a":2}]': (-9993.0, "invalid_type", False),
        "1.23456789": (1.234568, "ok", False),
        "-9999": (-9999.0, "ok", False),
        "1e300": (1e300, "ok", False),
        "0." + "3" * 1200: (0.333333, "ok", False),
        "25" + "0" * 1200 + "e-1201": (2.5, "ok", False),
        "9" * 1200: (-9998.0, "inf", False),
        "-" + "9" * 40_000: (-9997.0, "-inf", False),
        '" 1e3 "': (1000.0, "ok", False),
        '"1_000"': (1000.0, "ok", False),
        '"\\t2\\n"': (2.0, "ok", False),
        "null": (-9999.0, "none", True),
        **dict.fromkeys(["Infinity", '"inf"', '"1e999"'], (-9998.0, "inf", False)),
        **dict.fromkeys(["-Infinity", '"-iNf"'], (-9997.0, "-inf", False)),
        **dict.fromkeys(["NaN", '"nAn"'], (-9996.0, "nan", True)),
        **dict.fromkeys(['"-nan"', '" nan"'], (-9996.0, "nan", False)),
        '""': (-9995.0, "empty_string", True),
        '" \\u00a0"': (-9995.0, "empty_string", False),
        '"None"': (-9994.0, "invalid_string", True),
        **{
            json.dumps(text): (-9994.0, "invalid_string", False)
            for text in ("true", "1,5", "1d", "0x1p3", "[1]", "1__0", "_1", ".", "1e")
        },
        **dict.fromkeys(["[1]", "[]", '{"a": 1}'], (-9993.0, "invalid_type", False)),
    }
    sanitized_df = loading.sanitize(
        wire.decode(create_messages_df(map(with_value, cases)), ["value"])
    )
    flagged_df = sanitized_df.withColumn("is_invalid", is_invalid_value())
    assert_cases(flagged_df, ["value", "quality", "is_invalid"], cases.values())


def test_rounding_to_six_decimals_uses_exact_binary_value():
    rng = Random(0)
    literals = [
        f"{rng.randint(-(10**digits), 10**digits)}.{rng.randrange(10**6):06d}5"
        for digits in range(10)
        for _ in range(200)
    ] + ["0.0078125", "0.0234375"]
    sanitized_df = loading.sanitize(
        wire.decode(create_messages_df(map(with_value, literals)), ["value"])
    )
    assert to_sorted_tuples(sanitized_df, "seq", "value") == list(
        enumerate(round(float(s), 6) for s in literals)
    )


def test_scaling_applies_first_rule_matching_name():
    rules = [
        make_rule(7, "double", "Float", 3.0),
        make_rule(1, "double", "Float", 2.0),
        make_rule(2, "plain", None, None),
        make_rule(3, "whole", "Int32", 0.5),
        make_rule(4, "text", "String", 2.0),
        make_rule(5, "text", "Float", 2.0),
    ]
    cases = [
        ("Double", 4, 4),
        ("double", 1, 2.0),
        ("double", " 1.5", 3.0),
        ("double", "abc", "abc"),
        ("double", "-inf", -INF),
        ("plain", True, 1.0),
        ("whole", -3.7, -1.5),
        ("whole", NAN, NAN),
        ("whole", "nan", "nan"),
        ("text", 4, 4),
        ("other", None, None),
        ("other", [1], [1]),
    ]
    rejected_cases = [("double", None), ("double", {}), ("whole", INF)]
    payloads = [
        make_record(0, value, name, extra=1, processed=ABSENT)
        for name, value, _ in cases
    ]
    payloads += [make_record(0, value, name) for name, value in rejected_cases] + [
        make_record(tier=ABSENT),
        "[]",
    ]
    scaled_df = scaling.scale_payloads(
        create_messages_df(payloads, RAW_TOPIC), create_df(rules, "transform_rules")
    )
    rows = to_sorted_tuples(scaled_df, "seq", "topic", "payload", "reason")

    for (name, _, value), (_, topic, payload, _) in zip(cases, rows):
        assert topic == SCALED_TOPIC
        assert json.dumps(json.loads(payload)) == json.dumps(
            make_record(0, value, name)
        )
    reasons = ["unscalable_value"] * 2 + [
        "infinite_integer",
        "missing_key",
        "malformed",
    ]
    assert [row[1::2] for row in rows[len(cases) :]] == [
        (REJECTED_TOPIC, reason) for reason in reasons
    ]


def test_invalid_fields_still_decode_to_null_after_scaling():
    payload = make_record(namespace_index=2.0, controller=NAN)
    scaled_df = scaling.scale_payloads(
        create_messages_df([payload], RAW_TOPIC), create_df([], "transform_rules")
    )
    assert to_sorted_tuples(
        wire.decode(scaled_df), "namespace_index", "controller"
    ) == [(None, None)]


def test_encode_decode_round_trip_is_lossless_with_custom_key_names():
    values = [0.1, 1e-300, 2.0, NAN, -INF, True, False, None, 'a "b"\n', "NaN"]
    payloads = [
        make_record(0.000001 * i, value, "ma\\ße") for i, value in enumerate(values)
    ]
    decoded_df = wire.decode(create_messages_df(payloads)).select(
        "seq", *wire.DECODED_COLUMNS
    )
    key_mapping = {"value": "Reading", "ts": "When.UTC"}
    encoded_df = decoded_df.select("seq", wire.encode(key_mapping).alias("payload"))

    round_trip_df = wire.read_fields(wire.parse_payloads(encoded_df, key_mapping))
    assert_same_rows(
        to_sorted_tuples(round_trip_df, *decoded_df.columns),
        to_sorted_tuples(decoded_df),
    )
    expected_keys = {key_mapping.get(key, key) for key in MESSAGE_FIELDS}
    assert all(
        set(json.loads(payload)) == expected_keys
        for _, payload in to_sorted_tuples(encoded_df)
    )


def test_code_combines_controller_and_name_prefix():
    codes = {
        "t_in": "plc_T_IN",
        "pressureA": "plc_PRESSU",
        "": "plc_UNK",
        "größe": "plc_GRÖSSE",
    }
    validated_df = loading.validate_payloads(
        create_messages_df(make_record(name=name) for name in codes)
    )
    assert_cases(validated_df, ["code"], zip(codes.values()))


def test_validation_reports_first_constraint_violation():
    cases = [
        (make_record(site="𝔰" * 100, processed=ABSENT), (None, None)),
        ("[]", ("malformed", None)),
        (make_record(value=ABSENT, site=ABSENT, controller=1), ("missing_key", "site")),
        (make_record(tier=ABSENT), ("unreadable", "tier")),
        (
            make_record(ts=None, data_type=None, site="s" * 101),
            ("unreadable", "data_type"),
        ),
        (make_record(controller="c" * 49, value=1e9), ("too_long", "code")),
        (make_record(value=999999999.9999996), ("out_of_range", None)),
    ]
    validated_df = loading.validate_payloads(
        create_messages_df(payload for payload, _ in cases)
    )
    assert_cases(
        validated_df, ["reason", "field_name"], [expected for _, expected in cases]
    )
    assert to_sorted_tuples(loading.filter_valid(validated_df), "value") == [
        (Decimal("1.5"),)
    ]


def test_backlog_is_batched_by_size_within_flush_interval():
    messages = [
        make_message(seq**3, make_record(seq), received=0 if seq < 25 else 120)
        for seq in range(27)
    ]
    messages_df = create_df(
        [*messages, make_message(2, "{}")], "broker_messages"
    ).orderBy(F.rand(1))
    summary_df = loading.summarize_flush_batches(messages_df, batch_rows=10)
    assert to_sorted_tuples(
        summary_df, "window_start", "batch_no", "n_records", "first_seq", "flushed_by"
    ) == [
        (at(0), 1, 10, 0, "size"),
        (at(0), 2, 10, 10**3, "size"),
        (at(0), 3, 5, 20**3, "time"),
        (at(120), 1, 2, 25**3, "time"),
    ]
