"""Building small tables, running DuckDB on them, and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from signalmill import model

# Ten minutes before midnight, so that short histories cross a time slice and a day.
START = datetime(2025, 3, 3, 23, 50, tzinfo=UTC)
ABSENT = object()

TABLE_SCHEMAS = {
    "controller_config": model.CONFIG_SCHEMA,
    "transform_rules": model.RULE_SCHEMA,
    "poll_samples": model.SAMPLE_SCHEMA,
    "broker_messages": model.MESSAGE_LOG_SCHEMA,
    "readings": model.READING_SCHEMA,
    "spool_files": "file_name string, body string",
    "signal_catalog": model.CATALOG_SCHEMA,
    "wide_1s": (
        "ts timestamp, press_01_flow double, press_01_p_main double, press_01_run double, "
        "press_01_t_tank double, pump_02_p_main double, pump_02_power double"
    ),
    "wide_1s_staged": (
        "ts timestamp, press_01_p_main double, press_01_flow double, pump_02_power double, "
        "press_01_run double, pump_02_p_main double, pump_02_flow double, mill_03_vibr double"
    ),
    "metric_points": (
        "ts timestamp, namespace_index double, value double, route_name string, "
        "browse_name string, data_type string"
    ),
    "operator_feedback": (
        "feedback_id bigint, controller string, window_start timestamp, is_fault boolean, "
        "noted_at timestamp"
    ),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_timestamp(seconds: float) -> str:
    return at(seconds).isoformat().replace("+00:00", "Z")


def sample(
    seq: int, seconds: float, value: float | None, name: str = "p", **fields
) -> dict:
    signal = {"controller": "plc", "namespace_index": 2, "route_name": f"cell/{name}"}
    return {"seq": seq, **signal, "ts": at(seconds), "value": value} | fields


def node(name: str = "p", **fields) -> dict:
    return {"route_name": f"cell/{name}", "browse_name": name} | fields


def make_config(*nodes: dict) -> list[dict]:
    return [{"entry_no": 1, "controller": "plc", "site": "north", "nodes": list(nodes)}]


def make_rule(
    order: int, name: str | None, data_type: str | None, factor: float | None
) -> dict:
    return {
        "rule_order": order,
        "browse_name": name,
        "data_type": data_type,
        "factor": factor,
    }


def make_reading(
    row_id: int, seconds: float, value: float, name: str = "p", **fields
) -> dict:
    controller = fields.get("controller", "plc")
    return {
        "id": row_id,
        "namespace_index": 2,
        "route_name": f"cell/{name}",
        "browse_name": name,
        "value": Decimal(f"{value:.6f}"),
        "data_type": "Float",
        "ts": at(seconds),
        "code": f"{controller}_{name[:6].upper()}",
        "controller": controller,
        "site": "north",
        "is_run_status": name == "run",
        "tier": "1S",
    } | fields


def make_record(
    seconds: float = 0, value: object = 1.5, name: str = "p", **fields
) -> dict:
    """The fields of a message. Pass `ABSENT` to leave a key out."""
    complete = {
        "controller": "plc",
        "site": "north",
        "namespace_index": 2,
        "route_name": f"cell/{name}",
        "browse_name": name,
        "value": value,
        "data_type": "Float",
        "processed": True,
        "ts": format_timestamp(seconds),
        "is_run_status": False,
        "tier": "1S",
    } | fields
    return {key: field for key, field in complete.items() if field is not ABSENT}


def make_message(
    seq: int,
    body: dict | str | None,
    topic: str = model.SCALED_TOPIC,
    received: float = 0,
) -> dict:
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {"seq": seq, "received_at": at(received), "payload": payload, "topic": topic}


def create_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """`schema` is a table's name or a list of columns."""
    fields = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(fields))


def _get_test_session() -> SparkSession:
    """The session of the fixtures. The active one may be a side session of an earlier test."""
    return SparkSession.builder.getOrCreate()


def create_df(rows: Iterable[Mapping], schema: str) -> DataFrame:
    return _get_test_session().createDataFrame(create_arrow_table(rows, schema))


def append_parquet_file(folder: Path, rows: Iterable[Mapping], schema: str) -> str:
    """Add a Parquet file to a folder, as a producer would, and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), folder / "_incoming")
    (folder / "_incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")
    return str(folder)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """A data folder with these rows. The other tables are empty, unless they are there."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        if not (path := folder / f"{name}.parquet").is_dir():
            pq.write_table(create_arrow_table(tables.get(name, []), name), path)
    return str(folder)


def run_once(service: Callable[..., StreamingQuery], **options: object) -> None:
    """Start a service, let it handle the input that is there, and stop it."""
    options = {
        name: str(it) if isinstance(it, Path) else it for name, it in options.items()
    }
    service(_get_test_session(), once=True, **options).awaitTermination()


@contextmanager
def crashing(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Expect the block to fail because a method does, from its call number `after` + 1 on."""
    original, calls = getattr(owner, method), count()

    def crash(*arguments: object, **options: object) -> object:
        if next(calls) >= after:
            raise RuntimeError("simulated crash")
        return original(*arguments, **options)

    with patch.object(owner, method, crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Exact values decide first, so that rounding noise in doubles does not reorder rows."""
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return [(type(value).__name__, value) for _, value in exact], [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def to_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows in a fixed order, with times in UTC."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    elif columns:
        rows = rows.select(columns)
    in_utc = pa.timestamp("us", "UTC")
    values = [
        (
            column.cast(in_utc) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in rows.columns
    ]
    return sorted(zip(*values), key=_sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(found: list[tuple], expected: Iterable[tuple]) -> None:
    expected = sorted(expected, key=_sort_key)
    for row, wanted in zip(found, expected):
        is_same = len(row) == len(wanted) and all(map(_values_match, row, wanted))
        assert is_same, f"{row} is not {wanted} ({len(found)} rows for {len(expected)})"
    assert len(found) == len(expected), f"{len(found)} rows for {len(expected)}"


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Compare whole results. Only generated ids may be missing from the expected one."""
    generated = {"id", "series_id"} - set(expected.column_names)
    assert [
        name for name in found.column_names if name not in generated
    ] == expected.column_names
    assert_same_rows(
        to_sorted_tuples(found, *expected.column_names), to_sorted_tuples(expected)
    )
