"""Definitions shared by all jobs: keys, tiers, error codes, limits and schemas."""

from collections.abc import Mapping

# Maps internal key or field names to those of an external feed or file. Unmapped names are unchanged.
NameMapping = Mapping[str, str] | None

# All durations are integer microseconds, so that time arithmetic is exact.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A signal is one variable of one controller. A series is a signal at one site.
SIGNAL_KEY = ["controller", "namespace_index", "route_name"]
SERIES_KEY = ["controller", "site", "namespace_index", "route_name"]
READING_KEY = [*SERIES_KEY, "ts"]

# A signal's first samples are always published, and afterwards at least one per heartbeat.
# A gap of more than two heartbeats therefore means that the signal was not being polled.
WARMUP_SAMPLES = 10
HEARTBEAT = 60 * SECOND
MAX_GAP = 2 * HEARTBEAT

# The loader flushes after this many messages or this many seconds.
FLUSH_ROWS = 10_000
FLUSH_SECONDS = 120
# For this long after startup, it flushes whatever has arrived, so a new plant appears immediately.
FAST_START_SECONDS = 10

RAW_TOPIC = "plant/raw"
SCALED_TOPIC = "plant/scaled"
REJECTED_TOPIC = "plant/rejected"

# The bucket width of each tier's wide table, from finest to coarsest.
RESOLUTIONS = {
    "100mS": 100 * MILLISECOND,
    "500mS": 500 * MILLISECOND,
    "1S": SECOND,
    "1M": MINUTE,
}

# The error codes (sentinels) stored in place of a value that is not a finite number.
SENTINELS = {
    "none": -9999,
    "inf": -9998,
    "-inf": -9997,
    "nan": -9996,
    "empty_string": -9995,
    "invalid_string": -9994,
    "invalid_type": -9993,
}

# Message keys and their required types, in serialization order.
MESSAGE_FIELDS = {
    "controller": "string",
    "site": "string",
    "namespace_index": "int",
    "route_name": "string",
    "browse_name": "string",
    "value": "variant",
    "data_type": "string",
    "processed": "boolean",
    "ts": "timestamp",
    "is_run_status": "boolean",
    "tier": "string",
}
KEYS_TO_SCALE = [key for key in MESSAGE_FIELDS if key != "processed"]
KEYS_TO_LOAD = [key for key in KEYS_TO_SCALE if key != "tier"]

# Long table constraints: limits on string length in characters and on the magnitude of a value.
TEXT_LIMITS = {
    "browse_name": 100,
    "code": 50,
    "controller": 100,
    "data_type": 50,
    "route_name": 255,
    "site": 100,
    "tier": 20,
}
VALUE_LIMIT = 1e9
VALUE_TYPE = "decimal(15,6)"

SAMPLE_SCHEMA = (
    "seq bigint, controller string, namespace_index int, route_name string, ts timestamp, "
    "value double"
)
# The topic comes last because a log may store it as a partition column.
MESSAGE_LOG_SCHEMA = "seq bigint, received_at timestamp, payload string, topic string"
READING_SCHEMA = (
    f"id bigint, namespace_index int, route_name string, browse_name string, value {VALUE_TYPE}, "
    "data_type string, ts timestamp, code string, controller string, site string, "
    "is_run_status boolean, tier string"
)
READING_COLUMNS = [field.split()[0] for field in READING_SCHEMA.split(", ")]
CATALOG_SCHEMA = (
    "code string, browse_name string, controller string, site string, is_run_status boolean, "
    "data_type string, tier string, frequency string"
)
RULE_SCHEMA = "rule_order bigint, browse_name string, data_type string, factor double"
CONFIG_SCHEMA = (
    "entry_no bigint, controller string, site string, nodes array<struct<namespace_index: int, "
    "route_name: string, browse_name: string, update_interval_ms: int, "
    "variation_threshold: double, is_run_status: boolean, tier: string, publish_all: boolean>>"
)


def bucket_width(resolution: str) -> int:
    """The bucket width of a resolution in microseconds. An unknown resolution is an error."""
    if resolution not in RESOLUTIONS:
        raise ValueError(
            f"unknown resolution {resolution!r}; choose from {list(RESOLUTIONS)}"
        )
    return RESOLUTIONS[resolution]


def get_tiers_for_resolution(resolution: str) -> list[str]:
    """Return the tiers included in a resolution's wide table: its own and all finer tiers."""
    width = bucket_width(resolution)
    return [tier for tier, tier_width in RESOLUTIONS.items() if tier_width <= width]
