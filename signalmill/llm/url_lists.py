"""Judging captured URLs by block and allow lists as those stood at the time of each fetch.

A list is a log of dated entries: `list_name`, `pattern`, `action` (`add` or `remove`), `dated`, and
`expires_at`, null for never. A pattern is a domain, which covers its subdomains, with or without a
path, which covers everything below it. Only built-in functions are used.

Entries that lack a list, a domain, a date or a known action are ignored. Of entries for a pattern
at one instant, a removal wins, and else the latest expiry. A capture without a host or a fetch time
matches nothing and is not blocked. Repeated captures are each returned, and empty tables are fine.
Other columns of the captures pass through; those named `listing` or `blocked` are replaced.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.llm.expressions import let
from signalmill.llm.prefix_scan import prefix_scan
from signalmill.operators.ordered import next_row, running_max
from signalmill.workspace import materialize

# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
# No domain name can have more labels.
_MAX_LABELS = 127
_ENTRY_KEY = ["list_name", "pattern"]


def extract_host(url: Column) -> Column:
    """The host in lower case and without a final dot; null if there is none."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def _extract_path_segments(url: Column) -> Column:
    """The segments of the path, with `.` and `..` resolved so that a detour evades no pattern."""

    def follow(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    def resolve(segments: Column) -> Column:
        followed = F.aggregate(segments, F.array().cast("array<string>"), follow)
        return F.when(F.array_contains(segments, ".."), followed).otherwise(segments)

    written = F.split(
        F.regexp_replace(F.regexp_extract(url, _URL_PATTERN, 2), "%2[eE]", "."), "/"
    )
    return let(F.filter(written, lambda segment: ~segment.isin("", ".")), resolve)


def compute_validity_intervals(entries: DataFrame) -> DataFrame:
    """When each pattern was on each list: from `valid_from` to just before `valid_until`.

    An addition holds until it expires or the pattern's next entry; null means that it still holds.
    The `pattern` is normalised, and comes with its `domain` and the `depth` of its path.
    """
    domain = extract_host(F.col("pattern"))
    path = _extract_path_segments(F.col("pattern"))
    expires_at = F.col("expires_at").cast("timestamp")
    changes = (
        entries.filter(F.col("action").isin("add", "remove"))
        .groupBy(
            "list_name",
            F.concat_ws("/", domain, path).alias("pattern"),
            domain.alias("domain"),
            F.size(path).alias("depth"),
            F.col("dated").cast("timestamp").alias("valid_from"),
        )
        .agg(
            F.bool_and(F.col("action") == "add").alias("adds"),
            F.when(F.count(expires_at) == F.count("*"), F.max(expires_at)).alias(
                "expires_at"
            ),
        )
        .dropna(subset=["list_name", "domain", "valid_from"])
    )
    chained = prefix_scan(
        changes, _ENTRY_KEY, ["valid_from"], following=next_row("valid_from")
    )
    valid_until = F.least("following.valid_from", "expires_at")
    lasts = valid_until.isNull() | (valid_until > F.col("valid_from"))
    return chained.filter(F.col("adds") & lasts).select(
        *_ENTRY_KEY, "domain", "depth", "valid_from", valid_until.alias("valid_until")
    )


def _generate_candidate_patterns(
    captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Each capture with the patterns that could cover it, for domains that were ever listed."""
    host = F.col("host")
    path = _extract_path_segments(F.col("url"))
    n_labels = F.least(F.size(F.split(host, r"\.")), F.lit(_MAX_LABELS))
    domains = F.transform(
        F.sequence(F.lit(1), n_labels),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )
    pattern = F.concat_ws("/", "domain", F.slice(path, 1, F.col("depth")))
    return (
        captures.select("url", "fetched_at", extract_host(F.col("url")).alias("host"))
        .dropna()
        .withColumn("domain", F.explode(domains))
        .join(intervals.select("list_name", "domain", "depth").distinct(), "domain")
        .filter(F.col("depth") <= F.size(path))
        .select("list_name", pattern.alias("pattern"), "url", "fetched_at")
        .distinct()
    )


def find_active_listings(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per distinct `url` and `fetched_at`, and `listing` that covered it at that time.

    This is an as-of join. Captures and interval starts are sorted into one timeline per pattern,
    and each capture looks back to the latest start. So it meets one interval however long the
    pattern's history is, and the timeline of a busy domain is spread over many tasks.
    """
    intervals = materialize(compute_validity_intervals(entries))
    listing = F.struct(*_ENTRY_KEY, "valid_from", "valid_until")
    starts = intervals.select(
        *_ENTRY_KEY, F.col("valid_from").alias("at"), listing.alias("starting")
    )
    probes = materialize(_generate_candidate_patterns(captures, intervals))
    timeline = starts.unionByName(
        probes.withColumn("at", F.col("fetched_at").cast("timestamp")),
        allowMissingColumns=True,
    )
    # A start has no URL, so it sorts before the captures of its instant.
    joined = prefix_scan(
        timeline, _ENTRY_KEY, ["at", "url"], listing=running_max(F.col("starting"))
    )
    has_ended = F.coalesce(F.col("listing.valid_until") <= F.col("at"), F.lit(False))
    return joined.filter(~has_ended).select("url", "fetched_at", "listing").dropna()


def evaluate_captures(
    captures: DataFrame, entries: DataFrame, allow_lists: Sequence[str] = ()
) -> DataFrame:
    """All `captures` with the `listing` that decides, if any, and whether they are `blocked`.

    The longest active pattern decides. It blocks unless its list is one of `allow_lists`, which
    also win a tie; other ties go to the first list by name.
    """

    def blocks(listing: Column) -> Column:
        return listing.isNotNull() & ~listing["list_name"].isin(list(allow_lists))

    listing = F.col("listing")
    precedence = F.struct(-F.length(listing["pattern"]), blocks(listing), listing)
    # As a table, this is broadcast if small, and otherwise a hot URL in the join can be split.
    deciding = materialize(
        find_active_listings(captures, entries)
        .groupBy("url", "fetched_at")
        .agg(F.min(precedence)["listing"].alias("listing"))
    )
    plain = captures.drop("listing", "blocked").alias("capture")
    judged = plain.join(deciding, ["url", "fetched_at"], "left")
    return judged.select("capture.*", listing, blocks(listing).alias("blocked"))
