"""Per-task thinning logic for one block of a signal's samples.

The `thinning` module partitions samples into blocks. A lane is one filter configuration and its
state for a signal. A route maps a candidate first kept sample to the state at the end of a block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Reasons for keeping a sample, in order of precedence.
REASONS = ("warmup", "all", "change", "deadband", "heartbeat")

# Avoids division by zero in the relative change when the last kept value is zero.
EPSILON = 1e-9
# Chunk size at which arrays fit in the CPU cache.
_CACHED_ROWS = 8192
# Approximate number of routes in an outline, the downsampled route list of a block.
OUTLINE_ROUTES = 256

_SIGNAL_FIELDS = [
    ("controller", pa.string()),
    ("namespace_index", pa.int32()),
    ("route_name", pa.string()),
    ("signal_no", pa.int64()),
]
_STATE_FIELDS = [
    ("warmup_left", pa.int64()),
    ("held_us", pa.int64()),
    ("held_value", pa.float64()),
    ("n_skipped", pa.int64()),
]
LANE_SCHEMA = pa.schema(
    [
        *_SIGNAL_FIELDS,
        ("from_us", pa.int64()),
        ("from_seq", pa.int64()),
        ("lane_no", pa.int32()),
        ("threshold", pa.float64()),
        ("on_change", pa.bool_()),
        ("keep_all", pa.bool_()),
        ("heartbeat_us", pa.int64()),
        ("newest_us", pa.int64()),
        *_STATE_FIELDS,
    ]
)
_ROUTE = pa.struct(
    [
        ("ts", pa.int64()),
        ("value", pa.float64()),
        ("held_us", pa.int64()),
        ("held_value", pa.float64()),
        ("n_skipped", pa.int64()),
    ]
)
_ROUTES = pa.list_(_ROUTE)
ROUTES_SCHEMA = pa.schema(
    [*LANE_SCHEMA, ("n_rows", pa.int64()), ("routes", _ROUTES), ("outline", _ROUTES)]
)
STARTS_SCHEMA = pa.schema(
    [*LANE_SCHEMA, ("needs_routes", pa.bool_()), ("is_guess", pa.bool_())]
)
STATS_SCHEMA = pa.schema(
    [
        *_SIGNAL_FIELDS,
        ("threshold", pa.float64()),
        *((f"n_{name}", pa.int64()) for name in ("samples", "kept", *REASONS)),
        ("error_sum", pa.float64()),
        ("max_error", pa.float64()),
    ]
)

# The maximum and minimum values, with one element per range of samples.
Extremes = tuple[np.ndarray, np.ndarray]


@dataclass
class Block:
    """Consecutive samples of one signal, in order."""

    rows: pa.Table

    @classmethod
    def by_time(cls, rows: pa.Table) -> "Block":
        return cls(rows.sort_by([("ts", "ascending"), ("seq", "ascending")]))

    @classmethod
    def by_arrival(cls, rows: pa.Table, newest_us: int | None) -> "Block":
        """Build a block sorted by `seq`, dropping samples with out-of-order timestamps."""
        block = cls(rows.sort_by("seq"))
        is_in_order = block.times == np.maximum.accumulate(block.times)
        if newest_us is not None:
            is_in_order &= block.times >= newest_us
        return cls(block.rows.filter(is_in_order))

    def __len__(self) -> int:
        return self.rows.num_rows

    @cached_property
    def times(self) -> np.ndarray:
        return self.rows["ts"].cast(pa.int64()).to_numpy()

    @cached_property
    def values(self) -> np.ndarray:
        """Sample values with nulls converted to NaN, as comparisons treat both the same way."""
        return self.rows["value"].to_numpy()

    @cached_property
    def nulls(self) -> np.ndarray:
        return self.rows["value"].is_null().to_numpy()

    @cached_property
    def extremes(self) -> list[Extremes]:
        """Max/min segment tree over ranges of 1, 2, 4, ... samples. Each level halves in length."""
        levels = [(self.values, self.values)]
        for _ in range(len(self).bit_length()):
            maxima, minima = levels[-1]
            offsets = np.arange(0, len(maxima), 2)
            levels.append(
                (np.fmax.reduceat(maxima, offsets), np.fmin.reduceat(minima, offsets))
            )
        return levels

    @cached_property
    def extremes_ahead(self) -> Extremes:
        """Suffix maxima and minima, from each position to the end of the block."""
        maxima, minima = (
            ufunc.accumulate(self.values[::-1]) for ufunc in (np.fmax, np.fmin)
        )
        return maxima[::-1].copy(), minima[::-1].copy()


def find_kept_positions(block: Block, lane: dict) -> np.ndarray:
    """Return the positions of the samples a lane keeps by following next-kept pointers."""
    n_warmup = min(lane["warmup_left"], len(block))
    with np.errstate(all="ignore"):
        following = _next_kept(block, lane)
    kept = list(range(n_warmup - 1))
    position = n_warmup - 1 if n_warmup else _find_first_kept(block, lane)
    while position < len(following):
        kept.append(position)
        position = following.item(position)
    return np.array(kept, np.int64)


def _find_first_kept(block: Block, lane: dict) -> int:
    """Return the first position kept by a lane past warm-up, or `len(block)` if there is none."""
    held_value = lane["held_value"]
    held_us = lane["held_us"]
    heartbeat_us = lane["heartbeat_us"]
    if lane["keep_all"] or held_us is None:
        return 0
    keep_mask = _is_significant_change(
        lane, block.values, np.array(held_value, dtype=float)
    )
    if heartbeat_us is not None:
        # A failed read (null) must not replace a measurement just because a heartbeat is due.
        skip_nulls = lane["threshold"] is not None and held_value is not None
        keep_mask |= (block.times >= held_us + heartbeat_us) & ~(
            skip_nulls & block.nulls
        )
    return int(np.argmax(np.append(keep_mask, True)))


def _is_significant_change(
    lane: dict, values: np.ndarray, held_values: np.ndarray
) -> np.ndarray:
    """Flag values that differ from the held value (`on_change` lanes) or cross its deadband."""
    if lane["on_change"]:
        return values != held_values
    threshold = math.nan if lane["threshold"] is None else lane["threshold"]
    with np.errstate(all="ignore"):
        return (
            np.abs(values - held_values) / (np.abs(held_values) + EPSILON) >= threshold
        )


def _scan_block(block: Block, lane: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the kept positions, their reasons as indices into `REASONS`, and all held values."""
    positions = find_kept_positions(block, lane)
    held_values = np.append(
        np.array(lane["held_value"], dtype=float), block.values[positions]
    )
    changed = _is_significant_change(lane, held_values[1:], held_values[:-1])
    reason_masks = np.broadcast_arrays(
        positions < lane["warmup_left"],
        lane["keep_all"],
        changed & lane["on_change"],
        changed,
        True,
    )
    return positions, np.argmax(reason_masks, axis=0), held_values


def kept_rows(block: Block, lanes: list[dict]) -> pa.Table:
    """Return the samples kept by a single lane, with `reason`, `previous_kept` and `n_skipped`."""
    (lane,) = lanes
    positions, reasons, _ = _scan_block(block, lane)
    samples = block.rows.take(positions)
    held_values = pa.chunked_array(
        [[lane["held_value"]], *samples["value"].chunks], pa.float64()
    )
    return pa.table(
        dict(zip(samples.column_names, samples.columns))
        | {
            name: pa.repeat(pa.scalar(lane[name], dtype), len(samples))
            for name, dtype in _SIGNAL_FIELDS
        }
        | {
            "reason": pa.array(REASONS).take(reasons),
            "previous_kept": held_values[: len(samples)],
            "n_skipped": np.diff(positions, prepend=-1 - lane["n_skipped"]) - 1,
        }
    )


def tallies(block: Block, lanes: list[dict]) -> pa.Table:
    """Compute each lane's kept-sample counts and absolute error against the held value."""
    rows = []
    for lane in lanes:
        positions, reasons, held_values = _scan_block(block, lane)
        run_lengths = np.diff(positions, prepend=0, append=len(block))
        with np.errstate(all="ignore"):
            errors = np.abs(block.values - np.repeat(held_values, run_lengths))
            stats = {"error_sum": errors.sum(), "max_error": errors.max()}
        counts = np.bincount(reasons, minlength=len(REASONS))
        stats |= {f"n_{reason}": count for reason, count in zip(REASONS, counts)}
        rows.append(lane | stats | {"n_samples": len(block), "n_kept": len(positions)})
    return pa.Table.from_pylist(rows, STATS_SCHEMA)


def _next_heartbeat(block: Block, lane: dict) -> np.ndarray:
    """Return the next heartbeat position for each sample, assuming that sample is kept."""
    end = len(block)
    if lane["heartbeat_us"] is None:
        return np.full(end, end)
    heartbeats = np.searchsorted(block.times, block.times + lane["heartbeat_us"])
    heartbeats = np.maximum(heartbeats, np.arange(1, end + 1))
    if lane["threshold"] is None:
        return heartbeats
    non_null_idx = np.append(np.flatnonzero(~block.nulls), end)
    return np.where(
        block.nulls, heartbeats, non_null_idx[np.searchsorted(non_null_idx, heartbeats)]
    )


def _next_kept(block: Block, lane: dict) -> np.ndarray:
    """Return each sample's next kept position, assuming it is kept, or `len(block)` if none."""
    following = np.arange(1, len(block) + 1)
    if lane["keep_all"]:
        return following
    heartbeats = _next_heartbeat(block, lane)
    if lane["on_change"]:
        changes = following[np.append(block.values[1:] != block.values[:-1], True)]
        return np.minimum(changes[np.searchsorted(changes, following)], heartbeats)
    if lane["threshold"] is None:
        return heartbeats
    chunks = (
        slice(start, start + _CACHED_ROWS)
        for start in range(0, len(block), _CACHED_ROWS)
    )
    return np.concatenate(
        [
            _next_deadband_crossing(block, lane, following[chunk], heartbeats[chunk])
            for chunk in chunks
        ]
    )


def _next_deadband_crossing(
    block: Block, lane: dict, following: np.ndarray, heartbeats: np.ndarray
) -> np.ndarray:
    """Find the next deadband crossing of each sample at `following - 1`, capped at `heartbeats`."""
    held_values = block.values[following - 1]
    threshold = lane["threshold"]
    levels = block.extremes[: int((heartbeats - following).max()).bit_length() + 1]
    active_idx = np.flatnonzero(
        ~_is_within_deadband(block.extremes_ahead, following, held_values, threshold)
    )
    crossings = heartbeats.copy()
    crossings[active_idx] = _skip_ranges_within_deadband(
        levels, following[active_idx], held_values[active_idx], threshold
    )
    return np.minimum(crossings, heartbeats)


def _is_within_deadband(
    extremes: Extremes, at: np.ndarray, held_values: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag ranges that stay within the deadband. Checking their maximum and minimum suffices."""
    maxima, minima = (values.take(at, mode="clip") for values in extremes)
    return ~(
        np.fmax(maxima - held_values, held_values - minima)
        / (np.abs(held_values) + EPSILON)
        >= threshold
    )


def _skip_ranges_within_deadband(
    levels: list[Extremes], at: np.ndarray, held_values: np.ndarray, threshold: float
) -> np.ndarray:
    """Advance each index in `at` past the finest-level ranges found to be within the deadband.

    After skipping a range, the search recurses into the next level, which covers pairs of ranges.
    The search can reach at least as far as the length of one range of the coarsest level.
    """
    in_deadband = _is_within_deadband(levels[0], at, held_values, threshold)
    positions = at + in_deadband
    active_idx = np.flatnonzero(in_deadband)
    if len(levels) > 1 and len(active_idx):
        held_values = held_values[active_idx]
        pair_starts = 2 * _skip_ranges_within_deadband(
            levels[1:], positions[active_idx] // 2, held_values, threshold
        )
        positions[active_idx] = pair_starts + _is_within_deadband(
            levels[0], pair_starts, held_values, threshold
        )
    return positions


def _first_kept_candidates(block: Block, lane: dict) -> np.ndarray:
    """Return the positions that could be kept first in a block, for any previously kept sample."""
    values = block.values
    threshold = lane["threshold"]
    # The first crossing is a new running max or min. The first change may also be the first NaN.
    maxima = np.fmax.accumulate(values)[:-1]
    minima = np.fmin.accumulate(values)[:-1]
    is_extreme = ~np.isnan(values[1:]) & ~(
        (values[1:] <= maxima) & (values[1:] >= minima)
    )
    if lane["on_change"]:
        is_extreme &= maxima == minima
    elif threshold is None:
        is_extreme[:] = False
    elif 0 < threshold < 0.9:
        # Once the value range exceeds the widest possible deadband, a sample has already been kept.
        max_deadband_width = (
            2.01 * threshold / (1 - threshold) * (np.abs(minima) + EPSILON)
        )
        is_extreme &= ~(maxima - minima > max_deadband_width)
    is_candidate = np.append(True, is_extreme)
    is_candidate[np.argmax(np.isnan(values))] = True
    is_candidate[: lane["warmup_left"]] = True
    if lane["heartbeat_us"] is not None:
        is_overdue = block.times >= block.times[0] + lane["heartbeat_us"]
        # A heartbeat keeps the first sample at a timestamp, or the first one after failed reads.
        allows_heartbeat = (np.diff(block.times) > 0) | (
            block.nulls[:-1] & ~block.nulls[1:]
        )
        is_candidate[1:] |= allows_heartbeat & ~is_overdue[1:]
        forces_heartbeat = is_overdue & ~block.nulls
        is_candidate[[np.argmax(is_overdue), np.argmax(forces_heartbeat)]] = True
        if forces_heartbeat.any():
            is_candidate[
                max(np.argmax(forces_heartbeat) + 1, lane["warmup_left"]) :
            ] = False
    return np.flatnonzero(is_candidate)


def routes(block: Block, lanes: list[dict]) -> pa.Table:
    """For each lane, map every candidate first kept sample to its end-of-block state.

    A heartbeat bounds the number of routes. Without one, every sample of a slowly increasing
    counter can start a route, so long route lists also get a downsampled `outline`.
    """
    route_lists, outlines = [], []
    for lane in lanes:
        with np.errstate(all="ignore"):
            first_idx, following = _first_kept_candidates(block, lane), _next_kept(
                block, lane
            )
        last_kept = np.where(following == len(block), np.arange(len(block)), following)
        for _ in range(len(block).bit_length()):
            last_kept = last_kept[last_kept]
        last_idx = last_kept[first_idx]
        field_arrays = [
            block.times[first_idx],
            pa.array(block.values[first_idx], mask=block.nulls[first_idx]),
            block.times[last_idx],
            pa.array(block.values[last_idx], mask=block.nulls[last_idx]),
            len(block) - 1 - last_idx,
        ]
        entries = pa.StructArray.from_arrays(field_arrays, fields=list(_ROUTE))
        route_lists.append(pa.ListArray.from_arrays([0, len(entries)], entries))
        outlines.append(_summarize_routes(entries, block.values[first_idx], lane))
    return (
        pa.Table.from_pylist(lanes, LANE_SCHEMA)
        .append_column("n_rows", pa.repeat(len(block), len(lanes)))
        .append_column("routes", pa.chunked_array(route_lists))
        .append_column("outline", pa.chunked_array(outlines))
    )


def _summarize_routes(
    entries: pa.StructArray, values: np.ndarray, lane: dict
) -> pa.ListArray:
    """Downsample routes into an outline, or return a null entry if none is needed.

    An outline determines exactly whether a lane keeps any sample, but only approximates which.
    """
    is_bounded = lane["heartbeat_us"] is not None or lane["on_change"]
    if is_bounded or len(entries) <= OUTLINE_ROUTES + lane["warmup_left"]:
        return pa.nulls(1, _ROUTES)
    is_selected = np.arange(len(entries)) < lane["warmup_left"]
    is_selected[np.linspace(0, len(entries) - 1, OUTLINE_ROUTES, dtype=int)] = True
    is_selected |= (values == np.fmin.reduce(values)) | (
        values == np.fmax.reduce(values)
    )
    return pa.ListArray.from_arrays([0, is_selected.sum()], entries.filter(is_selected))


def _state_after_block(lane: dict, n_rows: int, entries: pa.StructArray) -> dict:
    """Return a lane's state after a block of `n_rows` samples with the given routes."""
    state = {name: lane[name] for name, _ in _STATE_FIELDS}
    n_warmup = min(lane["warmup_left"], n_rows)
    route_idx = (
        n_warmup - 1
        if n_warmup
        else _find_first_kept(Block(pa.Table.from_struct_array(entries)), lane)
    )
    if route_idx == len(entries):
        return state | {"n_skipped": lane["n_skipped"] + n_rows}
    route = entries[route_idx].as_py() | {"warmup_left": lane["warmup_left"] - n_warmup}
    return {name: route[name] for name in state}


def follow_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate each lane's state through its blocks in order, yielding each block's initial state.

    `needs_routes` is set if the lane keeps a sample in the block. If such a block has only an
    outline, `is_guess` is also set because the state after it is approximate.
    """
    current_key, state = None, {}
    for batch in batches:
        lanes = batch.select([*LANE_SCHEMA.names, "n_rows"]).to_pylist()
        for lane, full_routes, outline in zip(lanes, batch["routes"], batch["outline"]):
            lane_key = lane["signal_no"], lane["lane_no"]
            if lane_key == current_key:
                lane.update(state)
            entries = full_routes.values if full_routes.is_valid else outline.values
            current_key = lane_key
            state = _state_after_block(lane, lane["n_rows"], entries)
            lane["needs_routes"] = state["n_skipped"] < lane["n_rows"]
            lane["is_guess"] = lane["needs_routes"] and not full_routes.is_valid
        yield pa.RecordBatch.from_pylist(lanes, STARTS_SCHEMA)
