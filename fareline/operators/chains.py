"""Chain trips into cab runs, treating each location's waiting cabs as a FIFO queue.

The queue is evaluated in parallel with a prefix scan. Number a location's cabs by arrival and its
pickups by time. If ``gone`` cabs have timed out and ``arrived`` cabs have arrived by a pickup, the
number dequeued after it is ``min(max(dequeued, gone) + 1, arrived)``. Subtracting the pickup's
number gives a queue offset, which is the previous offset clamped to a range. A composition of
clamps is itself a clamp, so each time slice is summarised independently, and the summaries
determine every slice's starting offset.

A slice covers all locations, so its task also builds the chain segments that lie within it.
Only segments that reach a slice boundary are joined afterwards, using one row per segment.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from fareline.functions import trip
from fareline.operators.duplicates import deduplicate_by_id
from fareline.operators.joins import look_up
from fareline.operators.ordered import MAX_POSITION, assign_range_slices
from fareline.operators.timelines import event_sort_key
from fareline.session import get_rows_per_task
from fareline.sources.scratch import advance, materialize

# Event types in tie-break order for equal timestamps, and the running count column for each.
_DROPOFF, _PICKUP, _LEAVING = range(3)
_EVENT_COUNTERS = {"arrived": _DROPOFF, "turn": _PICKUP, "gone": _LEAVING}

_QUEUE_KEY = ["slice", "location_id"]
_LEG_COLUMNS = ["trip_id", "chain_id", "leg_no", "idle_seconds", "chain_revenue"]


def build_cab_chains(trips: DataFrame, wait_minutes: int) -> DataFrame:
    """Return each valid trip's ``chain_id``, ``leg_no``, ``idle_seconds`` and ``chain_revenue``.

    A cab waits at its dropoff location for at most ``wait_minutes``. In order of pickup time and
    then id, each trip takes the longest-waiting cab at its pickup location, or starts a new chain.
    """
    if wait_minutes < 0:
        raise ValueError(f"wait_minutes must not be negative, got {wait_minutes}")

    required_columns = [
        *trip.ROUTE_COLUMNS,
        "pickup_datetime",
        "dropoff_datetime",
        "fare_amount",
    ]
    legs = advance(
        materialize(deduplicate_by_id(trips, *required_columns)),
        lambda unique_trips: _chain_within_slices(
            _build_events(unique_trips, wait_minutes)
        ),
    )
    segments = _resolve_chain_roots(materialize(_link_boundary_segments(legs)))
    revenues = segments.groupBy("chain_id").agg(F.sum("revenue").alias("chain_revenue"))
    heads = look_up(segments, materialize(revenues), ["chain_id"]).select(
        col("trip_id").alias("chain_id"), struct(*_LEG_COLUMNS[1:]).alias("head")
    )
    chain_updates = {
        "chain_id": col("head.chain_id"),
        "leg_no": col("leg_no") + col("head.leg_no") - 1,
        "idle_seconds": coalesce("idle_seconds", "head.idle_seconds"),
        "chain_revenue": col("head.chain_revenue"),
    }
    boundary_legs = (
        legs.where("at_border").join(heads, "chain_id").withColumns(chain_updates)
    )
    return (
        legs.where("not at_border")
        .select(_LEG_COLUMNS)
        .union(boundary_legs.select(_LEG_COLUMNS))
    )


def _build_events(trips: DataFrame, wait_minutes: int) -> DataFrame:
    """Build pickup, dropoff and wait-timeout events, in time slices sized for about one task each."""

    def build_event(prefix: str, event_type: int, offset_minutes: int = 0) -> Column:
        position = (
            event_sort_key(col(f"{prefix}_datetime"), event_type)
            + 3 * 60_000_000 * offset_minutes
        )
        return struct(
            col(f"{prefix}_location_id").alias("location_id"),
            position.alias("position"),
            when(lit(event_type == _PICKUP), col("fare_amount")).alias("fare_amount"),
        )

    trip_events = build_event("pickup", _PICKUP), build_event("dropoff", _DROPOFF)
    events = (
        trips.dropna(subset="trip_id")
        .select(
            "trip_id",
            inline(array(*trip_events, build_event("dropoff", _LEAVING, wait_minutes))),
        )
        .where(isnotnull("location_id") | _is_event_type(_PICKUP))
    )
    num_slices = math.ceil(trips.count() / get_rows_per_task(trips.sparkSession))
    return assign_range_slices(events, "position", ["trip_id"], num_slices, "slice")


def _is_event_type(event_type: int) -> Column:
    return pmod("position", lit(3)) == event_type


def _chain_within_slices(events: DataFrame) -> DataFrame:
    """Return one row per trip, as a leg of the chain segment within its slice.

    A segment that may have more legs in other slices is flagged ``at_border``. Its first leg then
    has the ``previous_id`` or, if that trip ended in an earlier slice, its assigned ``cab`` number.
    Its last leg is flagged ``goes_on`` if a later slice may take the cab. Cabs still waiting at the
    end of a slice are emitted as extra rows with a null ``leg_no``.
    """

    def add_running_counts(
        pdf: pd.DataFrame, initial_state: pd.DataFrame, *tiebreakers: str
    ) -> pd.DataFrame:
        pdf = pdf.iloc[
            np.lexsort(
                [pdf[name] for name in (*tiebreakers, "position", "location_id")]
            )
        ]
        pdf = pdf.merge(
            initial_state.drop(columns="slice"), on="location_id", how="left"
        )
        pdf["kind"] = pdf.position % 3
        for name, event_type in _EVENT_COUNTERS.items():
            pdf[name] += (pdf.kind == event_type).groupby(pdf.location_id).cumsum()
        return pdf

    def scan_offsets(pickups: pd.DataFrame, start: np.ndarray | int) -> np.ndarray:
        bounds = np.array(
            [np.minimum(pickups.gone + 1, pickups.arrived), pickups.arrived]
        )
        bounds -= pickups.turn.to_numpy()
        # Collapse each location's first clamp to a constant, which resets the scan between locations.
        bounds = np.where(
            pickups.location_id.duplicated(), bounds, np.clip(start, *bounds)
        )
        stride = 1
        while (bounds[0] < bounds[1]).any():
            bounds[:, stride:] = bounds[:, :-stride].clip(*bounds[:, stride:])
            stride *= 2
        return bounds[0]

    def compute_slice_clamps(
        pdf: pd.DataFrame, initial_state: pd.DataFrame
    ) -> pd.DataFrame:
        pdf = add_running_counts(pdf, initial_state)
        pickups = pdf[pdf.kind == _PICKUP]
        bounds = pickups[_QUEUE_KEY].assign(
            low=scan_offsets(pickups, -MAX_POSITION),
            high=scan_offsets(pickups, MAX_POSITION),
        )
        return bounds.drop_duplicates("location_id", keep="last")

    def assign_cabs(pickups: pd.DataFrame, cabs: pd.DataFrame) -> pd.DataFrame:
        start = pickups.start.to_numpy()
        prior_offsets = np.where(
            pickups.location_id.duplicated(),
            np.roll(scan_offsets(pickups, start), 1),
            start,
        )
        next_cab = np.maximum(prior_offsets + pickups.turn - 1, pickups.gone) + 1
        cab_lookup = cabs[["location_id", "cab"]].assign(
            previous_id=cabs.trip_id.convert_dtypes(),
            free_since=cabs.position.astype("Int64"),
        )
        legs = pickups.assign(cab=next_cab.where(next_cab <= pickups.arrived, 0)).merge(
            cab_lookup, how="left"
        )
        legs["idle_seconds"] = (legs.position - legs.free_since) // 3 / 1e6
        return legs.sort_values("position", ignore_index=True)

    def link_legs(legs: pd.DataFrame) -> pd.DataFrame:
        trip_ids = legs.trip_id.drop_duplicates().convert_dtypes()
        previous_idx = pd.Index(trip_ids).get_indexer(legs.previous_id)
        head_idx = np.where(previous_idx < 0, legs.index, trip_ids.index[previous_idx])
        depth = (previous_idx >= 0).astype("int64")
        while depth[head_idx].any():
            head_idx, depth = head_idx[head_idx], depth + depth[head_idx]
        has_external_predecessor = (legs.cab > 0) & (previous_idx < 0)
        needs_cab_lookup = has_external_predecessor & legs.previous_id.isna()
        return legs.assign(
            chain_id=legs.trip_id.to_numpy()[head_idx],
            leg_no=depth + 1,
            chain_revenue=np.bincount(head_idx, legs.fare_amount)[head_idx],
            at_border=np.bincount(head_idx, has_external_predecessor | legs.goes_on)[
                head_idx
            ]
            > 0,
            previous_id=legs.previous_id.where(has_external_predecessor),
            **{
                name: legs[name].convert_dtypes().where(needs_cab_lookup)
                for name in cab_columns
            },
        )

    def build_segments(pdf: pd.DataFrame, initial_state: pd.DataFrame) -> pd.DataFrame:
        pdf = add_running_counts(pdf, initial_state, "trip_id")
        cabs = pdf[pdf.kind == _DROPOFF].rename(columns={"arrived": "cab"})
        legs = assign_cabs(pdf[pdf.kind == _PICKUP], cabs)
        matched_ids = legs.previous_id.dropna().astype(pdf.trip_id.dtype)
        dequeued_ids = np.concatenate([matched_ids, pdf.trip_id[pdf.kind == _LEAVING]])
        legs = link_legs(legs.assign(goes_on=~legs.trip_id.isin(dequeued_ids)))
        legs = legs.assign(chain_id=legs.chain_id.convert_dtypes())
        legs = legs.astype(
            {"leg_no": "Int64", "at_border": "boolean", "goes_on": "boolean"}
        )
        legs = legs[
            [*_LEG_COLUMNS, "previous_id", "at_border", "goes_on", *cab_columns]
        ]
        waiting_cabs = cabs.loc[
            ~cabs.trip_id.isin(dequeued_ids), ["trip_id", *cab_columns]
        ]
        return pd.concat([legs, waiting_cabs], ignore_index=True)

    cab_columns = ["location_id", "cab", "position"]
    id_type, location_type = (
        dict(events.dtypes)[name] for name in ("trip_id", "location_id")
    )
    located_events = events.dropna(subset="location_id")
    prior_counts = materialize(_count_prior_events(located_events))
    clamps = (
        located_events.select(*_QUEUE_KEY, "position")
        .groupBy("slice")
        .cogroup(prior_counts.groupBy("slice"))
        .applyInPandas(
            compute_slice_clamps,
            f"slice long, location_id {location_type}, low long, high long",
        )
    )
    initial_states = materialize(
        prior_counts.join(_compute_slice_starts(clamps), _QUEUE_KEY, "left").fillna(
            0, "start"
        )
    )
    schema = (
        f"trip_id {id_type}, chain_id {id_type}, leg_no long, idle_seconds double, "
        f"chain_revenue double, previous_id {id_type}, at_border boolean, goes_on boolean, "
        f"location_id {location_type}, cab long, position long"
    )
    null_location_legs = events.where(isnull("location_id")).select(
        "trip_id",
        col("trip_id").alias("chain_id"),
        lit(1).alias("leg_no"),
        col("fare_amount").alias("chain_revenue"),
        *(lit(True).alias(name) for name in ("at_border", "goes_on")),
    )
    slice_legs = (
        located_events.groupBy("slice")
        .cogroup(initial_states.groupBy("slice"))
        .applyInPandas(build_segments, schema)
    )
    return slice_legs.unionByName(null_location_legs, allowMissingColumns=True)


def _count_prior_events(events: DataFrame) -> DataFrame:
    """For each slice and location, count that location's events of each type in earlier slices."""
    window = Window.partitionBy("location_id").orderBy("slice")
    return (
        events.groupBy(_QUEUE_KEY)
        .agg(
            *(
                count_if(_is_event_type(event_type)).alias(name)
                for name, event_type in _EVENT_COUNTERS.items()
            )
        )
        .withColumns(
            {name: F.sum(name).over(window) - col(name) for name in _EVENT_COUNTERS}
        )
    )


def _compute_slice_starts(clamps: DataFrame) -> DataFrame:
    """Compute the ``start`` offset per slice and location by applying all earlier clamps to zero."""

    def propagate_offsets(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, starts = pdf.sort_values("slice"), [0]
        for low, high in zip(pdf.low, pdf.high, strict=True):
            starts.append(min(max(starts[-1], low), high))
        return pdf[_QUEUE_KEY].assign(start=starts[:-1])

    schema = f"{clamps.select(_QUEUE_KEY).schema.toDDL()}, start long"
    return clamps.groupBy("location_id").applyInPandas(propagate_offsets, schema)


def _link_boundary_segments(legs: DataFrame) -> DataFrame:
    """Return each boundary segment's first leg, numbered from the start of the previous segment."""
    waiting_cabs = legs.where(isnull("leg_no")).select(
        "location_id", "cab", struct("trip_id", "position").alias("waiting")
    )
    last_legs = legs.where("goes_on").select(
        col("trip_id").alias("previous_id"),
        struct("chain_id", "leg_no").alias("previous"),
    )
    idle_seconds = expr("(position - waiting.position) div 3") / 1e6
    heads = legs.where("at_border and leg_no = 1")
    # Rows with null join keys bypass the joins to avoid skew: they would all land in one partition.
    heads = (
        heads.join(waiting_cabs, ["location_id", "cab"])
        .withColumns(
            {"previous_id": col("waiting.trip_id"), "idle_seconds": idle_seconds}
        )
        .unionByName(heads.where(isnull("cab")), allowMissingColumns=True)
        .join(last_legs, "previous_id")
        .unionByName(
            heads.where("cab is null and previous_id is null"), allowMissingColumns=True
        )
    )
    return heads.select(
        "trip_id",
        coalesce("previous.chain_id", "trip_id").alias("chain_id"),
        (coalesce("previous.leg_no", lit(0)) + 1).alias("leg_no"),
        isnull("previous_id").alias("at_start"),
        "idle_seconds",
        col("chain_revenue").alias("revenue"),
    )


def _resolve_chain_roots(heads: DataFrame) -> DataFrame:
    """Resolve ``chain_id`` to each chain's first trip by pointer jumping."""
    resolved = heads.where("at_start")
    unresolved = heads.where("not at_start")
    while not unresolved.isEmpty():
        ancestors = resolved.unionByName(unresolved).select(
            col("trip_id").alias("chain_id"),
            struct("chain_id", "leg_no", "at_start").alias("next"),
        )
        pointer_updates = {
            "chain_id": col("next.chain_id"),
            "leg_no": col("leg_no") + col("next.leg_no") - 1,
            "at_start": col("next.at_start"),
        }
        heads = materialize(
            unresolved.join(ancestors, "chain_id")
            .withColumns(pointer_updates)
            .drop("next")
        )
        resolved = resolved.unionByName(heads.where("at_start"))
        unresolved = heads.where("not at_start")
    return resolved
