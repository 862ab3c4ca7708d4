"""Time-series operators that relate each trip to preceding, following or concurrent trips.

To avoid self-joins, trips are converted to events, and order-dependent computations run over
bounded time ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from fareline.functions import clock, trip
from fareline.functions.figures import total
from fareline.operators.duplicates import deduplicate_by_id
from fareline.operators.ordered import (
    MAX_POSITION,
    aggregate_preceding_and_following,
    add_running_totals,
)
from fareline.sources.scratch import materialize

_MICROS_PER_MINUTE = 60_000_000


def event_sort_key(timestamp: Column, tiebreaker: int) -> Column:
    """Return an integer key that sorts events by timestamp, then by ``tiebreaker`` (0 to 2)."""
    return 3 * least(clock.epoch_micros(timestamp), lit(MAX_POSITION // 4)) + tiebreaker


def find_next_pickups(trips: DataFrame) -> DataFrame:
    """Find the first pickup at each trip's dropoff location, at or after its dropoff time.

    Ties go to the lowest id. ``next_trip_id`` and ``wait_seconds`` are null if there is no match.
    """

    def build_event(event_type: str, tiebreaker: int) -> Column:
        return struct(
            col(f"{event_type}_location_id").alias("location_id"),
            event_sort_key(col(f"{event_type}_datetime"), tiebreaker).alias("position"),
            lit(event_type == "pickup").alias("is_pickup"),
        )

    unique_trips = deduplicate_by_id(
        trips, *trip.ROUTE_COLUMNS, "pickup_datetime", "dropoff_datetime"
    )
    events = materialize(
        unique_trips.select(
            "trip_id",
            inline(array(build_event("dropoff", 0), build_event("pickup", 1))),
        )
    )
    is_candidate = col("is_pickup") & isnotnull("location_id")
    events = events.withColumn(
        "next", when(is_candidate, struct("position", "trip_id"))
    )
    wait_micros = expr("(next.position - position) div 3")
    return (
        aggregate_preceding_and_following(
            events, ["location_id"], "position", "trip_id", {}, {"next": F.min}
        )
        .filter("not is_pickup")
        .select("trip_id", "location_id", "next.trip_id", wait_micros / 1e6)
        .toDF("trip_id", "dropoff_location_id", "next_trip_id", "wait_seconds")
    )


def compute_trailing_activity(trips: DataFrame, minutes: int) -> DataFrame:
    """Compute ``trips`` and ``revenue`` at each trip's pickup location over a trailing window.

    The window includes its start and excludes the pickup timestamp. Time is bucketed into periods
    of the window length, so every window is the tail of one period plus the head of the next. Both
    are running sums: unlike a sliding frame they take linear time, and unlike a difference of
    prefix sums they do not lose precision after an extreme outlier fare.
    """
    window_micros = minutes * _MICROS_PER_MINUTE
    pickup_micros = clock.epoch_micros(col("pickup_datetime"))
    trips_with_pickup = trips.dropna(subset=["pickup_location_id", "pickup_datetime"])
    pickups = deduplicate_by_id(
        trips_with_pickup,
        "pickup_location_id",
        pickup_micros.alias("micros"),
        "fare_amount",
    )

    # Each trip contributes to the head sums of its own period and the tail sums of the next.
    offset = pmod("micros", lit(window_micros))
    in_tail = col("in_tail")
    metrics = {"trips": lit(1), "revenue": col("fare_amount")}
    head_columns = {
        f"head_{name}": when(in_tail == 0, metric) for name, metric in metrics.items()
    }
    tail_columns = {
        f"tail_{name}": when(in_tail == 1, metric) for name, metric in metrics.items()
    }
    period = col("micros") - offset + in_tail * window_micros
    window_keys = {"period": period, "position": 2 * offset + in_tail}
    events = materialize(pickups).withColumn("in_tail", explode(lit([0, 1])))
    running_sums = aggregate_preceding_and_following(
        events.withColumns(window_keys | head_columns | tail_columns),
        ["pickup_location_id", "period"],
        "position",
        "trip_id",
        before=dict.fromkeys(head_columns, F.sum),
        after=dict.fromkeys(tail_columns, F.sum),
    ).fillna(0, [*head_columns, *tail_columns])
    window_totals = [
        (col(f"head_{name}") + col(f"tail_{name}")).alias(name) for name in metrics
    ]
    return running_sums.filter(in_tail == 0).select(
        "trip_id", "pickup_location_id", *window_totals
    )


def compute_daily_occupancy(trips: DataFrame, year: int) -> DataFrame:
    """Compute each day's peak concurrent trips, first peak time and total occupied hours.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Only days in ``year`` with an
    active trip are returned.
    """
    event_time = col("moment")
    delta = col("change")
    delta_events = [
        struct(col(name).alias("moment"), lit(increment).alias("change"))
        for name, increment in (("pickup_datetime", 1), ("dropoff_datetime", -1))
    ]
    # A zero-delta event at every midnight carries the active count into days with no events.
    midnights = trips.sparkSession.tvf.explode(clock.days_of_year(year)).select(
        col("col").cast("timestamp_ntz").alias("moment"), lit(0).alias("change")
    )
    net_deltas = (
        deduplicate_by_id(trips, "pickup_datetime", "dropoff_datetime")
        .select(inline(array(*delta_events)))
        .unionByName(midnights)
        .groupBy("moment")
        .agg(F.sum(delta).alias("change"))
    )
    # Weight the active count at midnight, and each later delta, by the time left in the day.
    elapsed_seconds = clock.seconds_between(clock.day_start(event_time), event_time)
    intraday_delta = when(elapsed_seconds == 0, col("change_so_far")).otherwise(delta)
    concurrency_levels = (
        add_running_totals(net_deltas, [], "moment", ["change"])
        .filter(F.year(event_time) == year)
        .groupBy(
            event_time.cast("date").alias("service_date"),
            col("change_so_far").alias("level"),
        )
        .agg(
            F.min(event_time).alias("since"),
            F.sum(intraday_delta * (86_400 - elapsed_seconds)).alias("seconds"),
        )
    )
    return (
        concurrency_levels.groupBy("service_date")
        .agg(
            F.max("level").alias("peak_trips"),
            max_by("since", "level").alias("peak_at"),
            (F.sum("seconds") / 3600).alias("occupied_hours"),
        )
        .filter(col("peak_trips") > 0)
    )


def build_partial_sessions(trips: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate pickups into partial sessions, one per location and ``gap_minutes`` period.

    No gap within a period is long enough to end a session. A location has at most one row per
    period regardless of trip volume, which keeps ``merge_sessions`` safe from skew.
    """
    pickup_micros = clock.epoch_micros(col("pickup_datetime"))
    period = pickup_micros - pmod(pickup_micros, lit(gap_minutes * _MICROS_PER_MINUTE))
    return (
        trips.filter(col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", period.alias("period"))
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            count("*").alias("trips"),
            total("fare_amount").alias("revenue"),
        )
        .drop("period")
    )


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge each group's partial sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_pickup", "last_pickup")
    max_previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_pickup") <= max_previous_end + clock.make_interval(
        minutes=gap_minutes
    )
    return (
        partial_sessions.withColumn("starts", when(is_same_session, 0).otherwise(1))
        .withColumn("spell", F.sum("starts").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("spell")
    )
