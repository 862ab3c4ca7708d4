WITH faults AS (
    SELECT
        *,
        (pickup_datetime < dropoff_datetime) IS NOT TRUE AS bad_time,
        coalesce(trip_distance, 0) <= 0 AS bad_distance,
        coalesce(fare_amount, 0) <= 0 AS bad_fare,
        locationid IS NULL AS unknown_zone
    FROM raw LEFT JOIN zones ON locationid = pickup_location_id
)
SELECT
    vendor_id,
    pickup_month,
    count(*) AS records,
    count(*) - count(DISTINCT trip_id) AS repeats,
    count(*) FILTER (bad_time) AS bad_times,
    count(*) FILTER (bad_distance) AS bad_distances,
    count(*) FILTER (bad_fare) AS bad_fares,
    count(*) FILTER (unknown_zone) AS unknown_zones,
    100 * avg((bad_time OR bad_distance OR bad_fare OR unknown_zone)::INTEGER) AS faulty_pct
FROM faults
GROUP BY ALL
