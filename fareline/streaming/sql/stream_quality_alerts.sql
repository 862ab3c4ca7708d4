SELECT
    date_trunc('day', loaded_at) - to_days(days_back) AS window_start,
    vendor_id,
    count(*) AS records,
    count(*) FILTER (
        (pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0) IS NOT TRUE
    ) AS rejected,
    100 * rejected / records AS rejected_pct,
    records >= 10 AND 5 * rejected > records AS alert
FROM (SELECT *, unnest(range(7))::INTEGER AS days_back FROM all_trips)
GROUP BY window_start, vendor_id
