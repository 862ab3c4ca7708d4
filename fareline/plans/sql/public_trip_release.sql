WITH placed AS (
    SELECT pickup_datetime, pickup_date, pickup_month, pickup_location_id, dropoff_location_id,
        a.borough AS pickup_borough, b.borough AS dropoff_borough, trip_distance, fare_amount,
        pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AS has_ids,
        a.borough IS NOT NULL AND b.borough IS NOT NULL AS has_boroughs
    FROM valid_once
        LEFT JOIN zones a ON a.locationid = pickup_location_id
        LEFT JOIN zones b ON b.locationid = dropoff_location_id
),
first_level AS (
    SELECT *, count(*) FILTER (has_ids) OVER (
        PARTITION BY date_trunc('hour', pickup_datetime), pickup_location_id, dropoff_location_id
    ) AS n1
    FROM placed
),
second_level AS (
    SELECT *, if(n1 < 5, count(*) FILTER (has_ids AND n1 < 5) OVER (
        PARTITION BY pickup_date, pickup_location_id, dropoff_location_id
    ), NULL) AS n2
    FROM first_level
),
third_level AS (
    SELECT *, if(n2 < 5, count(*) FILTER (has_boroughs AND n2 < 5) OVER (
        PARTITION BY pickup_date, pickup_borough, dropoff_borough
    ), NULL) AS n3
    FROM second_level
),
fourth_level AS (
    SELECT *, if(n3 < 5, count(*) FILTER (has_boroughs AND n3 < 5) OVER (
        PARTITION BY pickup_month, pickup_borough, dropoff_borough
    ), NULL) AS n4
    FROM third_level
)
SELECT
    CASE WHEN n1 >= 5 THEN 1 WHEN n2 >= 5 THEN 2 WHEN n3 >= 5 THEN 3 ELSE 4 END AS detail_level,
    date_trunc(['hour', 'day', 'day', 'month'][detail_level], pickup_datetime) AS period_start,
    if(n3 IS NULL, pickup_location_id, NULL) AS pickup_location_id,
    if(n3 IS NULL, dropoff_location_id, NULL) AS dropoff_location_id,
    pickup_borough, dropoff_borough,
    floor(least(trip_distance, 100))::INTEGER AS miles,
    floor(least(fare_amount, 500))::INTEGER AS dollars,
    coalesce(n4, n3, n2, n1) AS group_size
FROM fourth_level
WHERE coalesce(n4, n3, n2, n1) >= 5
