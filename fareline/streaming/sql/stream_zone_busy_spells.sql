WITH marked AS (
    SELECT
        *,
        if(
            pickup_datetime <= lag(pickup_datetime) OVER in_order + INTERVAL 15 MINUTES,
            NULL,
            pickup_datetime
        ) AS start
    FROM valid
    WHERE pickup_location_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
)
SELECT
    pickup_location_id,
    first_pickup,
    max(pickup_datetime) AS last_pickup,
    count(*) AS trips,
    sum(fare_amount) AS revenue
FROM (
    SELECT *, max(start) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS first_pickup
    FROM marked
)
GROUP BY ALL
