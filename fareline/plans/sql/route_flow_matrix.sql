WITH flows AS (
    SELECT
        a.zone AS pickup_zone, a.borough AS pickup_borough,
        b.zone AS dropoff_zone, b.borough AS dropoff_borough,
        count(*) AS trips, sum(fare_amount) AS revenue
    FROM valid
    JOIN zones a ON a.locationid = pickup_location_id
    JOIN zones b ON b.locationid = dropoff_location_id
    WHERE a.zone || a.borough || b.zone || b.borough IS NOT NULL
    GROUP BY ALL
)
SELECT
    f.*,
    f.trips / sum(f.trips) OVER (PARTITION BY f.pickup_zone, f.pickup_borough) AS origin_share,
    coalesce(back.trips, 0) AS return_trips
FROM flows f
LEFT JOIN flows back
    ON back.pickup_zone = f.dropoff_zone AND back.pickup_borough = f.dropoff_borough
    AND back.dropoff_zone = f.pickup_zone AND back.dropoff_borough = f.pickup_borough
