WITH daily AS (
    SELECT id AS pickup_location_id, day::DATE AS pickup_date, count(trip_id) AS trips
    FROM (
        SELECT id, unnest(range(DATE '2022-01-01', DATE '2023-01-01', INTERVAL 1 DAY)) AS day
        FROM (SELECT DISTINCT pickup_location_id AS id FROM valid WHERE id IS NOT NULL)
    )
    LEFT JOIN valid ON pickup_location_id = id AND pickup_date = day
    GROUP BY id, day
),
centred AS (
    SELECT *, median(trips) OVER (PARTITION BY pickup_location_id, isodow(pickup_date)) AS usual
    FROM daily
)
SELECT
    *,
    median(abs(trips - usual)) OVER (PARTITION BY pickup_location_id, isodow(pickup_date)) AS spread,
    if(trips > usual, 'surge', 'drop') AS direction
FROM centred
QUALIFY abs(trips - usual) > 4 * greatest(spread, 1)
