SELECT
    zone,
    borough,
    (row_number() OVER (in_zone ORDER BY count(*) DESC, min(isodow(pickup_date)), hour))::INTEGER
        AS place,
    day_of_week,
    hour,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER in_zone AS share
FROM valid JOIN zones ON locationid = pickup_location_id
WHERE zone IS NOT NULL AND borough IS NOT NULL
GROUP BY zone, borough, day_of_week, hour
WINDOW in_zone AS (PARTITION BY zone, borough)
QUALIFY place <= 3
