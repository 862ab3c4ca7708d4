SELECT
    (row_number() OVER (ORDER BY round(avg(fare_amount / trip_distance), 6) DESC, zone, borough))::INTEGER
        AS place,
    zone,
    borough,
    avg(fare_amount / trip_distance) AS ingreso_promedio_milla,
    count(*) AS cantidad_viajes
FROM valid JOIN zones ON locationid = pickup_location_id
WHERE minutes > 1 AND trip_distance < 100 AND fare_amount < 500
    AND zone IS NOT NULL AND borough IS NOT NULL
GROUP BY zone, borough
QUALIFY place <= 10
