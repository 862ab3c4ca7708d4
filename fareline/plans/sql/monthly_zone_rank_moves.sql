WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY pickup_month ORDER BY round(ingreso_promedio_milla, 6) DESC)
            + (count(*) OVER (PARTITION BY pickup_month, round(ingreso_promedio_milla, 6)) - 1) / 2
            AS ranking_rentabilidad
    FROM (
        SELECT pickup_month, zone, borough, avg(fare_amount / trip_distance) AS ingreso_promedio_milla
        FROM kpi_trips
        GROUP BY ALL
    )
)
SELECT r.*, p.ranking_rentabilidad - r.ranking_rentabilidad AS places_gained
FROM ranked r
LEFT JOIN ranked p
    ON p.zone = r.zone AND p.borough = r.borough AND p.pickup_month + INTERVAL 1 MONTH = r.pickup_month
