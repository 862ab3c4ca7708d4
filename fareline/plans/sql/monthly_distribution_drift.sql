WITH observations AS (
    UNPIVOT (SELECT pickup_month, trip_distance, fare_amount FROM valid)
    ON trip_distance, fare_amount INTO NAME column_name VALUE observed
),
compared AS (
    SELECT column_name, pickup_month, observed, 1 AS own FROM observations
    UNION ALL
    SELECT column_name, (pickup_month + INTERVAL 1 MONTH)::DATE, observed, 0 FROM observations
),
gaps AS (
    SELECT
        *,
        sum(own) OVER (pair ORDER BY observed) / sum(own) OVER pair
            - sum(1 - own) OVER (pair ORDER BY observed) / sum(1 - own) OVER pair AS gap
    FROM compared
    WINDOW pair AS (PARTITION BY column_name, pickup_month)
)
SELECT
    column_name,
    pickup_month,
    sum(own)::BIGINT AS trips,
    sum(1 - own)::BIGINT AS previous_trips,
    max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY ALL
HAVING trips > 0 AND previous_trips > 0
