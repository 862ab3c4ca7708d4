WITH loads AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month FROM trips),
delivered AS (
    SELECT load_month, date_trunc('month', loaded_at) = load_month AS own, trip_id, trip_distance,
        fare_amount
    FROM loads JOIN valid ON date_trunc('month', loaded_at) <= load_month
),
distances AS (
    SELECT load_month, quantile_cont(trip_distance, [0.25, 0.75]) AS q,
        q[1] - 1.5 * (q[2] - q[1]) AS distance_lower, q[2] + 1.5 * (q[2] - q[1]) AS distance_upper
    FROM delivered GROUP BY load_month
),
fares AS (
    SELECT load_month, quantile_cont(fare_amount, [0.25, 0.75]) AS f,
        f[1] - 1.5 * (f[2] - f[1]) AS fare_lower, f[2] + 1.5 * (f[2] - f[1]) AS fare_upper
    FROM delivered JOIN distances USING (load_month)
    WHERE trip_distance BETWEEN distance_lower AND distance_upper GROUP BY load_month
),
states AS (
    SELECT load_month, trip_id, own, fare_amount, count(*) AS copies, bool_and(
        trip_distance BETWEEN distance_lower AND distance_upper AND trip_distance < 100
        AND fare_amount BETWEEN fare_lower AND fare_upper AND fare_amount < 500
    ) IS TRUE AS is_in
    FROM delivered JOIN distances USING (load_month) LEFT JOIN fares USING (load_month)
    GROUP BY load_month, trip_id, own, fare_amount
),
moves AS (
    SELECT *, lag(is_in) OVER (PARTITION BY trip_id ORDER BY load_month) AS was_in FROM states
)
SELECT
    load_month, distance_upper, fare_upper,
    coalesce(sum(copies) FILTER (is_in AND own), 0)::BIGINT AS added,
    coalesce(sum(copies) FILTER (is_in AND NOT was_in), 0)::BIGINT AS readmitted,
    coalesce(sum(copies) FILTER (was_in AND NOT is_in), 0)::BIGINT AS evicted,
    coalesce(sum(copies) FILTER (is_in), 0)::BIGINT AS trusted_rows,
    coalesce(sum(copies * fare_amount) FILTER (is_in), 0) AS net_revenue
FROM loads LEFT JOIN distances USING (load_month) LEFT JOIN fares USING (load_month)
    LEFT JOIN moves USING (load_month)
GROUP BY load_month, distance_upper, fare_upper
