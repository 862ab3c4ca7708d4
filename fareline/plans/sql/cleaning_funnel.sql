WITH rules (step, rule_name) AS (
    VALUES (1, 'time_order'), (2, 'not_positive'), (3, 'distance_outlier'), (4, 'fare_outlier'),
        (5, 'hard_cap')
),
rejects AS (
    SELECT
        step,
        rule_name,
        count(trip_id) AS rows_rejected,
        coalesce(sum(fare_amount), 0) AS revenue_rejected,
        ((SELECT count(*) FROM raw) - sum(count(trip_id)) OVER (ORDER BY step))::BIGINT AS rows_out
    FROM rules LEFT JOIN tagged ON failed_rule = rule_name
    GROUP BY step, rule_name
)
SELECT step, rule_name, rows_out + rows_rejected AS rows_in, rows_rejected, rows_out, revenue_rejected
FROM rejects
