SELECT
    zone,
    borough,
    count(*) AS raw_trips,
    count(*) FILTER (failed_rule IS NULL) AS trusted_trips,
    coalesce(sum(fare_amount), 0) AS gross_revenue,
    coalesce(sum(fare_amount) FILTER (failed_rule IS NULL), 0) AS net_revenue,
    100 * count(failed_rule) / count(*) AS discarded_pct
FROM tagged LEFT JOIN zones ON locationid = pickup_location_id
GROUP BY ALL
