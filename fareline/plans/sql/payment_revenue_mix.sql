SELECT
    borough,
    coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY borough) AS trip_share,
    sum(fare_amount) AS fares,
    coalesce(sum(tip_amount), 0) AS tips,
    coalesce(sum(tolls_amount), 0) AS tolls,
    100 * tips / fares AS tip_pct
FROM valid LEFT JOIN zones ON locationid = pickup_location_id
GROUP BY borough, payment
