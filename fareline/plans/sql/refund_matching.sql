WITH payments AS (
    SELECT
        trip_id,
        fare_amount,
        (
            vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
            abs(fare_amount)
        )::VARCHAR AS payment,
        row_number() OVER (PARTITION BY payment, sign(fare_amount) ORDER BY trip_id) AS turn
    FROM (SELECT DISTINCT * FROM all_trips)
)
SELECT r.trip_id AS refund_trip_id, c.trip_id AS charge_trip_id, -r.fare_amount AS refunded
FROM payments r LEFT JOIN (SELECT * FROM payments WHERE fare_amount > 0) c USING (payment, turn)
WHERE r.fare_amount < 0
