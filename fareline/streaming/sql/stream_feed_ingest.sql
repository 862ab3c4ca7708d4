WITH bodies AS (
    SELECT DISTINCT message_id, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS body
    FROM trip_feed
),
fields AS (
    SELECT
        message_id,
        body,
        [
            try_strptime(regexp_extract(text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$'), '%Y-%m-%dT%H:%M:%S')
            FOR text IN json_extract_string(body, ['pickup_datetime', 'dropoff_datetime'])
        ] AS times,
        [
            if(json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(value AS DOUBLE), NULL)
            FOR value IN json_extract(body, ['trip_distance', 'fare_amount'])
        ] AS amounts,
        body -> 'pickup_location_id' AS id
    FROM bodies
)
SELECT
    message_id,
    CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN list_count(times) + list_count(amounts) < 4 THEN 'incomplete'
        WHEN times[1] >= times[2] THEN 'time_order'
        WHEN list_min(amounts) <= 0 THEN 'not_positive'
        ELSE 'accepted'
    END AS status,
    times[1] AS pickup_datetime,
    times[2] AS dropoff_datetime,
    amounts[1] AS trip_distance,
    amounts[2] AS fare_amount,
    if(json_type(id) IN ('BIGINT', 'UBIGINT'), try_cast(id AS BIGINT), NULL) AS pickup_location_id
FROM fields
